"""Run data tests on the staging models and the fact table without building any tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.operators.joins import union_all
from castmart.plans.star.models import DATA_TESTS, FACT
from castmart.plans.star.staging import STAGING_MODELS
from castmart.sources.dataset import read_fact, read_raw_feeds


def build_models_under_test(
    raw_feeds: Mapping[str, DataFrame], fact: DataFrame
) -> dict[str, DataFrame]:
    """Return the four tested models by name, with only the payload columns that the tests need."""
    staging = {
        f"stg_{feed}": stage(raw_feeds[feed], DATA_TESTS[f"stg_{feed}"].required)
        for feed, stage in STAGING_MODELS.items()
    }
    return staging | {FACT.name: fact}


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failure count per test and register the failures as the temp view `data_test_failures`."""
    list_failures(models).createOrReplaceTempView("data_test_failures")
    return union_all(
        DATA_TESTS[model].outcomes(df).withColumn("model", F.lit(model))
        for model, df in models.items()
    ).select("model", "test_name", "column_name", "failures", "passed")


def list_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per failure, with the failing row or key as JSON."""
    return union_all(
        DATA_TESTS[model].failures(df).select(F.lit(model).alias("model"), "*")
        for model, df in models.items()
    )


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 14 data tests on the staging models and the stored fact table."""
    return run_data_tests(
        build_models_under_test(
            read_raw_feeds(spark, data_dir), read_fact(spark, data_dir)
        )
    )


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows and keys that failed data tests, so that they can be traced and fixed."""
    return list_failures(
        build_models_under_test(
            read_raw_feeds(spark, data_dir), read_fact(spark, data_dir)
        )
    )
