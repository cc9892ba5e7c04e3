"""The result type and evaluation metrics for training jobs."""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.operators.ordered import with_preceding_sums
from castmart.runtime import aggregate_value

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """A training job's output rows, fitted model and evaluation metrics.

    The model is a fitted MLlib model or a table of weights, either of which can be saved. The model
    or a metric is None when there was no data to train or evaluate on.
    """

    rows: DataFrame
    model: Model | DataFrame | None
    metrics: dict[str, Any]


def report_training_result(
    job_name: str,
    rows: DataFrame,
    model: Model | DataFrame | None,
    metrics: dict[str, Any],
) -> TrainingResult:
    """Log a job's metrics and return them with its output rows and model."""
    log.info("%s: %s", job_name, metrics)
    return TrainingResult(rows, model, metrics)


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive outranks a negative, with ties counting as half."""
    label_counts = df.groupBy(probability_col).agg(
        F.count_if(F.col(label_col)).cast("double").alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    ranked = with_preceding_sums(
        label_counts,
        [],
        F.floor(F.col(probability_col) * 4096),
        probability_col,
        misses_below="misses",
    )
    concordant_pairs = F.expr("sum(hits * (misses_below + misses / 2))")
    return aggregate_value(
        ranked, F.try_divide(concordant_pairs, F.sum("hits") * F.sum("misses"))
    )
