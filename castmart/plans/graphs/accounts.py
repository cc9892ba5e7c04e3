"""Find accounts linked by reused logins or display names, which reports keyed on name would conflate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.text import is_non_empty
from castmart.operators.components import with_components
from castmart.operators.joins import with_group_summary
from castmart.runtime import materialize
from castmart.sources.dataset import read_raw
from castmart.sources.feeds import USER_FIELDS, flatten, select_fields


def link_accounts(raw_users: DataFrame) -> DataFrame:
    """Return each account with its distinct name count and its connected component in the shared-name graph.

    Names are case-insensitive. Accounts that share a name are each linked to the one with the minimum
    `user_id`, so even a very common name adds only one edge per account.
    """
    names = materialize(
        flatten(
            raw_users,
            select_fields(USER_FIELDS, "user_id", "user_login", "display_name"),
        )
        .dropna(subset="user_id")
        .select(
            "user_id",
            F.explode(F.array(F.lower("user_login"), F.lower("display_name"))).alias(
                "name"
            ),
        )
        .distinct()
    )
    edges = with_group_summary(
        names.filter(is_non_empty("name")), "name", "user_id"
    ).select("user_id", "least_member")
    accounts = names.groupBy("user_id").agg(
        F.count_if(is_non_empty("name")).alias("name_count")
    )
    return with_components(accounts, "user_id", edges).withColumnsRenamed(
        {"component_id": "group_id", "component_size": "group_size"}
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of accounts that have shared a login or display name at any time."""
    return link_accounts(read_raw(spark, data_dir, "users"))
