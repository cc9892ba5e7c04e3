"""Reports on stream titles and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.json_text import strings_in
from castmart.functions.numbers import sum_or_zero
from castmart.functions.text import distinct_terms
from castmart.operators.ranking import top_n_per_group
from castmart.plans.measures import filter_categorized, snapshot_date
from castmart.plans.star.staging import SNAPSHOT_KEY, stage_streams
from castmart.runtime import materialize
from castmart.sources.dataset import read_fact, read_raw


def find_distinctive_terms(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each game's top title terms by TF-IDF: streams using the term, times its IDF across games.

    A title repeats in every snapshot of its broadcast, so titles are deduplicated before tokenization.
    """
    term_counts = materialize(
        filter_categorized(fact, "stream_id", "stream_title")
        .select("game_id", "stream_id", "stream_title")
        .distinct()
        .select(
            "game_id",
            "stream_id",
            F.explode(distinct_terms(F.col("stream_title"))).alias("term"),
        )
        .groupBy("game_id", "term")
        .agg(F.count_distinct("stream_id").alias("streams"))
    )
    total_games = term_counts.agg(F.count_distinct("game_id")).scalar()
    scored = term_counts.join(
        term_counts.groupBy("term").agg(F.count("*").alias("games")), "term"
    ).withColumn("score", F.col("streams") * F.log(total_games / F.col("games")))
    # Round so that scores differing only by floating-point error are treated as ties.
    ranked = top_n_per_group(
        scored, ["game_id"], [F.round("score", 6).desc(), F.asc("term")], top_n
    )
    return ranked.select("game_id", "place", "term", "streams", "score")


def measure_tags_daily(raw_streams: DataFrame) -> DataFrame:
    """Aggregate snapshots, streams and viewers per day, tag and maturity flag; untagged streams have a null tag."""
    tags = F.array_distinct(F.array_remove(strings_in(F.col("tags")), ""))
    return (
        stage_streams(raw_streams, ["viewer_count", "is_mature", "tags"])
        .dropna(subset=SNAPSHOT_KEY)
        .select(
            snapshot_date(),
            F.explode_outer(tags).alias("tag"),
            "is_mature",
            "stream_id",
            "viewer_count",
        )
        .groupBy("snapshot_date", "tag", "is_mature")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_distinct("stream_id").alias("unique_streams"),
            sum_or_zero("viewer_count").alias("total_viewers"),
        )
    )


def title_terms_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive title terms for each game."""
    return find_distinctive_terms(read_fact(spark, data_dir))


def tag_audience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily viewers by tag and maturity flag from the raw feed, since the fact table stores neither."""
    return measure_tags_daily(read_raw(spark, data_dir, "streams"))
