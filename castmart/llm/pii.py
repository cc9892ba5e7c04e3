"""Detect and redact PII: generate candidate spans, score them with gradient-boosted trees, and apply thresholds.

The trees are trained with MLlib and compiled into a single SQL expression. Detection is a projection, with no shuffle
and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.arrays import let
from castmart.llm.frames import unique_column_name, text_or_empty
from castmart.llm.pii_candidates import UNAMBIGUOUS_KINDS, PII_KINDS, candidates
from castmart.llm.pii_examples import generate_synthetic_examples
from castmart.llm.spans import (
    format_spans,
    sort_spans,
    filter_spans_by_kind,
    redact,
    prefix_scan,
)
from castmart.llm.tables import read_texts
from castmart.runtime import staged

MAX_EXAMPLES = 100_000
TREES, TREE_DEPTH = 16, 5
# Cost of a false negative (leaked PII) relative to a false positive (an unnecessary redaction).
FALSE_NEGATIVE_COST = 2.0

_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class PiiDetector(NamedTuple):
    """SQL expression for the probability that a `candidate` is PII, and the redaction threshold for each kind."""

    chance_sql: str
    thresholds: dict[str, float]


def train_detector(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiDetector:
    """Train the trees on up to `max_examples` candidates, sampled from rows of `text` and its annotated PII `spans`.

    A candidate is labeled positive if it overlaps a span of the same kind. Candidates from a third of the texts are
    held out to choose each kind's lowest-cost threshold. Raises `ValueError` if there are no training candidates.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        overlaps = (span["start"] < candidate["end"]) & (
            candidate["start"] < span["end"]
        )
        return overlaps & (span["kind"] == candidate["kind"])

    candidates_df = annotated.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.explode(candidates(text_or_empty("text"))).alias("candidate"),
    )
    examples = staged(
        candidates_df.filter(candidate["features"].isNotNull())
        .select(
            "draw",
            candidate,
            F.coalesce(
                F.exists("spans", matches_candidate).cast("int"), F.lit(0)
            ).alias("label"),
        )
        .orderBy("draw", candidate, "label")
        .limit(max_examples),
        "pii-examples",
    )
    training = examples.filter("draw % 3 != 0").select(
        "label", array_to_vector(candidate["features"]).alias("features")
    )
    if training.isEmpty():
        raise ValueError("the annotated texts hold no candidates to learn from")
    model = GBTClassifier(
        maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, minInstancesPerNode=5, seed=0
    ).fit(training)
    tree_exprs = (
        _tree_to_sql(_TREE_NODE_PATTERN.finditer(tree.toDebugString))
        for tree in model.trees
    )
    margin = " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, tree_exprs)
    )
    probability_sql = f"1 / (1 + exp(-2 * ({margin})))"

    histogram = (
        examples.filter("draw % 3 = 0")
        .groupBy(candidate["kind"], F.expr(f"floor(100 * {probability_sql})"))
        .agg(F.sum("label"), F.sum(1 - F.col("label")))
    )
    by_kind = groupby(sorted(histogram.collect()), key=lambda row: row[0])
    return PiiDetector(
        probability_sql,
        {
            kind: calibrate_threshold([row[1:] for row in rows], false_negative_cost)
            for kind, rows in by_kind
        },
    )


def calibrate_threshold(
    histogram: list[tuple[int, int, int]], false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold for (score percent, positives, negatives) buckets, breaking ties toward 0.5."""

    def cost(threshold: int) -> tuple[float, int]:
        error_cost = sum(
            negatives if percent >= threshold else false_negative_cost * positives
            for percent, positives, negatives in histogram
        )
        return error_cost, abs(threshold - 50)

    return min(range(1, 100), key=cost) / 100


def detect_pii(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Add `pii_spans`, each with `start`, `end`, `kind` and probability (`chance`), and the `redacted` text.

    Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always included. Any other
    candidate must reach its threshold and not be nested in another span; for identical ranges, the most probable is
    kept. Spans are sorted by start, then kind. A null or empty text has no spans and is redacted to an empty string.
    """
    text = text_or_empty(text_column)
    candidates_column = unique_column_name(docs, "candidates")
    scored_spans = F.expr(f"""transform({candidates_column}, candidate -> named_struct(
            'start', candidate.start, 'end', candidate.end, 'kind', candidate.kind,
            'chance', if(candidate.features is null, 1D, {detector.chance_sql})))""")
    thresholds = F.map_from_arrays(
        F.lit(PII_KINDS),
        F.lit([detector.thresholds.get(kind, 0.5) for kind in PII_KINDS]),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["chance"] >= thresholds[span["kind"]]
    )
    spans_column = unique_column_name(docs, "spans")
    return (
        docs.withColumn(candidates_column, candidates(text))
        .withColumn(
            spans_column, sort_spans(_drop_nested_spans(accepted_spans), PII_KINDS)
        )
        .withColumns(
            {
                "pii_spans": F.col(spans_column),
                "redacted": redact(text, F.col(spans_column)),
            }
        )
        .drop(candidates_column, spans_column)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a hash of unambiguous spans, all spans, and the redacted text's hash."""
    spans = F.col("pii_spans")
    return detect_pii(
        read_texts(spark, data_dir), train_detector(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in UNAMBIGUOUS_KINDS
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, UNAMBIGUOUS_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert the next subtree in a preorder iterator of MLlib tree nodes to a SQL expression."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return f"{prediction}D"
    return f"if(candidate.features[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are of an unambiguous kind."""

    def drop_contained(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["kind"].isin(UNAMBIGUOUS_KINDS)
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], -span["end"], -span["chance"], span.alias("span")
        ),
    )
    return let(
        F.sort_array(keyed_spans)["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: drop_contained(sorted_spans, max_ends),
        ),
    )
