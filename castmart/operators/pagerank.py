"""Weighted PageRank by power iteration, implemented with joins.

When dangling nodes distribute their score uniformly, PageRank is proportional to the solution of
`x = 1 + damping * (inflow of x)`. This needs no global sum, so several iterations, each a join and an aggregation,
run as one query plan. The state is checkpointed and tested for convergence after each batch of iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.operators.joins import as_lookup
from castmart.runtime import materialize

PASSES_PER_CHECKPOINT = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the PageRank `score` of each `node`.

    Expects distinct `nodes`, and `edges` with `source`, `target` and a positive `weight`. Scores sum to 1, with an
    L1 error of at most `tolerance`. Raises `RuntimeError` if rounding errors prevent convergence.
    """
    state = materialize(nodes.select("node", F.lit(1.0).alias("score")))
    node_count = state.count()
    if not node_count:
        return state
    damped_edges = edges.join(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing")), "source"
    ).select("source", "target", damping * F.col("weight") / F.col("outgoing"))
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    transitions = as_lookup(
        damped_edges.union(state.select("node", "node", F.lit(0.0))).toDF(
            "node", "target", "share"
        )
    )
    convergence_threshold = tolerance * (1 - damping) / 2
    # The error shrinks by at least the damping factor in each iteration.
    for _ in range(
        2
        + math.ceil(
            2 * math.log(convergence_threshold, damping) / PASSES_PER_CHECKPOINT
        )
    ):
        for _ in range(PASSES_PER_CHECKPOINT):
            state = _flow(state, transitions)
        state = materialize(state)
        total_score, residual, net_change = state.selectExpr(
            "sum(score)", "sum(abs(change))", "sum(change)"
        ).first()
        if residual <= convergence_threshold * total_score:
            return state.select("node", (F.col("score") / total_score).alias("score"))
        # At the fixed point, the score lost per iteration equals the score added. Rescaling directly to that
        # equilibrium saves the dozens of iterations the total would otherwise need to converge.
        state = state.withColumn(
            "score", 1 + (F.col("score") - 1) * (node_count / (node_count - net_change))
        )
    raise RuntimeError(f"PageRank has not settled to within {tolerance}")


def _flow(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one iteration and return each node's new `score` and its `change`."""
    new_score = 1 + F.sum(F.col("score") * F.col("share"))
    old_score = F.max(F.when(F.col("node") == F.col("target"), F.col("score")))
    return (
        state.join(transitions, "node")
        .groupBy("target")
        .agg(new_score, new_score - old_score)
        .toDF("node", "score", "change")
    )
