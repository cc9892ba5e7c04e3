"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018):
each node is merged into the node with the lowest random priority within two hops. This collapses a star in one
iteration and shrinks even a long chain by a constant factor per iteration. Neighbours are only ever aggregated,
so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmart.operators.joins import aggregate_for_skew_join, with_group_summary
from castmart.runtime import materialize

# A generous upper bound: the number of iterations is logarithmic in the graph size.
MAX_PASSES = 100


def with_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `component_id` (the minimum `key` in the node's component) and `component_size`.

    `edges` has two key columns and is treated as undirected. An isolated node forms its own component.
    """
    components = with_group_summary(
        label_connected_components(edges), "label", "node"
    ).withColumnRenamed("node", key)
    return nodes.join(components, key, "left").select(
        *nodes.columns,
        F.coalesce("least_member", key).alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge to another node, with its component's representative node as `label`."""
    leader_mappings = []
    directed_edges = _symmetrize_edges(edges)
    while not directed_edges.isEmpty():
        if len(leader_mappings) == MAX_PASSES:
            raise RuntimeError(
                f"the graph has not contracted after {MAX_PASSES} passes"
            )
        leaders = materialize(_elect_leaders(directed_edges, seed=len(leader_mappings)))
        contracted = (
            directed_edges.filter("a < b")
            .join(leaders.toDF("a", "from"), "a")
            .join(leaders.toDF("b", "to"), "b")
        )
        leader_mappings.append(leaders)
        directed_edges = _symmetrize_edges(contracted.select("from", "to"))
    labels = (
        leader_mappings.pop()
        if leader_mappings
        else directed_edges.toDF("node", "label")
    )
    for leaders in reversed(leader_mappings):
        propagated = leaders.join(labels.toDF("label", "above"), "label", "left")
        labels = propagated.select("node", F.coalesce("above", "label").alias("label"))
    return materialize(labels) if leader_mappings else labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops and duplicates."""
    both_directions = (
        "inline(array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a)))"
    )
    return materialize(
        edges.toDF("a", "b").filter("a <> b").selectExpr(both_directions).distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priority = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
            for endpoint in "ab"
        )
    )
    one_hop_minima = aggregate_for_skew_join(edges, "a", F.min(priority)).toDF(
        "b", "best"
    )
    return (
        edges.join(one_hop_minima, "b")
        .groupBy("a")
        .agg(F.min("best")["id"])
        .toDF("node", "label")
    )
