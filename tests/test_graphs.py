"""Tests comparing graph operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from castmart.operators import components, pagerank
from castmart.operators.components import with_components
from castmart.operators.pagerank import page_rank
from castmart.operators.similarity import HIGH_DEGREE_THRESHOLD, find_nearest_items
from castmart.plans.graphs.games import game_switch_rank
from castmart.sources.dataset import read_fact
from tests.builders import frame
from tests.support import assert_rows


def solve_page_rank(nodes: list, weights: dict[tuple, int], damping: float) -> dict:
    transition = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, seed):
    nodes = [f"n{i}" for i in Random(seed).sample(range(1000), 104)]
    chain = nodes[:60]
    star = nodes[60:100]
    pair = nodes[100:102]
    isolated = nodes[102:]
    edges = [
        *pairwise(chain),
        *((node, star[0]) for node in star),
        pair,
        pair[::-1],
        (isolated[0], isolated[0]),
    ]
    labelled_df = with_components(
        frame(spark, "id string", zip(nodes)),
        "id",
        frame(spark, "a string, b string", edges),
    )
    groups = [chain, star, pair, isolated[:1], isolated[1:]]
    assert_rows(
        labelled_df,
        "*",
        [(node, min(group), len(group)) for group in groups for node in group],
    )


@pytest.mark.parametrize("damping", [0.3, 0.85])
def test_page_rank_converges_to_exact_solution(spark, damping):
    rng, nodes = Random(2), list(range(30))
    weights = {
        (rng.randrange(20), rng.randrange(25)): rng.randint(1, 9) for _ in range(70)
    }
    edges_df = frame(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores_df = page_rank(
        frame(spark, "node int", zip(nodes)), edges_df, damping, tolerance=1e-7
    )
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(nodes, weights, damping), abs=1e-7
    )


def test_graph_operators_raise_on_non_convergence(spark, monkeypatch):
    nodes_df = frame(spark, "node int", zip(range(3)))
    edges_df = frame(
        spark,
        "source int, target int, weight bigint",
        [(0, 1, 1), (1, 0, 2), (2, 0, 3)],
    )
    monkeypatch.setattr(components, "MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="not contracted"):
        with_components(nodes_df, "node", edges_df.drop("weight"))
    monkeypatch.setattr(
        pagerank,
        "_flow",
        lambda state, links: state.selectExpr("node", "score", "0.1D as change"),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        page_rank(nodes_df, edges_df, damping=0.1, tolerance=0.01)


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_game_switch_rank_matches_reference_page_rank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    games_by_stream = defaultdict(list)
    for row in (
        read_fact(spark, data_dir)
        .orderBy("snapshot_timestamp")
        .select("stream_id", "game_id")
        .collect()
    ):
        if row.stream_id is not None and row.game_id:
            games_by_stream[row.stream_id].append(row.game_id)
    switches = [
        (prev, curr)
        for games in games_by_stream.values()
        for prev, curr in pairwise(games)
        if prev != curr
    ]
    outgoing, incoming = map(Counter, zip(*switches))
    expected = solve_page_rank(
        sorted(set().union(*games_by_stream.values())), Counter(switches), 0.85
    )
    ranked = game_switch_rank(spark, data_dir).collect()
    assert {row.game_id: row.score for row in ranked} == pytest.approx(
        expected, rel=1e-8
    )
    assert all(
        (row.switches_in, row.switches_out)
        == (incoming[row.game_id], outgoing[row.game_id])
        for row in ranked
    )


@pytest.mark.parametrize("by", ["jaccard", "shared"])
@pytest.mark.parametrize("wide_above", [0, 5, HIGH_DEGREE_THRESHOLD])
def test_nearest_items_are_exact_for_any_degree_threshold(spark, by, wide_above):
    rng = Random(3)
    items = [f"i{i}" for i in range(40)]
    members = defaultdict(set)
    for member, degree in enumerate(
        [39, 30, 12, *(rng.randint(1, 4) for _ in range(25))]
    ):
        for item in rng.sample(items, degree):
            members[item].add(member)
    members["alone"].add(99)
    expected = []
    for item, left in members.items():
        overlaps = [
            (other, len(left & right), len(left & right) / len(left | right))
            for other, right in members.items()
        ]
        overlaps.sort(
            key=lambda overlap: (
                -overlap[1 if by == "shared" else 2],
                -overlap[2],
                overlap[0],
            )
        )
        nearest = [
            overlap for overlap in overlaps if overlap[0] != item and overlap[1]
        ][:3]
        expected += [(item, rank, *overlap) for rank, overlap in enumerate(nearest, 1)]
    memberships_df = frame(
        spark,
        "item string, member int",
        [(item, m) for item in members for m in members[item]],
    )
    assert_rows(
        find_nearest_items(memberships_df, 3, by, wide_above),
        "item place other shared jaccard",
        expected,
    )
