import random

import numpy as np
import pytest

from eventmart.operators.components import connected_components
from eventmart.operators.graphs import ancestor_closure, nearest_targets, pagerank
from eventmart.operators.markov import absorption_probabilities
from tests.support import assert_same_rows, make_df, collect_sorted_rows

EDGE_SCHEMA = "src bigint, dst bigint"
WEIGHTED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, weight bigint"


@pytest.mark.parametrize(
    "chunk_edges", [3, 10_000], ids=["spread thinly", "in one chunk"]
)
def test_connected_components_handles_long_chain_star_and_self_loop(spark, chunk_edges):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1200)),
        (2**60, 2**60),
    ]
    rng.shuffle(edges)
    components = {}
    for node, label in collect_sorted_rows(
        connected_components(make_df(spark, EDGE_SCHEMA, edges * 2), chunk_edges)
    ):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == [
        sorted(chain),
        list(range(1000, 1200)),
        [2**60],
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_pagerank_matches_matrix_power_iteration(spark, as_if_huge):
    edges = [(0, n, n) for n in range(1, 12)] + [
        (1, 0, 2),
        (2, 3, 1),
        (3, 2, 5),
        (12, 1, 1),
    ]
    matrix = np.zeros((13, 13))
    for src, dst, weight in edges:
        matrix[src, dst] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    ranks = np.full(13, 1 / 13)
    for _ in range(6):
        ranks = 0.15 / 13 + 0.85 * ranks @ (matrix / matrix.sum(axis=1, keepdims=True))
    result_df = pagerank(make_df(spark, WEIGHTED_EDGE_SCHEMA, edges), 6, 0.85)
    assert_same_rows(result_df.select("node", "rank"), enumerate(ranks.tolist()))


def test_nearest_targets_follows_edge_direction_and_prefers_fewer_hops_then_lower_id(
    spark,
):
    edges = [(5, 2), (5, 1), (6, 5), (6, 9), (7, 6), (1, 8), (8, 10), (10, 8)]
    nodes = [(node, node in (1, 2, 9)) for node in (1, 2, 5, 6, 7, 8, 9, 10)]
    result_df = nearest_targets(
        make_df(spark, EDGE_SCHEMA, edges),
        make_df(spark, "node bigint, is_target boolean", nodes),
    )
    reachable = [(1, 0, 1), (2, 0, 2), (9, 0, 9), (5, 1, 1), (6, 1, 9), (7, 2, 9)]
    unreachable = [(8, None, None), (10, None, None)]
    assert_same_rows(
        result_df.select("node", "hops", "target"), reachable + unreachable
    )


def test_nearest_targets_has_no_depth_limit(spark):
    edges_df = spark.range(25).selectExpr("id + 1 AS src", "id AS dst")
    nodes_df = spark.range(26).selectExpr("id AS node", "id = 0 AS is_target")
    result_df = nearest_targets(edges_df, nodes_df).select("node", "hops", "target")
    assert_same_rows(result_df, [(node, node, 0) for node in range(26)])


def test_ancestor_closure_handles_deep_chain_ending_in_cycle(spark):
    parents = {n: n + 1 for n in range(40)} | {40: 35, 50: 50, 60: 61, 70: None}
    expected = []
    for node in parents:
        chain = [node]
        while parents.get(chain[-1]) not in (None, *chain):
            chain.append(parents[chain[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(chain)
        ]
    closure_df = ancestor_closure(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert_same_rows(closure_df, expected)


def test_absorption_probabilities_after_three_steps(spark):
    transitions = [(4, 5, 1), (4, 1, 1), (5, 4, 2), (5, 8, 1), (5, 99, 1), (1, 4, 7)]
    probabilities_df = absorption_probabilities(
        make_df(spark, WEIGHTED_EDGE_SCHEMA, transitions), {"a": 1, "b": 8, "c": 14}, 3
    )
    assert_same_rows(probabilities_df, [(4, 0.625, 0.125, 0.0), (5, 0.25, 0.3125, 0.0)])


@pytest.mark.parametrize("steps", [1, 8, 30])
def test_absorption_from_self_loop_state_follows_geometric_distribution(spark, steps):
    probabilities_df = absorption_probabilities(
        make_df(spark, WEIGHTED_EDGE_SCHEMA, [(4, 4, 9), (4, 1, 1)]), {"a": 1}, steps
    )
    assert_same_rows(probabilities_df, [(4, 1 - 0.9**steps)])
