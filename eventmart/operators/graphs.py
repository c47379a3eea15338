"""Iterative graph algorithms over edge lists with the columns `src` and `dst`.

Each iteration is a join and an aggregation. Intermediate results are materialized to truncate
lineage, so plans stay short and a lost executor costs a few iterations at most.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from eventmart.functions.aggregates import total
from eventmart.functions.ids import null_to_zero
from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import sized_join
from eventmart.operators.skew import HotKeys
from eventmart.scratch import cached, materialize, measure

_CHECKPOINT_INTERVAL = 5


@contextmanager
def edge_router(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame with one row per `node` to its outgoing edges.

    The edges are salted on high-degree source nodes, repartitioned once and cached, so each call
    shuffles only the node rows.
    """
    hot_keys = HotKeys.find(edges, "src")
    with cached(
        hot_keys.scatter(edges).repartition(*hot_keys.join_keys)
    ) as salted_edges:

        def join_edges(nodes: DataFrame) -> DataFrame:
            src_nodes = hot_keys.replicate(nodes.withColumnRenamed("node", "src"))
            return salted_edges.join(src_nodes.hint("shuffle_hash"), hot_keys.join_keys)

        yield join_edges


def propagate(edges: DataFrame, values: DataFrame, steps: int) -> DataFrame:
    """Iteratively set each `node`'s values to the sum of its predecessors', weighted by `share`.

    All columns of `values` other than `node` are propagated along the edges. Nodes with no incoming
    values are dropped.
    """
    dst_node = col("dst").alias("node")
    sums = [
        F.sum(col(name) * col("share")).alias(name)
        for name in values.drop("node").columns
    ]
    with edge_router(edges) as join_edges:
        for step in range(1, steps + 1):
            values = join_edges(values).groupBy(dst_node).agg(*sums)
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                values = materialize(values)
    return values


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning `node`, `weight_in`, `weight_out` and `rank`.

    Ranks start uniform, and edges must have a positive `weight`. Rank from teleportation and
    dangling nodes is redistributed uniformly through a virtual node, whose outgoing edges model one
    step from the uniform distribution. Each iteration is therefore one join, with no global sum.
    """
    edges = materialize(edges)
    degrees = union_by_name(
        edges.select(col("src").alias("node"), col("weight").alias("weight_out")),
        edges.select(col("dst").alias("node"), col("weight").alias("weight_in")),
    )
    weight_sums = (total(name).alias(name) for name in ("weight_in", "weight_out"))
    nodes = measure(degrees.groupBy("node").agg(*weight_sums), least=F.min("node"))
    num_nodes = max(nodes.count, 1)
    virtual_node = lit((nodes.figures["least"] or 0) - 1).cast("long")

    src_nodes = nodes.renamed("src", "weight_in", "weight_out")
    damped_edges = sized_join(edges, src_nodes, "src").select(
        "src", "dst", (damping * col("weight") / col("weight_out")).alias("share")
    )
    teleport_prob = when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    transitions = union_by_name(
        damped_edges,
        src_nodes.rows.select(
            "src", virtual_node.alias("dst"), teleport_prob.alias("share")
        ),
    )
    virtual_edges = transitions.groupBy("dst").agg(
        virtual_node.alias("src"), (F.sum("share") / num_nodes).alias("share")
    )

    initial_ranks = (
        edges.sparkSession.range(1, numPartitions=1)
        .select(virtual_node, lit(1.0))
        .toDF("node", "held")
    )
    ranks = propagate(
        materialize(union_by_name(transitions, virtual_edges)),
        initial_ranks,
        iterations,
    )
    virtual_rank = ranks.filter(col("node") == virtual_node).select("held").scalar()
    ranked = nodes.rows.join(ranks, "node", "left")
    return ranked.withColumn(
        "rank", null_to_zero("held") + virtual_rank / num_nodes
    ).drop("held")


def nearest_targets(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find each node's nearest `target` and its distance in `hops`, breaking ties by lowest ID.

    `nodes` has `node` and `is_target`. Both results are null for a node that reaches no target.
    Runs a multi-source breadth-first search over the reversed edges, with no depth limit.
    """
    reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
    has_target = col("target").isNotNull()
    remaining = nodes.select(
        "node", when(col("is_target"), col("node")).alias("target")
    )
    levels = []
    with edge_router(reversed_edges) as join_edges:
        for hops in itertools.count():
            level = measure(remaining, found=count("target"))
            frontier, unvisited = level.rows.filter(has_target), level.rows.filter(
                ~has_target
            )
            levels.append(frontier.withColumn("hops", lit(hops)))
            if level.figures["found"] in (0, level.count):
                return union_by_name(*levels, unvisited)
            candidates = join_edges(frontier).select(col("dst").alias("node"), "target")
            remaining = (
                union_by_name(unvisited, candidates)
                .groupBy("node")
                .agg(
                    F.min("target").alias("target"),
                    bool_or(~has_target).alias("is_new"),
                )
                .filter("is_new")
                .drop("is_new")
            )


def ancestor_closure(parents: DataFrame) -> DataFrame:
    """Build a closure table of `node`, `ancestor` and shortest `distance`, with self-pairs at 0.

    `parents` has one row per `node` with its `parent`, which is null for roots. The search depth
    doubles with each iteration. It terminates on cycles because they never yield a shorter path.
    """
    self_pairs = parents.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    parent_pairs = parents.filter(col("parent") != col("node")).select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    pairs = union_by_name(self_pairs, parent_pairs)
    depth = 1
    while True:
        closure = measure(pairs, farthest=F.max("distance"))
        if closure.figures["farthest"] != depth:
            return closure.rows
        frontier = closure.rows.filter(col("distance") == depth).toDF(
            "node", "via", "so_far"
        )
        extended = sized_join(
            frontier, closure.renamed("via", "ancestor", "further"), "via"
        ).select("node", "ancestor", (col("so_far") + col("further")).alias("distance"))
        pairs = (
            union_by_name(closure.rows, extended)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
