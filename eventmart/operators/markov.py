"""Markov chain absorption probabilities after a fixed number of steps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from eventmart.operators.sized import sized_join
from eventmart.scratch import Measured, materialize, measure


def absorption_probabilities(
    transitions: DataFrame, absorbing: Mapping[str, int], steps: int
) -> DataFrame:
    """Compute the probability of each absorbing state after `steps`, per non-absorbing source `node`.

    Uses matrix exponentiation by squaring, so the number of joins is logarithmic in `steps`.

    Args:
        transitions: `src`, `dst` and `weight`, the observed transition count.
        absorbing: A mapping from output column name to absorbing state.
        steps: The number of steps, at least one.
    """
    if steps < 1:
        raise ValueError("a chain takes at least one step")
    src = col("src")
    dst = col("dst")
    absorbing_ids = list(absorbing.values())
    edges = materialize(transitions.filter(~src.isin(absorbing_ids)))
    totals = measure(edges.groupBy("src").agg(F.sum("weight").alias("total")))
    transition_prob = (col("weight") / col("total")).alias("share")
    self_loops = (
        edges.filter(dst.isin(absorbing_ids))
        .select(dst.alias("src"), dst, lit(1.0))
        .distinct()
    )
    matrix = measure(
        sized_join(edges, totals, "src")
        .select(src, dst, transition_prob)
        .union(self_loops)
    )

    power = matrix
    for bit in f"{steps:b}"[1:]:
        power = _multiply_matrices(power, power)
        if bit == "1":
            power = _multiply_matrices(power, matrix)
    aggs = (
        F.sum(when(dst == state, col("share"))).alias(name)
        for name, state in absorbing.items()
    )
    probabilities = power.rows.groupBy("src").agg(*aggs)
    nodes = totals.rows.select("src").join(probabilities, "src", "left")
    return nodes.fillna(0.0).withColumnRenamed("src", "node")


def _multiply_matrices(left: Measured, right: Measured) -> Measured:
    paths = sized_join(
        left.rows.toDF("src", "via", "a"), right.renamed("via", "dst", "b"), "via"
    )
    return measure(
        paths.groupBy("src", "dst").agg(F.sum(col("a") * col("b")).alias("share"))
    )
