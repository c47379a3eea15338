"""Top-k rows, samples and exact percentiles per group, for heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from eventmart.operators.sequence import Sequencer, sum_preceding, partition_sum
from eventmart.session import get_shuffle_partitions


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per group, ranked from 1 in `rank_col`. `order_by` must not tie.

    Each task keeps its local top `k` before the shuffle. Spark does this automatically up to
    `windowGroupLimitThreshold`; for a larger `k`, the top rows are first selected per shard.
    """

    def limit_per_group(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_shards = get_shuffle_partitions(df.sparkSession)
        df = limit_per_group(
            df, [*group_cols, pmod(xxhash64(*df.columns), lit(num_shards))]
        )
    return limit_per_group(df, group_cols)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key: str, k: int, seed: int
) -> DataFrame:
    """Sample `k` rows per group uniformly. The sample depends only on `key` and `seed`."""
    sample_hash = xxhash64(lit(seed), key)
    return top_k(df, group_cols, [sample_hash, key], k, "_draw").drop("_draw")


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight reaches each percentile.

    `histogram` has one row per group and integer value. Spark's exact `percentile` holds a group's
    values in one task's memory; this uses a running sum that splits large groups across tasks.
    """
    cumulative = Sequencer.fit(histogram, group_cols, value_col).walk(
        histogram,
        _below=sum_preceding(col(weight_col)),
        _all=partition_sum(col(weight_col)),
    )
    scaled_cumsum = (col("_below") + col(weight_col)) * 100
    return cumulative.groupBy(*group_cols).agg(
        *(
            F.min(
                when(scaled_cumsum >= col("_all") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
