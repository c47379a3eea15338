"""Aggregations and joins on skewed keys.

Every key is salted with a shard number hashed from other columns, and only one row per key and
shard is shuffled by the key alone. Hot keys need not be known in advance. The input is read twice,
so it should be materialized or cheap to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from eventmart.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_SHARD_COL = "_shard"


def with_group_aggregates(
    df: DataFrame, key: str, shard_by: Sequence[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates to every row. The key must not be null.

    Each aggregate is a pair of a function that can merge its own partial results (`sum`, `min` or
    `max`) and the value to apply it to.
    """
    sharded = _with_shard(df, shard_by)
    partial_aggs = sharded.groupBy(key, _SHARD_COL).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggregates.items()
    }
    return sharded.join(partial_aggs.withColumns(final_aggs), [key, _SHARD_COL]).drop(
        _SHARD_COL
    )


def sharded_join(
    skewed: DataFrame, few: DataFrame, key: str, shard_by: Sequence[str]
) -> DataFrame:
    """Inner join a skewed DataFrame with one that has few rows per join key."""
    sharded = _with_shard(skewed, shard_by)
    replicated = sharded.select(key, _SHARD_COL).distinct().join(few, key)
    return sharded.join(replicated, [key, _SHARD_COL]).drop(_SHARD_COL)


def shard_of(n_shards: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a shard in [0, `n_shards`), deterministically across task retries."""
    return pmod(xxhash64(*columns), lit(n_shards)).cast("int")


def _with_shard(df: DataFrame, shard_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SHARD_COL, shard_of(get_shuffle_partitions(df.sparkSession), *shard_by)
    )
