"""DataFrame unions, row replication and diffs between two versions of a table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from eventmart.functions.aggregates import sum_if
from eventmart.scratch import measure
from eventmart.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def expand_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `copy_no`.

    Large counts are first split into chunks and repartitioned, so that no task has to produce all
    copies of a row.
    """
    count = col(count_col)
    measured = measure(
        df.filter(count > 0), in_bulk=sum_if(count > _COPIES_PER_CHUNK, count_col)
    )
    chunk_size = greatest(lit(_COPIES_PER_CHUNK), ceil(sqrt(count)))
    chunk_start = explode(sequence(lit(1), count, chunk_size))
    chunks = measured.rows.withColumn("_first_copy", chunk_start)
    num_partitions = min(
        measured.figures["in_bulk"] // _COPIES_PER_CHUNK,
        get_shuffle_partitions(df.sparkSession),
    )
    if num_partitions > 1:
        # Chunks are tiny before the explode, so AQE would coalesce them without an explicit count.
        chunks = union_by_name(
            chunks.filter(count <= _COPIES_PER_CHUNK),
            chunks.filter(count > _COPIES_PER_CHUNK).repartition(
                num_partitions, *chunks.columns
            ),
        )
    chunk_end = least(col("_first_copy") + chunk_size - 1, count)
    expanded = chunks.withColumn("copy_no", explode(sequence("_first_copy", chunk_end)))
    return expanded.drop(count_col, "_first_copy")


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find the keys whose row differs between two table versions, using null-safe equality.

    Returns the key, `change_type` (`insert`, `update` or `delete`), and the other columns as the
    structs `old` and `new`, null for the version that lacks the key. Keys must be unique.
    """
    values = struct(*(name for name in new.columns if name not in key))
    joined = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    changed = joined.filter(~col("old").eqNullSafe(col("new")))
    return changed.select(*key, change_type.alias("change_type"), "old", "new")
