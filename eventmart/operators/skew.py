"""Hot key detection and salted joins for skewed data.

Sampling affects only how work is partitioned. Every row is still processed, and results are the
same whether or not a key is detected as hot.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from eventmart.scratch import cached
from eventmart.session import session_conf, get_shuffle_partitions

MIN_SLICE_ROWS = "spark.eventmart.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 5_000
_SLICES_PER_TASK = 8
_MAX_SLICES = 32_768
_HOT_KEY_THRESHOLD_SLICES = 4
_SAMPLES_PER_SLICE = 12
_SMALL_SAMPLE_ROWS = 60_000
_SHARD_COL = "_shard"


@dataclass(frozen=True)
class HotKeySample:
    """The sampled rows of the hot keys, as `(key hash, *columns)`.

    Hot keys are split into slices, each an eighth of the average input per task. One slice
    corresponds to `per_slice` sampled rows.
    """

    rows: list[tuple]
    per_slice: int


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, nulls included. Colliding keys are harmlessly split the same way."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


def may_be_hot(spark: SparkSession, row_count: int) -> bool:
    """Return whether a key with this many rows could be worth splitting."""
    return row_count > _HOT_KEY_THRESHOLD_SLICES * _min_slice_rows(spark)


def sample_hot_rows(
    df: DataFrame, keys: Sequence[str], *columns: Column
) -> HotKeySample:
    """Sample the rows of keys that exceed half the average input per task.

    This scans the DataFrame once. The collected sample is bounded by the number of shuffle
    partitions, not by the size of the data. Without keys, the whole DataFrame is one hot key.
    """
    min_rows = _min_slice_rows(df.sparkSession)
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    min_per_slice = min(_SAMPLES_PER_SLICE, min_rows)

    sampled = df.sample(min_per_slice / min_rows, seed=1).select(
        key_hash(keys), *columns
    )
    rows = _collect_uniform_sample(
        sampled, max(_SMALL_SAMPLE_ROWS, _SAMPLES_PER_SLICE * num_slices)
    )
    per_slice = max(min_per_slice, math.ceil(len(rows) / num_slices))
    key_counts = Counter(row[0] for row in rows)
    hot_threshold = _HOT_KEY_THRESHOLD_SLICES * per_slice if keys else 0
    return HotKeySample(
        [row for row in rows if key_counts[row[0]] > hot_threshold], per_slice
    )


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))


def _collect_uniform_sample(df: DataFrame, target_size: int) -> list[tuple]:
    with session_conf(df.sparkSession, {"spark.sql.limit.initialNumPartitions": "16"}):
        rows = df.take(target_size + 1)
    if len(rows) > target_size:
        with cached(df):
            rows = df.sample(min(1.0, target_size / df.count()), seed=2).take(
                2 * target_size
            )
    return [tuple(row) for row in rows]


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key, and the number of shards (salt buckets) each is spread over.

    An instance with no hot keys is falsy and applies no salting.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    shards: int = 1

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> "HotKeys":
        """Detect hot keys by sampling `df`, which may be a cheaper proxy with the same hot keys."""
        sample = sample_hot_rows(df, keys)
        key_counts = Counter(row[0] for row in sample.rows)
        max_count = max(key_counts.values(), default=1)
        return cls(
            keys, tuple(sorted(key_counts)), math.ceil(max_count / sample.per_slice)
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def join_keys(self) -> list[str]:
        """The join keys between the salted side and the replicated side."""
        return [*self.keys, _SHARD_COL] if self else list(self.keys)

    def shard_of(self, *salt_cols: Column | str) -> Column:
        """Return a shard ID hashed from the given columns for hot keys, and 0 for other keys."""
        shard = pmod(xxhash64(*salt_cols), lit(self.shards)).cast("int")
        return when(self.is_hot(), shard).otherwise(0)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt hot keys by assigning each of their rows to one shard.

        Hashing the input partition ID spreads out exact duplicates. Unlike a random salt, it is
        stable across task retries.
        """
        if not self:
            return df
        return df.withColumn(
            _SHARD_COL, self.shard_of(*df.columns, spark_partition_id())
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key to every shard."""
        if not self:
            return df
        last_shard = when(self.is_hot(), self.shards - 1).otherwise(0)
        return df.withColumn(_SHARD_COL, explode(sequence(lit(0), last_shard)))

    def join(
        self,
        many: DataFrame,
        few: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join a skewed DataFrame to one with few rows per key, on the salted key and `condition`.

        AQE's skew join optimization does not apply when a side has just been aggregated by the
        join key, as is the case for most joins in this library.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be {how!r}")
        key_aliases = {key: f"_few_{key}" for key in self.join_keys}
        on = [col(key) == col(alias) for key, alias in key_aliases.items()]
        if condition is not None:
            on.append(condition)
        joined = self.scatter(many).join(
            self.replicate(few).withColumnsRenamed(key_aliases), on, how
        )
        return joined.drop(_SHARD_COL, *key_aliases.values())

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return key_hash(self.keys).isin(*self.hashes)


def salted_join(
    many: DataFrame, few: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on `key`, salting the hot keys detected by sampling `many`."""
    return HotKeys.find(many, key).join(many, few, how)
