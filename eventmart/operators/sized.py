"""Joins and filters that broadcast a side only after checking its exact size."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from eventmart.operators.skew import salted_join
from eventmart.scratch import Measured, materialize

MAX_BROADCAST_ROWS = "spark.eventmart.maxBroadcastRows"

_DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
_MAX_FILTER_WORDS = 4_000_000
_IDEAL_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 20
_BITS_PER_KEY = 3


def sized_join(
    many: DataFrame, few: Measured, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow intermediate table, by broadcast if it fits and by salted join otherwise."""
    if _fits_broadcast(few):
        return many.join(broadcast(few.rows), key, how)
    if how in ("inner", "left_semi"):
        many = prefilter(many, few, key)
    return salted_join(many, few.rows, key, how)


def dictionary_join(
    many: DataFrame, dictionary: DataFrame, key: str, how: str
) -> DataFrame:
    """Join to a narrow lookup table of unknown size, avoiding skew on hot keys.

    The table is broadcast if its estimated size is within `autoBroadcastJoinThreshold`. Otherwise
    its row count determines the join strategy.
    """
    threshold = many.sparkSession._jconf.autoBroadcastJoinThreshold()
    if dictionary._jdf.queryExecution().analyzed().stats().sizeInBytes() <= threshold:
        return many.join(broadcast(dictionary), key, how)
    measured = Measured(dictionary, dictionary.count(), {})
    return sized_join(
        many if _fits_broadcast(measured) else materialize(many), measured, key, how
    )


def prefilter(many: DataFrame, few: Measured, key: str) -> DataFrame:
    """Drop rows whose key is not in `few`, without shuffling `many`. False positives may remain.

    This reduces the input of a downstream join or aggregation. A small key set is broadcast
    directly, and a larger one as a Bloom filter of bounded size. Filtering is skipped if the false
    positive rate would be too high.
    """
    if _fits_broadcast(few):
        return many.join(broadcast(few.rows.select(key)), key, "left_semi")
    if few.count > _MAX_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return many

    num_words = min(few.count // _IDEAL_KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index, mask = _bloom_filter_position(key, num_words)
    bloom_filter = few.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return many.join(broadcast(bloom_filter), may_match, "left_semi")


def drop_false_positives(prefiltered: DataFrame, few: Measured, key: str) -> DataFrame:
    """Drop rows that passed `prefilter` but whose key is not in `few`. Nothing is broadcast."""
    if _fits_broadcast(few):
        return prefiltered
    return salted_join(
        prefiltered, few.rows.select(key).hint("merge"), key, "left_semi"
    )


def _bloom_filter_position(key: str, num_words: int) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word and its bitmask within that word."""
    hashed = xxhash64(key)
    offsets = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return shiftrightunsigned(hashed, 6 * _BITS_PER_KEY) % num_words, reduce(
        _bitwise_or, bits
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def _fits_broadcast(few: Measured) -> bool:
    conf = few.rows.sparkSession.conf
    return few.count <= int(
        conf.get(MAX_BROADCAST_ROWS, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )
