"""Dictionary lookups, and joins that prevent row explosion and task skew on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, struct

from eventmart.functions.times import DAY_SECONDS, epoch_period
from eventmart.operators.sized import dictionary_join, sized_join
from eventmart.operators.skew import HotKeys
from eventmart.scratch import measure


def lookup(
    df: DataFrame,
    dictionary: DataFrame,
    on: str | None = None,
    into: str | None = None,
    default: int | bool = 0,
) -> DataFrame:
    """Add a dictionary's attribute, or `default` where the key or the attribute is missing.

    Dictionaries grow with the warehouse, so their size is checked before broadcasting. If one is
    too large, the join salts hot keys, such as a sorter belt, instead.

    Args:
        df: The DataFrame to enrich.
        dictionary: A lookup table with two columns, a unique key and an attribute.
        on: The join key in `df`. Defaults to the name of the dictionary's key.
        into: The output column. Defaults to the name of the attribute.
        default: The value for a failed lookup.
    """
    key, attribute = dictionary.columns
    entries = dictionary.toDF("_key", "_attribute")
    joined = dictionary_join(
        df.withColumn("_key", col(on or key)), entries, "_key", "left"
    )
    return joined.select(
        *df.columns, coalesce("_attribute", lit(default)).alias(into or attribute)
    )


def lookup_chain(
    df: DataFrame, parents: DataFrame, on: str, into: Sequence[str]
) -> DataFrame:
    """Look up a fixed number of ancestor levels in `parents`, adding one column per level."""
    for child_col, parent_col in zip([on, *into], into):
        df = lookup(df, parents, child_col, parent_col)
    return df


def first_match_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order_col: str,
    count_col: str = "n_matches",
) -> DataFrame:
    """Inner join each left row to the matching right row with the smallest `order_col`.

    Like a semi join, it never duplicates left rows. `count_col` holds the number of matches.
    """
    other_cols = (name for name in right.columns if name not in (key, order_col))
    first_matches = right.groupBy(key).agg(
        F.min(struct(order_col, *other_cols)).alias("_first"),
        count("*").alias(count_col),
    )
    return sized_join(
        left, measure(first_matches.select(key, "_first.*", count_col)), key
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: HotKeys,
    time_col: str,
    bounds: tuple[str, str],
    bin_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Range join each point to the intervals of its key that contain it, bounds inclusive.

    Intervals are exploded into the time bins they overlap, so a point is compared only with those
    in its bin rather than all intervals of its key. `key` holds the hot keys of `points`.
    """
    start, end = bounds
    bins = sequence(epoch_period(start, bin_seconds), epoch_period(end, bin_seconds))
    binned = intervals.filter(col(start) <= col(end)).withColumn("_bin", explode(bins))
    in_bin = epoch_period(time_col, bin_seconds) == col("_bin")
    in_interval = col(time_col).between(col(start), col(end))
    joined = key.join(points, binned, condition=in_bin & in_interval)
    return joined.drop("_bin")
