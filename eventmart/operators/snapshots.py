"""Aggregation of event logs into current or point-in-time snapshots of each key's state.

`Aggregations` maps column names to aggregates of those same columns, such as
`{"dt": F.max("dt")}`. Since the output can be re-aggregated, one definition serves batch
aggregation, historical replay and streaming state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from eventmart.functions.aggregates import alias_columns
from eventmart.functions.times import Ticks

Aggregations = Mapping[str, Column]


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggs: Aggregations
) -> DataFrame:
    """Aggregate all rows of each key into its final state."""
    return df.groupBy(*keys).agg(*alias_columns(aggs))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version for each key, preserving its null values.

    Rows with the same key and version must be exact duplicates.
    """
    aggs = {name: max_by(name, version_col) for name in df.columns if name not in keys}
    return aggregate_by_key(df, keys, aggs).select(*df.columns)


def build_state_history(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Aggregations,
    ticks: Ticks,
    time_col: str = "dt",
) -> DataFrame:
    """Compute the state of each key as of every tick.

    Each output row is valid from `from_tick` to `to_tick` inclusive. Rows are partially aggregated
    per key and tick before the shuffle, so even a hot key yields at most `ticks.count` rows.
    """
    per_tick = aggregate_by_key(
        df.filter(col(time_col) <= ticks.last).withColumn(
            "from_tick", ticks.first_seeing(time_col)
        ),
        [*keys, "from_tick"],
        aggs,
    )
    if ticks.count == 1:
        return per_tick.withColumn("to_tick", col("from_tick"))
    window = Window.partitionBy(*keys).orderBy("from_tick")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tick.select(
        *keys,
        "from_tick",
        (lead("from_tick", default=ticks.count).over(window) - 1).alias("to_tick"),
        *(
            aggregate.over(cumulative_window).alias(name)
            for name, aggregate in aggs.items()
        ),
    )


def explode_ticks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `tick` from `from_tick` to `to_tick` inclusive."""
    ticks = explode(sequence("from_tick", "to_tick"))
    return spans.withColumn("tick", ticks).drop("from_tick", "to_tick")


def count_active_spans(spans: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Count active spans per value, returning tick ranges over which the count is constant."""
    start_event = struct(col("from_tick"), lit(1).alias("change"))
    end_event = struct((col("to_tick") + 1).alias("from_tick"), lit(-1).alias("change"))
    deltas = (
        spans.select(value_col, inline(array(start_event, end_event)))
        .groupBy(value_col, "from_tick")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy(value_col).orderBy("from_tick")
    return deltas.select(
        value_col,
        "from_tick",
        (lead("from_tick").over(window) - 1).alias("to_tick"),
        F.sum("change").over(window).alias(count_col),
    ).filter(col(count_col) > 0)
