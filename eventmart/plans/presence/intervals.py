"""Presence intervals built by pairing each entry with the next gate event."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import to_time_column, within_lookback
from eventmart.operators.sequence import Sequencer, lead, lag
from eventmart.plans.shifts.sessions import ENTRY, EXIT, filter_gate_events


def deduplicate_gate_events(events: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Keep one event per employee and second, adding the next event's time and direction.

    Ties prefer entries over exits, then the highest `office_id`. A null `office_id` becomes 0.
    """
    preferred_event = F.max(
        struct("is_in", null_to_zero("office_id").alias("office_id"))
    )
    deduplicated = sequencer.group(events).agg(preferred_event.alias("kept"))
    with_adjacent = sequencer.walk(
        deduplicated,
        dt_before=lag(col("dt")),
        dt_next=lead(col("dt")),
        is_in_next=lead(col("kept.is_in")),
    )
    is_first = col("dt_before").isNull().alias("is_first")
    return with_adjacent.select(
        "employee_id", "dt", "kept.*", is_first, "dt_next", "is_in_next"
    )


def build_presence_intervals(
    turnstile: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    """Build each employee's presence intervals for the last `lookback_days` days.

    `interval_kind` indicates reliability: `complete` ends with an exit and `no_exit` with another
    entry, while `still_inside` and `already_inside` are truncated at the lookback window bounds.
    """
    events = filter_gate_events(turnstile).filter(within_lookback(as_of, lookback_days))
    is_entry = col("is_in") == ENTRY
    interval_kind = (
        when(~is_entry, "already_inside")
        .when(col("is_in_next") == EXIT, "complete")
        .when(col("is_in_next") == ENTRY, "no_exit")
        .otherwise("still_inside")
    )
    period_start = to_time_column(as_of - timedelta(days=lookback_days))
    next_or_period_end = coalesce("dt_next", to_time_column(as_of))
    return (
        deduplicate_gate_events(events, Sequencer.fit(events, ["employee_id"], "dt"))
        .filter(is_entry | col("is_first"))
        .select(
            "employee_id",
            when(is_entry, col("dt")).otherwise(period_start).alias("dt_from"),
            when(is_entry, next_or_period_end).otherwise(col("dt")).alias("dt_to"),
            "office_id",
            interval_kind.alias("interval_kind"),
        )
    )


def filter_complete_intervals(intervals: DataFrame) -> DataFrame:
    """Keep intervals that have both an entry and an exit."""
    return intervals.filter(col("interval_kind") == "complete").drop("interval_kind")
