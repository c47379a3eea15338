"""Sessionize entry and exit events into shifts.

Spark's `session_window` is unsuitable: only an entry can start a shift, the gap threshold
depends on the previous event, and gaps are measured in clock hours.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from eventmart.functions.times import Time, is_at_or_before, hour_diff, within_lookback
from eventmart.operators.sequence import Sequencer, max_before, partition_max, min_after
from eventmart.rules import ShiftRules

ENTRY, EXIT = 1, 0
SHIFT_KEY = ("employee_id", "dt_smena_start", "dt_smena_end")


def is_gate_event() -> Column:
    """Check whether a badge read has an employee ID and a valid direction."""
    return col("employee_id").isNotNull() & col("is_in").isin(ENTRY, EXIT)


def filter_gate_events(turnstile: DataFrame) -> DataFrame:
    """Return badge reads with an employee ID and a valid direction."""
    return turnstile.filter(is_gate_event())


def filter_recent_events(
    turnstile: DataFrame, as_of: Time, rules: ShiftRules
) -> DataFrame:
    """Return the gate events in a run's lookback window. The window may truncate a shift."""
    return filter_gate_events(turnstile).filter(
        within_lookback(as_of, rules.lookback_days)
    )


def encode_event() -> Column:
    """Pack timestamp and direction into one integer that sorts by time, entries last on ties."""
    return unix_micros("dt") * 2 + col("is_in")


def decode_event_time(encoded_col: str) -> Column:
    """Extract the timestamp from an `encode_event` value."""
    return timestamp_micros(shiftright(encoded_col, 1))


def decode_event_direction(encoded_col: str) -> Column:
    """Extract the direction from an `encode_event` value."""
    return col(encoded_col).bitwiseAND(1).cast("int")


def build_shifts(turnstile: DataFrame, as_of: datetime, rules: ShiftRules) -> DataFrame:
    """Build each employee's shifts in the lookback window; see `sessionize`."""
    return sessionize(filter_recent_events(turnstile, as_of, rules), rules)


def sessionize(
    events: DataFrame, rules: ShiftRules, sequencer: Sequencer | None = None
) -> DataFrame:
    """Return one row per entry that starts a shift, including duplicate entries.

    A shift ends at its last event before the next shift starts. It is open (null end) only if no
    event follows its start, so the shift of an employee back from a break counts as closed.
    """
    sequencer = sequencer or Sequencer.fit(events, ["employee_id"], "dt")
    starts = get_entries_with_previous_event(events, sequencer).filter(
        starts_shift(rules.exit_gap_h, rules.entry_gap_h)
    )
    return add_shift_bounds(starts, sequencer).select(
        *sequencer.keys, "office_id", "dt_smena_start", "dt_smena_end"
    )


def get_entries_with_previous_event(
    events: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Return each entry with the latest strictly earlier event and its key's last event time."""
    with_previous = sequencer.scan(
        events,
        previous_mark=max_before(encode_event()),
        dt_last=partition_max(col("dt")),
    )
    return with_previous.filter(col("is_in") == ENTRY).withColumns(
        {
            "dt_prev": decode_event_time("previous_mark"),
            "is_in_prev": decode_event_direction("previous_mark"),
            "gap_h": hour_diff(decode_event_time("previous_mark"), "dt"),
        }
    )


def starts_shift(exit_gap_h: Column | int, entry_gap_h: Column | int) -> Column:
    """Check whether an entry has no previous event or its gap exceeds the threshold.

    Expects the columns added by `get_entries_with_previous_event`.
    """
    gap_threshold = when(col("is_in_prev") == ENTRY, entry_gap_h).otherwise(exit_gap_h)
    return coalesce(col("gap_h") > gap_threshold, lit(True))


def add_shift_bounds(starts: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Add `dt_smena_start` and `dt_smena_end` to starts from `get_entries_with_previous_event`.

    A shift with only an entry is treated as a missed exit and takes the next shift's end time.
    Starts are hours apart, so even a shared badge produces few rows.
    """
    sequencer = sequencer.sparse()
    with_last_event = sequencer.scan(starts, dt_before_next=min_after(col("dt_prev")))
    last_event_time = coalesce("dt_before_next", "dt_last")
    with_next_shift = sequencer.scan(
        with_last_event, dt_next_last_event=min_after(last_event_time)
    )
    end_time = coalesce(
        when(last_event_time > col("dt"), last_event_time), "dt_next_last_event"
    )
    return with_next_shift.withColumns(
        {"dt_smena_start": col("dt"), "dt_smena_end": end_time}
    )


def is_open() -> Column:
    """Check whether a shift has no end time."""
    return col("dt_smena_end").isNull()


def shift_length_hours() -> Column:
    """Return the shift length in clock hours, or null for an open shift."""
    return hour_diff("dt_smena_start", "dt_smena_end")


def deduplicate_shifts(shifts: DataFrame) -> DataFrame:
    """Return one row per shift, dropping duplicates caused by repeated entry reads."""
    return shifts.select(*SHIFT_KEY).distinct()


def explain_entries(
    turnstile: DataFrame, as_of: datetime, rules: ShiftRules
) -> DataFrame:
    """Return every entry up to `as_of` with its previous event and a shift-start flag."""
    events = filter_gate_events(turnstile).filter(is_at_or_before(as_of))
    return get_entries_with_previous_event(
        events, Sequencer.fit(events, ["employee_id"], "dt")
    ).select(
        "employee_id",
        "office_id",
        "dt",
        "dt_prev",
        "is_in_prev",
        col("gap_h").alias("diff_h"),
        starts_shift(rules.exit_gap_h, rules.entry_gap_h).alias("starts_shift"),
    )
