"""Shift activity metrics: operations, idle time and breaks.

Functions that take the output of `deduplicate_shifts` scan it twice, so materialize it first.
Shifts can overlap, in which case an event counts toward each shift that contains it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    sequence,
)

from eventmart.functions.aggregates import total
from eventmart.functions.ids import null_to_zero, item_id_or_null
from eventmart.functions.times import (
    hour_diff,
    seconds_between,
    to_time_column,
    within_lookback,
)
from eventmart.operators.joins import interval_join
from eventmart.operators.sequence import Sequencer, max_before
from eventmart.operators.sets import union_by_name
from eventmart.operators.skew import HotKeys
from eventmart.plans.presence.intervals import deduplicate_gate_events
from eventmart.plans.shifts.sessions import (
    ENTRY,
    EXIT,
    SHIFT_KEY,
    deduplicate_shifts,
    is_open,
    shift_length_hours,
    sessionize,
)
from eventmart.rules import ShiftRules
from eventmart.scratch import materialize

_SHIFT_ID = ["employee_id", "dt_smena_start"]
_SHIFT_BOUND_COLUMNS = ("dt_smena_start", "dt_smena_end")


def filter_recent_operations(
    operations: DataFrame, as_of: datetime, rules: ShiftRules
) -> DataFrame:
    """Keep operations that have an employee and fall within the shift lookback window."""
    has_employee = col("employee_id").isNotNull()
    return operations.filter(has_employee & within_lookback(as_of, rules.lookback_days))


def aggregate_shift_operations(
    shifts: DataFrame, operations: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute operation totals and maximum idle time per shift. Open shifts extend to `as_of`."""
    shift_intervals = shifts.withColumn(
        "dt_until", coalesce("dt_smena_end", to_time_column(as_of))
    )
    sequencer = Sequencer.fit(operations, ["employee_id"], "dt")
    with_previous = sequencer.scan(operations, dt_before=max_before(col("dt"))).select(
        "employee_id", "item_id", "dt", "dt_before"
    )
    idle_before = seconds_between(greatest("dt_before", "dt_smena_start"), "dt")
    totals = (
        interval_join(
            with_previous,
            shift_intervals,
            sequencer.hot_keys,
            "dt",
            ("dt_smena_start", "dt_until"),
        )
        .groupBy(*_SHIFT_ID)
        .agg(
            count("*").alias("qty_opers"),
            count_distinct(item_id_or_null()).alias("n_items"),
            F.min("dt").alias("dt_first"),
            F.max("dt").alias("dt_last"),
            F.max(idle_before).alias("idle_before"),
        )
    )
    idle_at_end = seconds_between(coalesce("dt_last", "dt_smena_start"), "dt_until")
    return shift_intervals.join(totals, _SHIFT_ID, "left").select(
        *SHIFT_KEY,
        null_to_zero("qty_opers").alias("qty_opers"),
        null_to_zero("n_items").alias("n_items"),
        "dt_first",
        "dt_last",
        greatest("idle_before", idle_at_end).alias("max_idle_seconds"),
    )


def aggregate_output_by_hour(shifts: DataFrame, operations: DataFrame) -> DataFrame:
    """Compute average operations per closed shift by clock-hour offset from the shift start."""
    closed_shifts = shifts.filter(~is_open())
    operation_times = operations.select("employee_id", "dt")
    operation_counts = (
        interval_join(
            operation_times,
            closed_shifts,
            HotKeys.find(operation_times, "employee_id"),
            "dt",
            _SHIFT_BOUND_COLUMNS,
        )
        .groupBy(hour_diff("dt_smena_start", "dt").alias("shift_hour"))
        .agg(count("*").alias("qty_opers"))
    )
    shift_counts = (
        closed_shifts.groupBy(shift_length_hours().alias("length_h"))
        .agg(count("*").alias("n_shifts"))
        .select(explode(sequence(lit(0), "length_h")).alias("shift_hour"), "n_shifts")
    )
    return (
        union_by_name(operation_counts, shift_counts)
        .groupBy("shift_hour")
        .agg(total("n_shifts").alias("n_shifts"), total("qty_opers").alias("qty_opers"))
        .withColumn("opers_per_shift", col("qty_opers") / col("n_shifts"))
    )


def compute_breaks_and_rest(events: DataFrame, rules: ShiftRules) -> DataFrame:
    """Compute each closed shift's break totals and clock hours of rest before the next shift."""
    sequencer = Sequencer.fit(events, ["employee_id"], "dt")
    shifts = materialize(deduplicate_shifts(sessionize(events, rules, sequencer)))
    absences = (
        deduplicate_gate_events(events, sequencer)
        .filter((col("is_in") == EXIT) & (col("is_in_next") == ENTRY))
        .select("employee_id", "dt", "dt_next")
    )
    breaks = (
        interval_join(absences, shifts, sequencer.hot_keys, "dt", _SHIFT_BOUND_COLUMNS)
        .filter(col("dt_next") <= col("dt_smena_end"))
        .groupBy(*_SHIFT_ID)
        .agg(
            count("*").alias("n_breaks"),
            F.sum(seconds_between("dt", "dt_next")).alias("break_seconds"),
        )
    )
    # Shift starts are hours apart, so window partitions stay small even for a shared badge.
    next_start = lead("dt_smena_start").over(
        Window.partitionBy("employee_id").orderBy("dt_smena_start")
    )
    with_rest_hours = shifts.withColumn(
        "rest_h", hour_diff("dt_smena_end", next_start)
    ).filter(~is_open())
    return with_rest_hours.join(breaks, _SHIFT_ID, "left").select(
        *SHIFT_KEY,
        null_to_zero("n_breaks").alias("n_breaks"),
        null_to_zero("break_seconds").alias("break_seconds"),
        "rest_h",
    )
