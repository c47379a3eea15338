"""Shift length statistics by employee and department, and gap threshold sensitivity analysis."""

import itertools
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bround,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
)

from eventmart.operators.sequence import Sequencer
from eventmart.operators.sets import union_by_name
from eventmart.plans.shifts.long_shifts import is_long, shift_age_hours
from eventmart.plans.shifts.sessions import (
    add_shift_bounds,
    get_entries_with_previous_event,
    is_open,
    shift_length_hours,
    filter_recent_events,
    starts_shift,
)
from eventmart.plans.workload.departments import DEPARTMENT_LEVELS, with_departments
from eventmart.rules import ShiftRules


def aggregate_by_employee(shifts: DataFrame, rules: ShiftRules) -> DataFrame:
    """Summarize closed shifts per employee. Mean length is rounded half-to-even to whole hours."""
    return (
        shifts.filter(~is_open())
        .groupBy("employee_id")
        .agg(
            count("*").alias("n_shifts"),
            bround(avg(shift_length_hours())).alias("avg_smena_duration"),
            F.min(shift_length_hours()).alias("min_h"),
            F.max(shift_length_hours()).alias("max_h"),
            count_if(shift_length_hours() >= rules.long_from_h).alias("n_long"),
            F.sum(shift_length_hours()).alias("total_h"),
        )
    )


def roll_up_by_department(
    shifts: DataFrame, employees: DataFrame, departments: DataFrame, rules: ShiftRules
) -> DataFrame:
    """Roll up closed shifts through three department levels to a grand total.

    Each employee has one department, so rolling up per-employee rows needs no distinct count.
    """
    rollup_keys = DEPARTMENT_LEVELS[::-1]
    n_aggregated_levels = bit_count(grouping_id())
    return (
        with_departments(aggregate_by_employee(shifts, rules), employees, departments)
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - n_aggregated_levels).alias("detail_level"),
            F.sum("n_shifts").alias("n_shifts"),
            count("*").alias("n_employees"),
            F.sum("n_long").alias("n_long"),
            (F.sum("total_h") / F.sum("n_shifts")).alias("avg_h"),
        )
        .select(
            "detail_level", *rollup_keys, "n_shifts", "n_employees", "n_long", "avg_h"
        )
    )


def compute_gap_sensitivity(
    turnstile: DataFrame,
    as_of: datetime,
    rules: ShiftRules,
    exit_gaps_h: Sequence[int] = (5, 7, 9),
    entry_gaps_h: Sequence[int] = (16, 22, 28),
) -> DataFrame:
    """Compute shift and alert metrics for each pair of exit and entry gap thresholds.

    The log is shuffled and sorted once. Only entries that start a shift under the lowest thresholds
    are evaluated against the other pairs.
    """
    gap_columns = ("exit_gap_h", "entry_gap_h")
    gap_pairs = itertools.product(exit_gaps_h, entry_gaps_h)
    exploded_pairs = inline(
        array(*(struct(*map(lit, pair)) for pair in gap_pairs))
    ).alias(*gap_columns)

    events = filter_recent_events(turnstile, as_of, rules)
    sequencer = Sequencer.fit(events, ["employee_id"], "dt")
    starts = (
        get_entries_with_previous_event(events, sequencer)
        .filter(starts_shift(min(exit_gaps_h), min(entry_gaps_h)))
        .select("*", exploded_pairs)
        .filter(starts_shift(*map(col, gap_columns)))
    )
    shifts = add_shift_bounds(starts, sequencer.within(*gap_columns)).select(
        *gap_columns,
        is_open().alias("is_open"),
        (is_open() & is_long(shift_age_hours(turnstile, as_of, rules), rules)).alias(
            "is_alert"
        ),
        shift_length_hours().alias("length_h"),
    )
    threshold_grid = turnstile.sparkSession.range(1, numPartitions=1).select(
        exploded_pairs
    )
    return (
        union_by_name(shifts, threshold_grid)
        .groupBy(*gap_columns)
        .agg(
            count("is_open").alias("n_shifts"),
            count_if("is_open").alias("n_open"),
            count_if("is_alert").alias("n_alerts"),
            avg("length_h").alias("avg_h"),
        )
    )
