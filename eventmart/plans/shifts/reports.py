"""Shift reports built from the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.times import Ticks
from eventmart.plans.shifts import (
    activity,
    alert_review,
    lengths,
    long_shifts,
    sessions,
)
from eventmart.scratch import materialize
from eventmart.warehouse import SettingsOrFolder, Warehouse


def shift_sessions(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each employee's shifts in the lookback window (two weeks by default)."""
    return _shifts(_load_shift_window(spark, settings))


def entry_previous_event(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each entry with its previous event and a shift-start flag."""
    warehouse = Warehouse(spark, settings)
    return sessions.explain_entries(
        warehouse.turnstile, warehouse.as_of, warehouse.shift_rules
    )


def long_open_shifts(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return all long open shifts, including those of employees with no prior shift."""
    warehouse = _load_shift_window(spark, settings)
    return long_shifts.build_roster(
        warehouse.turnstile,
        warehouse.employees,
        warehouse.departments,
        Ticks(warehouse.as_of),
        warehouse.shift_rules,
    )


def long_shift_alert_outcomes(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Count true long-shift alerts and false positives from missed badge reads, per office."""
    warehouse = Warehouse(spark, settings)
    return alert_review.count_alert_outcomes(
        warehouse.turnstile, warehouse.as_of, warehouse.shift_rules
    )


def long_shifts_with_breaks(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Find employees still on site whose long shift raises no alert because they took a break."""
    warehouse = _load_shift_window(spark, settings)
    return alert_review.find_missed_long_shifts(
        warehouse.turnstile, warehouse.as_of, warehouse.shift_rules
    )


def typical_shift_lengths(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return the typical, minimum and maximum shift length per employee."""
    warehouse = _load_shift_window(spark, settings)
    return lengths.aggregate_by_employee(
        _shifts(warehouse), warehouse.shift_rules
    ).drop("total_h")


def department_shift_rollup(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Roll up shift counts, long shifts and mean length across three department levels."""
    warehouse = _load_shift_window(spark, settings)
    return lengths.roll_up_by_department(
        _shifts(warehouse),
        warehouse.employees,
        warehouse.departments,
        warehouse.shift_rules,
    )


def shift_gap_sensitivity(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Compare detected shifts and alerts across alternative gap thresholds."""
    warehouse = _load_shift_window(spark, settings)
    return lengths.compute_gap_sensitivity(
        warehouse.turnstile, warehouse.as_of, warehouse.shift_rules
    )


def shift_operation_totals(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Return operation totals and the longest idle period per shift."""
    warehouse = _load_shift_window(spark, settings)
    return activity.aggregate_shift_operations(
        _load_distinct_shifts(warehouse),
        _load_recent_operations(warehouse),
        warehouse.as_of,
    )


def output_by_shift_hour(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return output per shift by hours since the shift started."""
    warehouse = _load_shift_window(spark, settings)
    return activity.aggregate_output_by_hour(
        _load_distinct_shifts(warehouse), _load_recent_operations(warehouse)
    )


def shift_breaks_and_rest(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each closed shift's breaks and subsequent rest, to detect uninterrupted work."""
    warehouse = _load_shift_window(spark, settings)
    events = sessions.filter_recent_events(
        warehouse.turnstile, warehouse.as_of, warehouse.shift_rules
    )
    return activity.compute_breaks_and_rest(events, warehouse.shift_rules)


def _load_shift_window(spark: SparkSession, settings: SettingsOrFolder) -> Warehouse:
    warehouse = Warehouse(spark, settings)
    lookback_days = warehouse.shift_rules.lookback_days
    warehouse.looking_back(turnstile=lookback_days, operations=lookback_days)
    return warehouse


def _shifts(warehouse: Warehouse) -> DataFrame:
    return sessions.build_shifts(
        warehouse.turnstile, warehouse.as_of, warehouse.shift_rules
    )


def _load_distinct_shifts(warehouse: Warehouse) -> DataFrame:
    return materialize(sessions.deduplicate_shifts(_shifts(warehouse)))


def _load_recent_operations(warehouse: Warehouse) -> DataFrame:
    return activity.filter_recent_operations(
        warehouse.operations, warehouse.as_of, warehouse.shift_rules
    )
