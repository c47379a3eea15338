"""Presence report entry points that read from the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans.presence import attendance, faults, intervals
from eventmart.scratch import materialize
from eventmart.warehouse import SettingsOrFolder, Warehouse


def presence_intervals(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return the intervals each employee spent on site."""
    data = Warehouse(spark, settings)
    data.looking_back(turnstile=data.settings.history_days)
    return intervals.build_presence_intervals(
        data.turnstile, data.as_of, data.settings.history_days
    )


def office_hourly_headcount(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Compute hourly attendance and peak occupancy per office."""
    complete_intervals = intervals.filter_complete_intervals(
        presence_intervals(spark, settings)
    )
    return attendance.compute_hourly_headcount(materialize(complete_intervals))


def daily_timesheet(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Compute each employee's daily time on site, rolling 7-day total and consecutive workdays."""
    return attendance.build_timesheet(
        intervals.filter_complete_intervals(presence_intervals(spark, settings))
    )


def turnstile_sequence_faults(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Count missing and inconsistent gate events per office and day."""
    data = Warehouse(spark, settings)
    return faults.count_sequence_faults(data.turnstile, data.as_of)


def operations_outside_presence(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Count operations logged for employees who had exited or had no prior gate event."""
    data = Warehouse(spark, settings)
    return faults.find_work_while_absent(data.operations, data.turnstile, data.as_of)
