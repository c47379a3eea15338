"""Hourly and daily attendance aggregated from complete presence intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from eventmart.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    periods_spanned,
    utc_day,
)


def compute_hourly_headcount(intervals: DataFrame) -> DataFrame:
    """Compute distinct employees, peak occupancy and person-seconds per office and hour.

    Arrivals and departures are pre-aggregated per second before the running sum, so each window
    partition has at most 3,601 rows regardless of office size. `intervals` is scanned twice.
    """
    group_keys = ["office_id", "period"]
    segments = _split_by_period(intervals, HOUR_SECONDS)
    attendance = segments.groupBy(*group_keys).agg(
        count_distinct("employee_id").alias("n_employees"),
        F.sum(col("until") - col("since")).alias("person_seconds"),
    )
    arrival = struct(col("since").alias("second"), lit(1).alias("change"))
    departure = struct(col("until").alias("second"), lit(-1).alias("change"))
    running_window = Window.partitionBy(*group_keys).orderBy("second")
    peaks = (
        segments.select(*group_keys, inline(array(arrival, departure)))
        .groupBy(*group_keys, "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("inside", F.sum("change").over(running_window))
        .groupBy(*group_keys)
        .agg(F.max("inside").alias("peak_inside"))
    )
    return attendance.join(peaks, group_keys).select(
        "office_id",
        timestamp_seconds("period").alias("dt_hour"),
        "n_employees",
        "peak_inside",
        "person_seconds",
    )


def build_timesheet(intervals: DataFrame) -> DataFrame:
    """Compute each employee's daily time on site, rolling 7-day total and consecutive workdays."""
    daily_totals = (
        _split_by_period(intervals, DAY_SECONDS)
        .groupBy("employee_id", "period")
        .agg(
            F.sum(col("until") - col("since")).alias("inside_seconds"),
            count("*").alias("n_intervals"),
        )
    )
    day = col("period")
    employee_window = Window.partitionBy("employee_id").orderBy(day)
    week_window = employee_window.rangeBetween(-6 * DAY_SECONDS, 0)
    is_streak_start = ~lag(day).over(employee_window).eqNullSafe(day - DAY_SECONDS)
    with_streak_start = daily_totals.withColumn(
        "streak_start", when(is_streak_start, day)
    )
    streak_days = (day - F.max("streak_start").over(employee_window)) / DAY_SECONDS + 1
    return with_streak_start.select(
        "employee_id",
        utc_day(timestamp_seconds(day)).alias("work_day"),
        "inside_seconds",
        "n_intervals",
        F.sum("inside_seconds").over(week_window).alias("week_seconds"),
        streak_days.cast("long").alias("streak_days"),
    )


def _split_by_period(intervals: DataFrame, period_seconds: int) -> DataFrame:
    """Split intervals at period boundaries; `period`, `since` and `until` are epoch seconds."""
    segments = intervals.withColumn(
        "period", explode(periods_spanned("dt_from", "dt_to", period_seconds))
    )
    return segments.select(
        "employee_id",
        "office_id",
        "period",
        greatest(unix_seconds("dt_from"), col("period")).alias("since"),
        least(unix_seconds("dt_to"), col("period") + period_seconds).alias("until"),
    )
