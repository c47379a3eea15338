"""Predict the length of a shift as of its start time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    median,
    unix_seconds,
)

from eventmart.functions.times import HOUR_SECONDS, hour_of_day, seconds_between
from eventmart.operators.sequence import Sequencer
from eventmart.plans.shifts.sessions import (
    add_shift_bounds,
    deduplicate_shifts,
    get_entries_with_previous_event,
    is_open,
    shift_length_hours,
    filter_recent_events,
    sessionize,
    starts_shift,
)
from eventmart.rules import ShiftRules
from eventmart.scratch import measure

_STANDARD_SHIFT_MINUTES = 8 * 60


def predict(
    turnstile: DataFrame, cutoff: datetime, as_of: datetime, rules: ShiftRules
) -> DataFrame:
    """Return the actual and predicted length of each closed shift started at or after `cutoff`.

    Schedules are regular, but missed badge reads produce multi-day outliers, so the model uses
    medians: the employee's median, falling back to the median for the start hour and then the
    global median. Lengths are rounded to whole minutes to bound the memory an exact median needs.
    """
    events = filter_recent_events(turnstile, as_of, rules)
    sequencer = Sequencer.fit(events, ["employee_id"], "dt")
    history = measure(
        get_finalized_shifts(events, cutoff, rules, sequencer),
        minutes=median("minutes"),
    )
    # Use the lower median: each employee has few shifts, and missed reads mostly inflate lengths.
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)")
    employee_medians = history.rows.groupBy("employee_id").agg(
        lower_median.alias("own")
    )
    start_hour_medians = history.rows.groupBy("start_hour").agg(
        median("minutes").alias("peers")
    )
    global_median = history.figures["minutes"] or _STANDARD_SHIFT_MINUTES

    # Length is counted in hour boundaries crossed, so subtract 0.5 for the expected partial hour
    # at the end of the shift.
    hour_offset = unix_seconds("dt_smena_start") % HOUR_SECONDS / HOUR_SECONDS
    predicted_hours = (
        hour_offset + coalesce("own", "peers", lit(global_median)) / 60 - 0.5
    )
    return (
        deduplicate_shifts(sessionize(events, rules, sequencer))
        .filter(~is_open() & (col("dt_smena_start") >= cutoff))
        .withColumn("start_hour", hour_of_day("dt_smena_start"))
        .join(employee_medians, "employee_id", "left")
        .join(broadcast(start_hour_medians), "start_hour", "left")
        .select(
            "employee_id",
            "dt_smena_start",
            shift_length_hours().alias("actual_h"),
            greatest(predicted_hours, lit(0.0)).alias("predicted_h"),
        )
    )


def get_finalized_shifts(
    events: DataFrame, cutoff: datetime, rules: ShiftRules, sequencer: Sequencer
) -> DataFrame:
    """Return shifts that events at or after `cutoff` cannot extend, with their length in `minutes`.

    An unmatched exit extends the latest shift regardless of the gap, so an end time is final only
    once a later shift has started.
    """
    entries = get_entries_with_previous_event(
        events.filter(col("dt") < cutoff), sequencer
    )
    shifts = add_shift_bounds(
        entries.filter(starts_shift(rules.exit_gap_h, rules.entry_gap_h)), sequencer
    )
    return deduplicate_shifts(
        shifts.filter(col("dt_smena_end") < col("dt_last"))
    ).select(
        "employee_id",
        hour_of_day("dt_smena_start").alias("start_hour"),
        F.round(seconds_between("dt_smena_start", "dt_smena_end") / 60).alias(
            "minutes"
        ),
    )
