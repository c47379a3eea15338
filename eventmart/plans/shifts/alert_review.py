"""False positive and false negative analysis for the long-shift alert."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import is_at_or_before, hour_diff, to_time_column
from eventmart.operators.sequence import Sequencer, min_after
from eventmart.plans.shifts.long_shifts import is_long, shift_age_hours
from eventmart.plans.shifts.sessions import (
    ENTRY,
    EXIT,
    deduplicate_shifts,
    get_entries_with_previous_event,
    encode_event,
    filter_gate_events,
    decode_event_direction,
    decode_event_time,
    filter_recent_events,
    sessionize,
    starts_shift,
)
from eventmart.rules import ShiftRules


def count_alert_outcomes(
    turnstile: DataFrame, as_of: datetime, rules: ShiftRules
) -> DataFrame:
    """Count shifts in the full log that reached the alert threshold, by office and outcome.

    An exit within the alert range confirms a long shift. A later exit, another entry, or no event
    by the end of that range indicates missed badge reads. The remaining shifts are still open.
    """
    events = filter_gate_events(turnstile).filter(is_at_or_before(as_of))
    sequencer = Sequencer.fit(events, ["employee_id"], "dt")
    open_hours = hour_diff(
        "dt", coalesce(decode_event_time("next_mark"), to_time_column(as_of))
    )
    alerts = (
        get_entries_with_previous_event(
            sequencer.scan(events, next_mark=min_after(encode_event())), sequencer
        )
        .filter(
            starts_shift(rules.exit_gap_h, rules.entry_gap_h)
            & (open_hours >= rules.long_from_h)
        )
        .select(
            "employee_id",
            null_to_zero("office_id").alias("office_id"),
            "dt",
            "next_mark",
        )
        .distinct()
    )
    is_confirmed = (decode_event_direction("next_mark") == EXIT) & is_long(
        open_hours, rules
    )
    is_pending = col("next_mark").isNull() & is_long(open_hours, rules)
    return alerts.groupBy("office_id").agg(
        count("*").alias("n_alerts"),
        count_if(is_confirmed).alias("n_confirmed"),
        (count("*") - count_if(is_confirmed | is_pending)).alias("n_missed_reads"),
        count_if(is_pending).alias("n_still_open"),
    )


def find_missed_long_shifts(
    turnstile: DataFrame, as_of: datetime, rules: ShiftRules
) -> DataFrame:
    """Find shifts in the alert age range treated as closed despite ending at the latest entry."""
    events = filter_recent_events(turnstile, as_of, rules)
    employees_on_site = (
        events.groupBy("employee_id")
        .agg(F.max(encode_event()).alias("mark"))
        .filter(decode_event_direction("mark") == ENTRY)
    )
    return (
        deduplicate_shifts(sessionize(events, rules))
        .withColumn("diff_h", shift_age_hours(turnstile, as_of, rules))
        .filter(is_long(col("diff_h"), rules))
        .join(employees_on_site, "employee_id")
        .filter(col("dt_smena_end") == decode_event_time("mark"))
        .withColumnRenamed("dt_smena_end", "dt_last_entry")
        .drop("mark")
    )
