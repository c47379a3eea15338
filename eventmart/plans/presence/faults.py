"""Consistency checks within the turnstile log and against the operations log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import is_at_or_before, utc_day
from eventmart.operators.asof import AsofCandidates, asof_join
from eventmart.operators.sequence import Sequencer, lag
from eventmart.plans.shifts.sessions import ENTRY, EXIT, filter_gate_events


def count_sequence_faults(turnstile: DataFrame, as_of: datetime) -> DataFrame:
    """Count gate events inconsistent with the employee's previous event, per office and day."""
    events = (
        filter_gate_events(turnstile)
        .filter(is_at_or_before(as_of))
        .withColumn("office_id", null_to_zero("office_id"))
    )
    sequencer = Sequencer.fit(events, ["employee_id"], "dt")
    with_previous = sequencer.walk(
        sequencer.distinct(events),
        then_by=["is_in", "office_id"],
        before=lag(struct("dt", "is_in", "office_id")),
    )
    is_entry = col("is_in") == ENTRY
    follows_entry = col("before.is_in") == ENTRY
    office_changed = col("office_id") != col("before.office_id")
    return with_previous.groupBy("office_id", utc_day("dt").alias("event_day")).agg(
        count("*").alias("n_events"),
        count_if(is_entry & follows_entry).alias("n_double_entry"),
        count_if(~is_entry & ~follows_entry).alias("n_double_exit"),
        count_if(~is_entry & follows_entry & office_changed).alias("n_other_office"),
        count_if(col("dt") == col("before.dt")).alias("n_same_second"),
    )


def with_last_gate_event(
    operations: DataFrame, turnstile: DataFrame, as_of: datetime
) -> DataFrame:
    """As-of join operations to the employee's last gate event, adding `dt_gate` and `is_in`."""
    employee_operations = operations.filter(
        col("employee_id").isNotNull() & is_at_or_before(as_of)
    )
    gate_events = (
        filter_gate_events(turnstile)
        .filter(is_at_or_before(as_of))
        .select("employee_id", col("dt").alias("dt_gate"), "is_in")
    )
    return asof_join(
        employee_operations,
        AsofCandidates(gate_events, "dt_gate"),
        by=["employee_id"],
        time="dt",
    )


def find_work_while_absent(
    operations: DataFrame, turnstile: DataFrame, as_of: datetime
) -> DataFrame:
    """Find days with operations logged for an employee who had exited or had never badged in."""
    matched = with_last_gate_event(
        operations.select("employee_id", "dt"), turnstile, as_of
    )
    daily_counts = matched.groupBy("employee_id", utc_day("dt").alias("work_day")).agg(
        count("*").alias("qty_opers"),
        count_if(col("is_in") == EXIT).alias("n_outside"),
        count_if(col("is_in").isNull()).alias("n_unseen"),
    )
    return daily_counts.filter(col("n_outside") + col("n_unseen") > 0)
