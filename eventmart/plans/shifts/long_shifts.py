"""Detect long open shifts at one or more run times."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import Ticks, hour_diff, within_lookback
from eventmart.operators.joins import lookup
from eventmart.operators.sequence import Sequencer
from eventmart.operators.sets import expand_copies
from eventmart.operators.sized import sized_join
from eventmart.operators.skew import may_be_hot
from eventmart.operators.snapshots import explode_ticks, build_state_history
from eventmart.plans.shifts.sessions import (
    ENTRY,
    encode_event,
    filter_gate_events,
    is_gate_event,
    is_open,
    shift_length_hours,
    decode_event_direction,
    decode_event_time,
    sessionize,
)
from eventmart.plans.workload.departments import DEPARTMENT_LEVELS, with_departments
from eventmart.rules import ShiftRules
from eventmart.scratch import Measured, materialize, measure
from eventmart.sources.schemas import BIGINT, DOUBLE, TIMESTAMP, schema
from eventmart.warehouse import Warehouse

SNAPSHOT_SCHEMA = schema(
    employee_id=BIGINT,
    office_id=BIGINT,
    dt_smena_start=TIMESTAMP,
    parent2_dept_id=BIGINT,
    prodtype_id=BIGINT,
    diff_h=BIGINT,
    avg_smena_duration=DOUBLE,
    prodtypepart_id=BIGINT,
    qty_opers=BIGINT,
    dt_last_load=TIMESTAMP,
)
STAFF_LOOKUP_TABLES = ("employees", "departments", "prod_types")


@dataclass(frozen=True)
class StaffTables:
    """Tables used to enrich shift snapshots with employee operations and departments."""

    operations: DataFrame
    employees: DataFrame
    departments: DataFrame
    prod_types: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse, first_run: datetime) -> "StaffTables":
        """Read the configured tables, validating each schema."""
        warehouse.looking_back(
            first_run, operations=warehouse.shift_rules.recent_work_days
        )
        return cls(*warehouse.read_all("operations", *STAFF_LOOKUP_TABLES))


def is_long(hours: Column, rules: ShiftRules) -> Column:
    """Check whether an open shift's age is in the alert range. Older ones count as missed exits."""
    return hours.between(rules.long_from_h, rules.long_to_h)


def shift_age_hours(turnstile: DataFrame, as_of: datetime, rules: ShiftRules) -> Column:
    """Return the clock hours from shift start to the latest read across all badges."""
    reads = turnstile.filter(within_lookback(as_of, rules.lookback_days))
    return hour_diff("dt_smena_start", reads.agg(F.max("dt")).scalar())


def find_candidates(turnstile: DataFrame, runs: Ticks, rules: ShiftRules) -> Measured:
    """Return `employee_id`, `tick` and `diff_h` where the latest event is an entry in alert range.

    An open shift always starts at the employee's latest event, so no other employee can qualify.
    This cheap aggregation avoids shuffling their events and operations. It also counts `n_reads`
    per badge, so hot keys can be ruled out without sampling.

    Age is measured against the latest read across all badges rather than the run time, so that a
    stalled turnstile feed does not make every shift look long.
    """
    reads = turnstile.filter(runs.any_within_lookback(rules.lookback_days)).withColumns(
        {"mark": when(is_gate_event(), encode_event()), "n_reads": lit(1)}
    )
    aggregations = {
        "mark": F.max("mark"),
        "dt": F.max("dt"),
        "n_reads": F.sum("n_reads"),
    }
    badge_history = materialize(
        build_state_history(reads, ["employee_id"], aggregations, runs)
    )
    latest_reads = build_state_history(
        badge_history, [], {"dt": F.max("dt")}, runs
    ).withColumnRenamed("dt", "dt_clock")
    open_entries = explode_ticks(
        badge_history.filter(decode_event_direction("mark") == ENTRY)
    )
    latest_read_per_run = broadcast(explode_ticks(latest_reads))
    entry_ages = open_entries.join(latest_read_per_run, "tick").select(
        "employee_id",
        "tick",
        hour_diff(decode_event_time("mark"), "dt_clock").alias("diff_h"),
        "n_reads",
    )
    return measure(
        entry_ages.filter(is_long(col("diff_h"), rules)), most_reads=F.max("n_reads")
    )


def get_open_shifts(
    turnstile: DataFrame, candidates: Measured, runs: Ticks, rules: ShiftRules
) -> DataFrame:
    """Return the candidates' open shifts per run, with duplicate entries counted in `copies`.

    `avg_smena_duration` is the employee's mean shift length, or null if they have no closed shift.
    """
    group_keys = ["employee_id", "tick", "diff_h"]
    events = _expand_by_run(
        filter_gate_events(turnstile), candidates, runs, rules.lookback_days
    )
    sequencer = Sequencer(tuple(group_keys), "dt")
    if _may_have_hot_key(candidates):
        events = materialize(events)
        sequencer = Sequencer.fit(events, group_keys, "dt")
    grouped = (
        sessionize(events, rules, sequencer)
        .groupBy(
            *group_keys,
            when(is_open(), col("office_id")).alias("office_id"),
            when(is_open(), col("dt_smena_start")).alias("dt_smena_start"),
        )
        .agg(
            count("*").alias("copies"),
            bround(avg(shift_length_hours())).alias("closed_h"),
        )
    )
    avg_length = F.max("closed_h").over(Window.partitionBy(*group_keys))
    return (
        grouped.withColumn("avg_smena_duration", avg_length)
        .filter(col("dt_smena_start").isNotNull())
        .drop("closed_h")
    )


def build_roster(
    turnstile: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    run: Ticks,
    rules: ShiftRules,
) -> DataFrame:
    """Return all long open shifts with three department levels, even without a prior shift."""
    candidates = find_candidates(turnstile, run, rules)
    shifts = get_open_shifts(turnstile, candidates, run, rules)
    columns = [
        "employee_id",
        "office_id",
        "dt_smena_start",
        "diff_h",
        *DEPARTMENT_LEVELS,
    ]
    enriched = with_departments(shifts, employees, departments).select(
        *columns, "copies"
    )
    return _explode_duplicates(enriched, candidates)


def snapshots(
    turnstile: DataFrame, staff: StaffTables, runs: Ticks, rules: ShiftRules
) -> DataFrame:
    """Build the long-shift snapshots for all runs in one plan, identified by `dt_last_load`.

    A snapshot has one row per long open shift and recent operation type, or one zero-filled row for
    an employee with no operations. Employees with no closed shift to compare against are excluded.
    """
    candidates = find_candidates(turnstile, runs, rules)
    shifts = get_open_shifts(turnstile, candidates, runs, rules).dropna(
        subset=["avg_smena_duration"]
    )
    operation_counts = (
        _expand_by_run(staff.operations, candidates, runs, rules.recent_work_days)
        .groupBy(
            "employee_id", "tick", null_to_zero("prodtype_id").alias("prodtype_id")
        )
        .agg(count("*").alias("qty_opers"))
    )
    enriched = (
        with_departments(shifts, staff.employees, staff.departments)
        .join(
            lookup(operation_counts, staff.prod_types), ["employee_id", "tick"], "left"
        )
        .fillna(0, subset=["prodtype_id", "prodtypepart_id", "qty_opers"])
        .withColumn("dt_last_load", runs.time_of("tick"))
    )
    return _explode_duplicates(
        enriched.select(*SNAPSHOT_SCHEMA.names, "copies"), candidates
    )


def _may_have_hot_key(candidates: Measured) -> bool:
    return may_be_hot(
        candidates.rows.sparkSession, candidates.figures["most_reads"] or 0
    )


def _explode_duplicates(df: DataFrame, candidates: Measured) -> DataFrame:
    """Repeat each row `copies` times. Only a hot key can have too many copies for one task."""
    if _may_have_hot_key(candidates):
        return expand_copies(df).drop("copy_no")
    return df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")


def _expand_by_run(
    events: DataFrame, candidates: Measured, runs: Ticks, lookback_days: int
) -> DataFrame:
    """Emit each event once per run whose candidates and lookback window both include it."""
    candidate_events = sized_join(
        events.filter(runs.any_within_lookback(lookback_days)),
        candidates,
        "employee_id",
    )
    return candidate_events.filter(within_lookback(runs.time_of("tick"), lookback_days))
