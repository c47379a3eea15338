"""Streaming jobs on turnstile events."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    isnull,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import (
    EPOCH,
    Ticks,
    hour_diff,
    instant,
    add_duration,
    format_compact_timestamp,
)
from eventmart.operators.sequence import Sequencer
from eventmart.operators.sets import diff_by_key, union_by_name
from eventmart.operators.sized import sized_join
from eventmart.plans.shifts.long_shifts import (
    SNAPSHOT_SCHEMA,
    StaffTables,
    is_long,
    snapshots,
)
from eventmart.plans.shifts.sessions import (
    ENTRY,
    EXIT,
    SHIFT_KEY,
    add_shift_bounds,
    get_entries_with_previous_event,
    filter_gate_events,
    filter_recent_events,
    starts_shift,
)
from eventmart.scratch import Measured, materialize, measure
from eventmart.sinks.tables import HistoryTable, Table
from eventmart.sources.schemas import BIGINT, LOG_SCHEMAS, TIMESTAMP, schema
from eventmart.streaming.job import BATCHES_PER_TRIM, ClockedJob, StreamJob, batch_label
from eventmart.warehouse import SettingsOrFolder

BOARD_SCHEMA = schema(
    office_id=BIGINT, n_inside=BIGINT, n_long=BIGINT, oldest_entry=TIMESTAMP
)
SHIFT_SCHEMA = schema(
    employee_id=BIGINT,
    dt_smena_start=TIMESTAMP,
    dt_smena_end=TIMESTAMP,
    office_id=BIGINT,
)

_SECOND = timedelta(seconds=1)
_HOUR = timedelta(hours=1)


class LongShiftMonitor(StreamJob):
    """Write a long-shift snapshot on every trigger, using the turnstile events received so far.

    A late event can split or merge earlier shifts, and ages depend on the latest event across all
    employees, so events are stored in a table and each snapshot is computed from its lookback window.

    Each trigger gets a unique run time, at least one second after the previous one. A configured
    run time is assigned to the trigger that completes the backlog. Earlier triggers precede it by
    one second per remaining file, and empty batches are skipped.

    Args:
        clock: Maps a batch ID to its run time, overriding the configured time or the wall clock.
        batches_per_trim: Number of batches between purges of events older than the lookback window.
    """

    name = "long_shift_monitor"
    logs = ("turnstile",)

    def __init__(
        self,
        spark: SparkSession,
        settings: SettingsOrFolder,
        clock: Callable[[int], datetime] | None = None,
        batches_per_trim: int = BATCHES_PER_TRIM,
    ) -> None:
        super().__init__(spark, settings)
        self.reads = HistoryTable(spark, self.path("reads"), LOG_SCHEMAS["turnstile"])
        self.snapshots = HistoryTable(spark, self.path("snapshots"), SNAPSHOT_SCHEMA)
        self._clock = clock
        self._batches_per_trim = batches_per_trim

    def prepare(self, turnstile: DataFrame) -> DataFrame:
        return turnstile.withColumn("file", input_file_name())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.data.settings.as_of and batch_df.isEmpty():
            return
        run_time = self._land(batch_df, batch_id)
        staff = StaffTables.read(self.current_inputs(), run_time)
        snapshot_df = snapshots(
            self.reads.read(), staff, Ticks(run_time), self.data.shift_rules
        )
        self.snapshots.put(format_compact_timestamp(run_time), snapshot_df)

    def read(self) -> DataFrame:
        """Return the snapshot with the latest run time. See `self.snapshots` for the full history."""
        return self.snapshots.read_part(max(self.snapshots.parts(), default=""))

    def _land(self, batch_df: DataFrame, batch_id: int) -> datetime:
        """Write a batch and return its run time, encoded in the partition name so replays reuse it."""
        label = batch_label(batch_id)
        stored_batches = {
            name: (instant(timestamp), int(file_count))
            for name, timestamp, file_count in (
                partition.split("-") for partition in self.reads.parts()
            )
        }
        if label in stored_batches:
            return stored_batches[label][0]
        previous_run_time, file_count = max(stored_batches.values(), default=(EPOCH, 0))
        self.reads.trim(self._batches_per_trim, self._needed_from(previous_run_time))
        run_time = self._clock(batch_id) if self._clock else self.data.now()
        if self.data.settings.as_of and not self._clock:
            file_count += batch_df.select("file").distinct().count()
            run_time -= max(self._backlog_files - file_count, 0) * _SECOND
        snapshot_times = map(instant, self.snapshots.parts())
        run_time = max(run_time, max(snapshot_times, default=EPOCH) + _SECOND)
        partition = f"{label}-{format_compact_timestamp(run_time)}-{file_count}"
        self.reads.put(partition, batch_df.filter(self._needed_from(run_time)))
        return run_time

    @cached_property
    def _backlog_files(self) -> int:
        source = self.data.settings.stream("turnstile")
        events_df = source.read(self.spark, LOG_SCHEMAS["turnstile"], "turnstile")
        return events_df.select(input_file_name()).distinct().count()

    def _needed_from(self, run_time: datetime) -> Column:
        return col("dt") >= run_time - timedelta(
            days=self.data.shift_rules.lookback_days
        )


class ShiftSessions(ClockedJob):
    """Maintain a shifts table in which late events can split, merge or close earlier shifts.

    An event cannot invalidate an earlier shift start. It can change the end of the shift that
    contains it, and of the previous shift, which may share that end. Each shift is therefore stored
    with `dt_settled`, the start of the shift after next, and a batch only loads shifts that were not
    finalized before its events. The only stored events it needs are those within the maximum gap
    before the new events, and those of any shift that contains a late event.
    """

    name = "shift_sessions_live"
    logs = ("turnstile",)

    def __init__(
        self,
        spark: SparkSession,
        settings: SettingsOrFolder,
        batches_per_trim: int = BATCHES_PER_TRIM,
    ) -> None:
        super().__init__(spark, settings)
        self.events = HistoryTable(
            spark, self.path("events"), LOG_SCHEMAS["turnstile"], ["dt"]
        )
        self.result = Table(
            spark,
            self.path("shifts"),
            StructType([*SHIFT_SCHEMA, StructField("dt_settled", TIMESTAMP)]),
            sort_by=["dt_settled"],
            key=["employee_id", "dt_smena_start"],
        )
        self._batches_per_trim = batches_per_trim

    def admit(self, batch_df: DataFrame, run_time: datetime, tag: str) -> None:
        rules = self.data.shift_rules
        max_gap = timedelta(hours=max(rules.exit_gap_h, rules.entry_gap_h) + 1)
        retention_cutoff = run_time - timedelta(days=rules.lookback_days) - max_gap
        new_events_df = filter_recent_events(batch_df, run_time, rules)
        self.events.trim(self._batches_per_trim, col("dt") >= retention_cutoff)
        self.events.put(tag, new_events_df)
        batch_bounds = _materialize_lower_bounds(
            new_events_df.groupBy("employee_id").agg(F.min("dt").alias("dt_new"))
        )

        def filter_affected_shifts(shifts_df: DataFrame) -> DataFrame:
            return _filter_by_lower_bounds(shifts_df, "dt_settled", batch_bounds).drop(
                "dt_new"
            )

        existing_df = materialize(self.result.read(only=filter_affected_shifts))
        prior_shifts_df = existing_df.join(batch_bounds.rows, "employee_id").filter(
            "dt_smena_start < dt_new"
        )
        overlapping_shift_start = when(
            col("dt_smena_end") >= col("dt_new"), col("dt_smena_start")
        )
        rescan_bounds_df = (
            union_by_name(batch_bounds.rows, prior_shifts_df)
            .groupBy("employee_id", "dt_new")
            .agg(
                least(
                    add_duration("dt_new", -max_gap), F.min(overlapping_shift_start)
                ).alias("dt_reread")
            )
        )
        events_df = _filter_by_lower_bounds(
            self.events.read(), "dt", _materialize_lower_bounds(rescan_bounds_df)
        )
        updated_df = self._shifts(
            union_by_name(events_df, _to_boundary_events(prior_shifts_df))
        )
        self.result.apply(diff_by_key(existing_df, updated_df, self.result.key), tag)

    def read(self) -> DataFrame:
        return self.result.read().select(*SHIFT_SCHEMA.names)

    def _shifts(self, events_df: DataFrame) -> DataFrame:
        rules = self.data.shift_rules
        sequencer = Sequencer.fit(events_df, ["employee_id"], "dt")
        is_new = col("dt") >= col("dt_new")
        starts_df = get_entries_with_previous_event(events_df, sequencer).filter(
            col("is_start")
            | (is_new & starts_shift(rules.exit_gap_h, rules.entry_gap_h))
        )
        employee_window = Window.partitionBy("employee_id").orderBy("dt_smena_start")
        return (
            add_shift_bounds(starts_df, sequencer)
            .groupBy(*SHIFT_KEY)
            .agg(F.max("office_id").alias("office_id"))
            .withColumn("dt_settled", lead("dt_smena_start", 2).over(employee_window))
        )


def _materialize_lower_bounds(bounds_df: DataFrame) -> Measured:
    """Materialize per-employee time bounds (the last column) and record their minimum as `earliest`."""
    return measure(bounds_df, earliest=F.min(unix_micros(bounds_df.columns[-1])))


def _filter_by_lower_bounds(
    df: DataFrame, time_col: str, bounds: Measured
) -> DataFrame:
    """Keep rows whose `time_col` is null or at or after the employee's bound, skipping older files."""

    def satisfies_bound(bound: Column) -> Column:
        return isnull(time_col) | (col(time_col) >= bound)

    joined_df = sized_join(
        df.filter(satisfies_bound(bounds.time("earliest"))), bounds, "employee_id"
    )
    return joined_df.filter(satisfies_bound(col(bounds.rows.columns[-1])))


def _to_boundary_events(shifts_df: DataFrame) -> DataFrame:
    """Summarize each stored shift as an entry event and, if it has ended, an exit event."""
    starts_df = shifts_df.withColumns(
        {"dt": col("dt_smena_start"), "is_in": lit(ENTRY), "is_start": lit(True)}
    )
    ends_df = shifts_df.withColumns({"dt": col("dt_smena_end"), "is_in": lit(EXIT)})
    return union_by_name(starts_df, ends_df.dropna(subset=["dt"])).drop(
        *SHIFT_KEY[1:], "dt_settled"
    )


class OfficePresence(ClockedJob):
    """Maintain per-office counts of employees inside and of those over the long-shift threshold."""

    name = "office_presence"
    logs = ("turnstile",)

    def __init__(self, spark: SparkSession, settings: SettingsOrFolder) -> None:
        super().__init__(spark, settings)
        self.latest = Table(
            spark, self.path("latest"), LOG_SCHEMAS["turnstile"], key=["employee_id"]
        )
        self.result = Table(spark, self.path("board"), BOARD_SCHEMA)

    def admit(self, batch_df: DataFrame, run_time: datetime, tag: str) -> None:
        new_events = measure(_get_latest_events(filter_gate_events(batch_df)))
        filter_batch_employees = partial(
            sized_join, few=new_events, key="employee_id", how="left_semi"
        )
        existing_df = self.latest.read(only=filter_batch_employees)
        updated_df = _get_latest_events(union_by_name(existing_df, new_events.rows))
        self.latest.apply(diff_by_key(existing_df, updated_df, self.latest.key))
        is_long_stay = is_long(hour_diff("dt", run_time), self.data.shift_rules)
        occupancy_df = (
            self.latest.read(only=lambda df: df.filter(col("is_in") == ENTRY))
            .groupBy("office_id")
            .agg(
                count("*").alias("n_inside"),
                count_if(is_long_stay).alias("n_long"),
                F.min("dt").alias("oldest_entry"),
            )
        )
        self.result.replace(occupancy_df, tag)

    def ages_between(self, earlier: datetime, later: datetime) -> bool:
        """Return whether an hour boundary was crossed, since stays are measured in clock hours."""
        return (earlier - EPOCH) // _HOUR != (later - EPOCH) // _HOUR


def _get_latest_events(events_df: DataFrame) -> DataFrame:
    latest_event = F.max(
        struct("dt", "is_in", null_to_zero("office_id").alias("office_id"))
    )
    latest_df = events_df.groupBy("employee_id").agg(latest_event.alias("latest"))
    return latest_df.select("employee_id", "latest.*")
