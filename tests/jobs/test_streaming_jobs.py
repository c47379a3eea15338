"""Streaming job tests. Input arrives in several batches, each processed by a new job instance."""

import itertools
import random
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventmart.plans.shifts.reports import shift_sessions
from eventmart.session import session_conf
from eventmart.sources.schemas import LOG_SCHEMAS
from eventmart.sources.source import Source
from eventmart.streaming.items import ItemLocations
from eventmart.streaming.operations import OperationThroughput, WorkBursts
from eventmart.streaming.orders import OrderLogIngest, StartTimeouts
from eventmart.streaming.turnstile import (
    LongShiftMonitor,
    OfficePresence,
    ShiftSessions,
)
from tests.support import (
    Interrupted,
    make_arrow_table,
    assert_same_rows,
    inject_crash_after_write,
    jan,
    measured_work,
    make_persistent_settings,
    write_tables,
)


class LandingZone:
    """Landing directories for the five logs, with settings that use them as sources."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.files = itertools.count()
        write_tables(
            folder, storage_places=[(6, 1106), (5, None)], prod_types=[(1004, 2)]
        )
        sources = {log: Source(path=str(folder / log)) for log in LOG_SCHEMAS}
        self.settings = make_persistent_settings(
            folder, folder / "out", sources=sources
        )
        self.land(**dict.fromkeys(LOG_SCHEMAS, []))

    def land(self, **logs):
        for log, rows in logs.items():
            (self.folder / log).mkdir(exist_ok=True)
            staging_path = self.folder / log / ".landing"
            pq.write_table(make_arrow_table(LOG_SCHEMAS[log], rows), staging_path)
            staging_path.rename(staging_path.with_name(f"{next(self.files)}.parquet"))

    def deliver(self, job, crash_after_writes=(), **logs):
        """Write the input rows and run the job until it has caught up.

        For each count in `crash_after_writes`, first simulate a crash after that many writes.
        """
        self.land(**logs)
        for write_count in crash_after_writes:
            with self.monkeypatch.context() as patch:
                inject_crash_after_write(patch, at_write=write_count)
                with pytest.raises(StreamingQueryException, match="Interrupted"):
                    job(self.spark, self.settings).catch_up()
        return job(self.spark, self.settings).catch_up()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return LandingZone(spark, tmp_path, monkeypatch)


def make_order_change(position_id, log_id, item_id, status, dt):
    return position_id, log_id, item_id, status, dt, None, 1


def test_ingest_deduplicates_changes_within_and_across_batches(feed):
    first = make_order_change(1, 1, 7, 4, jan(1))
    second = make_order_change(2, 1, 7, 4, jan(2))
    undated = make_order_change(1, 9, 0, 4, None)
    feed.deliver(OrderLogIngest, order_details=[first, first, undated])
    feed.deliver(OrderLogIngest, order_details=[])
    history = feed.deliver(OrderLogIngest, [1], order_details=[second, first, undated])
    assert_same_rows(history, [first, second, undated])


def test_late_arriving_operation_retracts_alert_and_early_arrival_prevents_it(feed):
    starts = [make_order_change(item, 1, item, 18, jan(1)) for item in (1, 2, 3, 4)]
    alerts = feed.deliver(
        StartTimeouts,
        order_details=[
            *starts[:3],
            make_order_change(5, 1, 5, 18, jan(29, "00:00:01")),
        ],
        operations=[(4, 1, 1204, jan(2)), (3, 1, 1004, jan(1))],
    )
    assert_same_rows(alerts.select("position_id"), [(1,), (2,), (3,)])
    late_ops = [
        (1, 1, 1007, jan(3)),
        (2, 1, 1004, jan(3, "00:00:01")),
        (3, 1, 16021, jan(2)),
    ]
    alerts = feed.deliver(
        StartTimeouts, [1, 2], order_details=starts[2:], operations=late_ops
    )
    assert_same_rows(alerts, [(item, 1, item, jan(1), jan(3)) for item in (2, 3)])


def test_timeouts_scan_batch_files_only_once(feed):
    n_rows = 5_000
    changes = [
        make_order_change(n, 1, n, 18 if n <= 2 else 4, jan(1))
        for n in range(1, n_rows + 1)
    ]
    operations = [
        (n, 1, 1004 if n == 1 else 16021, jan(2)) for n in range(1, n_rows + 1)
    ]
    with measured_work(feed.spark) as metrics:
        alerts = feed.deliver(
            StartTimeouts, order_details=changes, operations=operations
        )
    assert metrics.scanned < 1.1 * 2 * n_rows
    assert_same_rows(alerts, [(2, 1, 2, jan(1), jan(3))])


def test_timeouts_ignore_incomplete_rows_and_deduplicate_starts(feed, as_if_huge):
    assert feed.deliver(StartTimeouts).isEmpty()
    starts = [make_order_change(item, 1, item, 18, jan(1)) for item in (1, 1, 2, 3)]
    missing_item = [
        make_order_change(7, 1, None, 18, jan(1)),
        make_order_change(8, 1, 0, 18, jan(1)),
    ]
    undated = [
        make_order_change(9, 1, 9, 18, dt)
        for dt in (None, datetime(1970, 1, 1, tzinfo=UTC))
    ]
    invalid_ops = [(None, 1, 1004, jan(2)), (1, 1, None, jan(2)), (1, 1, 1004, None)]
    feed.deliver(
        StartTimeouts,
        order_details=starts + missing_item + undated,
        operations=invalid_ops,
    )
    feed.deliver(StartTimeouts, operations=[(2, None, 1004, jan(2))] * 2)
    alerts = feed.deliver(StartTimeouts, order_details=starts)
    assert_same_rows(alerts, [(item, 1, item, jan(1), jan(3)) for item in (1, 3)])


def test_stale_or_cancelled_scan_does_not_update_item_location(feed):
    feed.deliver(ItemLocations, item_locations=[(1, 5, jan(2), 0), (2, 5, jan(2), 0)])
    scans = [(1, 6, jan(1), 0), (1, 6, jan(3), 1), (1, 6, None, 0), (2, 6, jan(2), 0)]
    locations = feed.deliver(ItemLocations, [1], item_locations=scans)
    assert_same_rows(locations, [(1, 5, jan(2), 0), (2, 6, jan(2), 1106)])


def test_very_late_operation_is_counted_once_per_sliding_window(feed):
    feed.deliver(
        OperationThroughput,
        operations=[(1, 1, 1004, jan(2, "01:00")), (1, 1, None, jan(30))],
    )
    counts = feed.deliver(
        OperationThroughput, [1], operations=[(0, 1, 1004, jan(2, "01:14"))]
    )
    window_starts = [
        jan(2, time_of_day) for time_of_day in ("00:15", "00:30", "00:45", "01:00")
    ]
    assert counts.count() == 8
    assert_same_rows(
        counts.filter("prodtypepart_id = 2"),
        [(start, start + timedelta(hours=1), 2, 2, 1) for start in window_starts],
    )


def test_late_operation_merges_two_bursts(feed):
    def make_ops(*times):
        return [(1, 1, 1004, jan(2, time_of_day)) for time_of_day in times]

    assert (
        feed.deliver(
            WorkBursts, operations=make_ops("08:00", "08:10", "08:15:01")
        ).count()
        == 3
    )
    assert_same_rows(
        feed.deliver(WorkBursts, [1], operations=make_ops("08:05", "08:05")),
        [
            (1, jan(2, "08:00"), jan(2, "08:10"), 4),
            (1, jan(2, "08:15:01"), jan(2, "08:15:01"), 1),
        ],
    )


def test_late_events_delete_shift_and_update_end_times_derived_from_it(feed):
    events = [(1, 3, jan(day, "08:00"), 1) for day in (18, 20, 22, 24)]
    assert feed.deliver(ShiftSessions, turnstile=events).count() == 4
    late_events = [(1, 3, jan(24, "07:00"), 0), (1, 3, jan(24, "16:00"), 0)]
    assert_same_rows(
        feed.deliver(ShiftSessions, [1, 2], turnstile=late_events),
        [
            (1, jan(18, "08:00"), jan(20, "08:00"), 3),
            (1, jan(20, "08:00"), jan(24, "16:00"), 3),
            (1, jan(22, "08:00"), jan(24, "16:00"), 3),
        ],
    )


def test_presence_drops_office_after_last_exit(feed):
    morning = jan(30, "08:00")
    feed.deliver(OfficePresence, turnstile=[(1, 3, morning, 1), (2, None, morning, 1)])
    events = [
        (1, 3, jan(30, "17:00"), 0),
        (2, 9, morning, 0),
        (2, 9, jan(31, "00:01"), 0),
    ]
    assert_same_rows(
        feed.deliver(OfficePresence, [1], turnstile=events), [(0, 1, 1, morning)]
    )


def test_job_uses_wall_clock_when_as_of_is_unset(feed):
    feed.settings = replace(feed.settings, as_of=None)
    entry_time = datetime.now(UTC).replace(microsecond=0) - timedelta(hours=18)
    events = [(1, 3, entry_time, 1), (1, 3, entry_time + timedelta(days=9), 0)]
    assert_same_rows(
        feed.deliver(OfficePresence, turnstile=events), [(3, 1, 1, entry_time)]
    )


def test_replayed_trigger_reuses_run_time_and_counts_events_once(feed):
    run_times = iter([jan(30, "23:00"), jan(31), jan(31, "01:00")])
    monitor = partial(
        LongShiftMonitor, clock=lambda batch_id: next(run_times), batches_per_trim=1
    )
    entry = (1, 3, jan(30, "06:00"), 1)
    null_employee_exit = (None, 3, jan(30, "22:30"), 0)
    future_entry = (2, 3, jan(31) + timedelta(days=300), 1)
    assert feed.deliver(
        monitor, turnstile=[entry, null_employee_exit, future_entry]
    ).isEmpty()

    earlier_shift = [(1, 3, jan(17), 1), (1, 3, jan(17, "09:00"), 0)]
    snapshot = feed.deliver(monitor, [1, 1, 1], turnstile=earlier_shift)
    assert_same_rows(snapshot, [(1, 3, entry[2], 0, 0, 16, 9.0, 0, 0, jan(31))])
    assert len(monitor(feed.spark, feed.settings).snapshots.parts()) == 2


def test_each_monitor_trigger_has_unique_run_time(feed):
    throttled_source = Source(
        path=str(feed.folder / "turnstile"), options={"maxFilesPerTrigger": "1"}
    )
    feed.settings = replace(feed.settings, streams={"turnstile": throttled_source})
    feed.land(turnstile=[(1, 3, jan(29), 1)])
    feed.land(turnstile=[])
    for employee in (2, 3):
        feed.deliver(LongShiftMonitor, turnstile=[(employee, 3, jan(29), 1)])
    snapshots = LongShiftMonitor(feed.spark, feed.settings).snapshots
    assert snapshots.parts() == {
        "20240130T235959Z",
        "20240131T000000Z",
        "20240131T000001Z",
    }


EARLY = jan(30, "12:00:05")
NOON = jan(30, "12:00")
TURNSTILE_INPUT = {"turnstile": [(1, 3, jan(30, "08:00"), 1), (1, 3, EARLY, 0)]}
OPERATIONS_INPUT = {
    "operations": [(1, 1, 1004, NOON), (1, 1, 1004, EARLY), (1, 1, 1004, EARLY)]
}


@pytest.mark.parametrize(
    ("job", "rows", "figure", "at_noon", "afterwards"),
    [
        (OfficePresence, TURNSTILE_INPUT, "sum(n_inside)", 1, None),
        (ShiftSessions, TURNSTILE_INPUT, "count(dt_smena_end)", 0, 1),
        (OperationThroughput, OPERATIONS_INPUT, "sum(qty_opers)", 4, 12),
        (WorkBursts, OPERATIONS_INPUT, "sum(qty_opers)", 1, 3),
    ],
)
def test_future_dated_row_is_deferred_then_counted_exactly_once(
    feed, job, rows, figure, at_noon, afterwards
):
    def run_at(run_time, **logs):
        feed.settings = replace(feed.settings, as_of=run_time)
        return feed.deliver(job, **logs).selectExpr(figure).first()[0]

    assert run_at(NOON, **rows) == at_noon
    for _ in range(2):
        with feed.monkeypatch.context() as patch, pytest.raises(Interrupted):
            inject_crash_after_write(patch, at_write=1)
            run_at(jan(30, "12:01"))
    assert run_at(jan(30, "12:02")) == run_at(jan(31)) == afterwards


def test_presence_updates_long_stay_count_without_new_events(feed):
    feed.settings = replace(feed.settings, as_of=NOON)
    assert (
        feed.deliver(OfficePresence, turnstile=TURNSTILE_INPUT["turnstile"][:1])
        .first()
        .n_long
        == 0
    )
    feed.settings = replace(feed.settings, as_of=jan(31))
    assert feed.deliver(OfficePresence).first().n_long == 1


def test_file_with_missing_column_fails_before_batch_commit(feed):
    path = feed.folder / "turnstile" / "renamed.parquet"
    events = TURNSTILE_INPUT["turnstile"][:1]
    table = make_arrow_table(LOG_SCHEMAS["turnstile"], events)
    pq.write_table(table.rename_columns({"is_in": "direction"}), path)
    with pytest.raises(
        StreamingQueryException, match="turnstile lacks required columns: is_in"
    ):
        feed.deliver(OfficePresence)
    pq.write_table(table, path)
    assert feed.deliver(OfficePresence).first().n_inside == 1


def test_shifts_from_out_of_order_events_match_batch_report(feed):
    rng = random.Random(1)
    events = [
        (employee, 3, jan(17) + timedelta(hours=rng.randrange(330)), rng.randrange(2))
        for employee in range(60)
        for _ in range(employee)
    ]
    events.sort(key=lambda event: event[2] + timedelta(hours=rng.expovariate(1 / 20)))
    for start in range(0, len(events), 450):
        job = partial(ShiftSessions, batches_per_trim=2)
        shifts = feed.deliver(job, turnstile=events[start : start + 450])
    expected = (
        shift_sessions(feed.spark, feed.settings).select(*shifts.columns).distinct()
    )
    assert_same_rows(shifts, expected)


def test_ingest_compacts_history_and_still_deduplicates_changes(feed):
    job = partial(OrderLogIngest, batches_per_trim=2)
    changes = [make_order_change(1, log_id, 7, 4, jan(1)) for log_id in range(3)]
    for count in (1, 2, 3):
        history = feed.deliver(job, [1], order_details=changes[:count])
    assert_same_rows(history, changes)
    assert len(job(feed.spark, feed.settings).history.parts()) == 1


def make_history_rows(index: int) -> dict:
    """Return row `index` of each log. Employees work one shift a day; positions close immediately."""
    event_time = jan(17) + timedelta(seconds=25 * index)
    turnstile_time = jan(17, "08:00") + timedelta(
        days=index // 3000, hours=index % 2 * 8
    )
    return {
        "order_details": make_order_change(index, index, index, 14, event_time),
        "item_states": (index, "FTC", event_time),
        "operations": (index, index % 100, 1004, event_time),
        "turnstile": (index % 3000 // 2, 3, turnstile_time, 1 - index % 2),
    }


@pytest.mark.parametrize(
    ("job", "files"),
    [
        (OrderLogIngest, 1),
        (StartTimeouts, 1),
        (WorkBursts, 1),
        (ShiftSessions, 5),
    ],
)
def test_small_batch_scans_few_files_of_large_history(feed, job, files):
    history = [make_history_rows(index) for index in range(36_000)]
    with session_conf(feed.spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        feed.deliver(
            job, **{log: [rows[log] for rows in history] for log in history[0]}
        )
    with measured_work(feed.spark) as metrics:
        feed.deliver(
            job,
            order_details=[make_order_change(10**6, 10**6, 35_999, 18, jan(30))],
            operations=[(35_999, 1, 1004, jan(30, "01:00"))],
            turnstile=[(1, 3, jan(30, "08:00"), 1), (10**6, 3, jan(30, "08:00"), 1)],
        )
    assert metrics.scanned // 1000 <= files
