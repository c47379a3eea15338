"""Tests for the cost and on-disk results of reloading a log replica's day partitions."""

from datetime import UTC, date, datetime

import pytest

from eventmart import Warehouse
from eventmart.jobs.log_copy import (
    get_log_replica,
    event_day,
    reconcile_log_copy,
    overwrite_day_partitions,
)
from eventmart.sinks.versions import WriteKind, VersionFolder
from eventmart.sources.schemas import LOG_SCHEMAS
from tests.support import (
    Interrupted,
    assert_same_rows,
    list_subfolders,
    make_df,
    inject_crash_after_write,
    jan,
    measured_work,
    make_persistent_settings,
    write_tables,
)

DAYS = 30
OPERATIONS = [(n, 7, 1004, jan(1 + n % DAYS)) for n in range(3_000)]


def test_day_partitions_are_written_in_one_scan_without_shuffle(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inputs", operations=OPERATIONS)
    warehouse = Warehouse(spark, make_persistent_settings(input_dir, tmp_path))
    replica = get_log_replica(warehouse, "operations")
    source_df = warehouse.operations
    days_df = make_df(
        spark, "event_day date", [(jan(1 + n).date(),) for n in range(DAYS)]
    )
    with measured_work(spark) as metrics:
        overwrite_day_partitions(replica, source_df, days_df)
    assert metrics.scanned == len(OPERATIONS) and metrics.shuffled == 0
    assert_same_rows(replica.read(), OPERATIONS)
    assert_same_rows(replica.read_part("20240102"), OPERATIONS[1::DAYS])


def test_null_and_duplicate_rows_are_written_to_correct_day_partitions(
    spark, tmp_path, as_if_huge
):
    def reconcile(operations):
        write_tables(tmp_path / "inputs", operations=operations)
        return reconcile_log_copy(spark, settings).select("event_day", "final_rows")

    settings = make_persistent_settings(tmp_path / "inputs", tmp_path)
    assert reconcile([]).isEmpty()
    rows_by_day = {
        "19691231": [(1, 0, 4, datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))],
        "19700101": [
            (None,) * 4,
            (None,) * 4,
            (1, 2, 4, datetime(1970, 1, 1, tzinfo=UTC)),
        ],
        "20240101": [(1, None, 4, jan(1, "23:59:59"))] * 3,
    }
    report_df = reconcile([row for rows in rows_by_day.values() for row in rows])
    assert_same_rows(
        report_df,
        [(date.fromisoformat(day), len(rows_by_day[day])) for day in rows_by_day],
    )
    replica = get_log_replica(Warehouse(spark, settings), "operations")
    for day, rows in rows_by_day.items():
        assert_same_rows(replica.read_part(day), rows)
    assert_same_rows(
        reconcile([]), [(date.fromisoformat(day), 0) for day in rows_by_day]
    )
    assert replica.parts() == set(rows_by_day) and replica.read().isEmpty()


def test_failed_reload_leaves_only_published_partitions(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path / "inputs", operations=OPERATIONS)
    inject_crash_after_write(monkeypatch, at_write=2)
    with pytest.raises(Interrupted):
        reconcile_log_copy(spark, make_persistent_settings(input_dir, tmp_path))
    remaining_partitions = [
        name.split(".")[1] for name in list_subfolders(tmp_path / "operations_copy")
    ]
    assert remaining_partitions == ["part-20240101", "part-20240102"]


def test_staging_dir_is_hidden_and_not_obsolete_until_all_partitions_are_published(
    spark, tmp_path
):
    version_folder = VersionFolder(spark, str(tmp_path))
    df = make_df(spark, LOG_SCHEMAS["operations"], OPERATIONS[:2]).select(
        "*", event_day()
    )
    with version_folder.staging(df, "event_day", versions=2) as staged_partitions:
        [staging_dir] = list_subfolders(tmp_path)
        for published_count, (day, files) in enumerate(staged_partitions.items()):
            assert (
                len(version_folder.live()) == published_count
                and version_folder.obsolete() == []
            )
            version_folder.publish(files, WriteKind.PART, day)
        assert version_folder.obsolete() == [str(tmp_path / staging_dir)]
    assert len(list_subfolders(tmp_path)) == 2 and version_folder.obsolete() == []
