from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmart import Warehouse
from eventmart.jobs.dictionary_load import refresh_dictionaries
from eventmart.jobs.log_copy import get_log_replica, reconcile_log_copy
from eventmart.jobs.operations_store import operations_sorted_store
from eventmart.jobs.order_log import (
    closed_position_purge,
    position_version_upsert,
    split_by_time,
    upsert_if_newer,
)
from eventmart.jobs.shift_history import long_shift_hourly_history, long_shift_report
from eventmart.jobs.turnstile_load import turnstile_validated_load
from eventmart.plain_sql import plain_sql
from eventmart.plans.quality.dictionaries import DictionaryError
from eventmart.session import session_conf
from eventmart.settings import EXTRACT_AS_OF
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import LOOKUP_SCHEMAS, LOG_SCHEMAS, SchemaError
from eventmart.sources.source import Source
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    read_column_in_file_order,
    list_subfolders,
    inject_crash_after_write,
    jan,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    make_persistent_settings,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    "job",
    [
        long_shift_report,
        position_version_upsert,
        closed_position_purge,
        turnstile_validated_load,
        operations_sorted_store,
    ],
)
def test_rerun_is_idempotent_after_crash_or_success(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    settings = make_persistent_settings(awkward_dir, tmp_path)
    inject_crash_after_write(monkeypatch, at_write=1)
    with pytest.raises(Interrupted):
        job(spark, settings)
    for _ in range(2):
        assert_matches_sql(job(spark, settings), awkward_dir, plain_sql(job.__name__))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (long_shift_report, "prod_types"),
        (turnstile_validated_load, "turnstile"),
    ],
)
def test_invalid_input_schema_fails_before_writing(
    spark, awkward_dir, tmp_path, job, table
):
    sources = {table: Source(path=str(awkward_dir / "employees.parquet"))}
    with pytest.raises(SchemaError, match=table):
        job(spark, make_persistent_settings(awkward_dir, tmp_path, sources=sources))
    assert list_subfolders(tmp_path) == []


def get_expected_snapshot(input_dir, run_time) -> list[tuple]:
    query = plain_sql("long_shift_report")
    for lookback in (timedelta(days=days) for days in (0, 5, 14)):
        query = query.replace(
            f"'{EXTRACT_AS_OF - lookback:%F %T}+00'", f"'{run_time - lookback}'"
        )
    return collect_sorted_rows(run_sql(input_dir, query))


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_interrupted_backfill_resumes_and_matches_hourly_runs(
    spark, data_root, awkward_dir, tmp_path, monkeypatch, tables
):
    input_dir = awkward_dir if tables == "awkward" else data_root / "sf0.01"
    inject_crash_after_write(monkeypatch, at_write=10)
    with pytest.raises(Interrupted):
        long_shift_hourly_history(spark, make_persistent_settings(input_dir, tmp_path))
    history_df = long_shift_hourly_history(
        spark, make_persistent_settings(input_dir, tmp_path)
    )

    run_times = [jan(30, f"{hour:02d}:18") for hour in range(24)]
    assert_same_rows(
        history_df,
        [
            row
            for run_time in run_times
            for row in get_expected_snapshot(input_dir, run_time)
        ],
    )
    assert len(list_subfolders(tmp_path / "long_shifts")) == 24


def test_redo_overwrites_only_target_snapshot_even_with_empty_result(
    spark, awkward_dir, empty_dir, tmp_path
):
    first_run = jan(30, "22:18")
    second_run = jan(30, "23:18")
    for run_time in (first_run, second_run):
        assert not long_shift_report(
            spark, make_persistent_settings(awkward_dir, tmp_path, as_of=run_time)
        ).isEmpty()
    history_df = long_shift_hourly_history(
        spark,
        make_persistent_settings(empty_dir, tmp_path),
        second_run,
        second_run,
        redo=True,
    )
    assert_same_rows(history_df, get_expected_snapshot(awkward_dir, first_run))


def test_batches_can_be_upserted_in_any_order(spark, awkward_dir, tmp_path):
    table = Table(
        spark, str(tmp_path), LOG_SCHEMAS["order_details"], key=["position_id"]
    )
    batches = split_by_time(
        Warehouse(spark, awkward_dir).order_details, [jan(18), jan(25)]
    )
    for batch_df in reversed(batches):
        upsert_if_newer(table, batch_df, "log_id")
        position_ids = collect_sorted_rows(table.read().select("position_id"))
        assert len(position_ids) == len(set(position_ids))
    assert_matches_sql(table.read(), awkward_dir, plain_sql("position_version_upsert"))


def test_stored_operations_are_sorted_by_time_with_min_max_statistics(
    spark, awkward_dir, tmp_path
):
    with session_conf(spark, NO_COALESCE_CONF):
        operations_sorted_store(spark, make_persistent_settings(awkward_dir, tmp_path))
    timestamps = read_column_in_file_order(tmp_path / "operations_by_time", "dt")
    assert timestamps == sorted(timestamps)
    for file in tmp_path.rglob("*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(3).statistics.has_min_max


def test_split_by_time_pushes_down_time_filters(spark, awkward_dir):
    for batch_df in split_by_time(
        Warehouse(spark, awkward_dir).order_details, [jan(18), jan(25)]
    ):
        assert (
            "(dt"
            in get_physical_plan(batch_df)
            .split("PushedFilters: [")[1]
            .split("ReadSchema")[0]
        )


@pytest.mark.parametrize(
    ("job", "dictionary"),
    [(long_shift_report, "departments")],
)
def test_duplicate_lookup_key_fails_before_writing(spark, tmp_path, job, dictionary):
    input_dir = write_tables(tmp_path / "inputs", **{dictionary: [(5, 1), (5, 2)]})
    with pytest.raises(DictionaryError, match=dictionary):
        job(spark, make_persistent_settings(input_dir, tmp_path))
    assert list_subfolders(tmp_path) == ["inputs"]


def test_second_purge_picks_up_new_source_rows_and_deletes_full_copy(spark, tmp_path):
    start_row = (1, 1, 7, 18, jan(1), None, 1)
    close_row = (1, 2, 7, 14, jan(2), None, 1)
    other_row = (2, 3, 8, 4, jan(3), None, 0)
    for source_rows, expected in [
        ([start_row], [start_row]),
        ([start_row, close_row, other_row], [other_row]),
    ]:
        input_dir = write_tables(tmp_path / "inputs", order_details=source_rows)
        assert_same_rows(
            closed_position_purge(spark, make_persistent_settings(input_dir, tmp_path)),
            expected,
        )
    parquet_files = (tmp_path / "open_order_log").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) == 2


def test_lookup_refresh_deduplicates_rows_and_quarantines_conflicts(spark, tmp_path):
    valid_rows = [(1, 5), (1, 5), (2, None), (2, None)]
    invalid_rows = [(3, 5), (3, 5), (3, None), (None, 4)]
    settings = make_persistent_settings(
        write_tables(tmp_path / "inputs", employees=valid_rows + invalid_rows), tmp_path
    )
    for _ in range(2):
        report_df = refresh_dictionaries(spark, settings).drop("dictionary_name")
    expected = [
        (1, 2, "accepted"),
        (2, 2, "accepted"),
        (3, 3, "conflict"),
        (None, 1, "conflict"),
    ]
    assert_same_rows(report_df, expected)
    for name, rows in [
        ("employees", set(valid_rows)),
        ("employees_quarantine", invalid_rows),
    ]:
        assert_same_rows(
            Table(spark, str(tmp_path / name), LOOKUP_SCHEMAS["employees"]).read(), rows
        )


def test_reconcile_reloads_only_mismatched_days_even_after_crash(
    spark, tmp_path, monkeypatch
):
    def reconcile(*operations):
        write_tables(tmp_path / "inputs", operations=operations)
        return reconcile_log_copy(spark, settings)

    settings = make_persistent_settings(tmp_path / "inputs", tmp_path)
    unchanged_rows = [(1, None, 4, None), (1, 2, 4, jan(1))] * 2
    deleted_row = (1, 2, 4, jan(4))
    reconcile(*unchanged_rows, (1, 2, 4, jan(2)), (1, None, 4, jan(3)), deleted_row)
    source_rows = [*unchanged_rows, *[(1, 2, 4, jan(2))] * 2, (1, 0, 4, jan(3))]
    inject_crash_after_write(monkeypatch, at_write=1)
    with pytest.raises(Interrupted):
        reconcile(*source_rows)
    assert_same_rows(
        reconcile(*source_rows),
        [
            (date(1970, 1, 1), 2, 2, 0, 0, False, 2),
            (date(2024, 1, 1), 2, 2, 0, 0, False, 2),
            (date(2024, 1, 2), 2, 2, 0, 0, False, 2),
            (date(2024, 1, 3), 1, 1, 1, 1, True, 1),
            (date(2024, 1, 4), 0, 1, 0, 1, True, 0),
        ],
    )
    assert reconcile(*source_rows).filter("is_reloaded").isEmpty()
    assert_same_rows(
        get_log_replica(Warehouse(spark, settings), "operations").read(), source_rows
    )
    assert len(list_subfolders(tmp_path / "operations_copy")) == 5 + 3
