"""Maintain the history table of long-shift snapshots."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.functions.times import Ticks, format_compact_timestamp
from eventmart.plans.quality.dictionaries import check_keys, checking_keys
from eventmart.plans.shifts.long_shifts import (
    SNAPSHOT_SCHEMA,
    STAFF_LOOKUP_TABLES,
    StaffTables,
    snapshots,
)
from eventmart.scratch import materialize, working_tables
from eventmart.sinks.tables import HistoryTable
from eventmart.warehouse import SettingsOrFolder, Warehouse

_log = logging.getLogger(__name__)

_HOURLY = timedelta(hours=1)
_SCHEDULE_OFFSET = timedelta(minutes=18)
_RUNS_PER_DAY = 24


@working_tables()
def long_shift_report(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Append a snapshot of employees over the shift length limit to `long_shifts` and return it.

    All inputs are validated before writing. Earlier snapshots are retained, and a snapshot with
    the same run time is overwritten.
    """
    warehouse = Warehouse(spark, settings)
    turnstile_df, staff = _read_inputs(warehouse, warehouse.as_of)
    with checking_keys(warehouse, *STAFF_LOOKUP_TABLES):
        snapshot_df = snapshots(
            turnstile_df, staff, Ticks(warehouse.as_of), warehouse.shift_rules
        )
    history = _get_history_table(warehouse)
    history.put(format_compact_timestamp(warehouse.as_of), snapshot_df)
    warehouse.expose(history)
    return history.read_part(format_compact_timestamp(warehouse.as_of))


@working_tables()
def long_shift_hourly_history(
    spark: SparkSession,
    settings: SettingsOrFolder,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill `long_shifts` with hourly snapshots over a time range and return the full table.

    Existing snapshots are skipped, so rerunning resumes an interrupted backfill. The logs are read
    once per 24-hour batch of runs.

    Args:
        first_run: The first run time. Defaults to 23 hours before `last_run`, for 24 runs in total.
        last_run: The last run time. Defaults to the latest run scheduled at 18 past the hour.
        redo: Overwrite existing snapshots in the range.
    """
    warehouse = Warehouse(spark, settings)
    last_run = (
        last_run or Ticks.trailing(warehouse.as_of, _HOURLY, 1, _SCHEDULE_OFFSET).last
    )
    runs = Ticks.between(
        first_run or last_run - _HOURLY * (_RUNS_PER_DAY - 1), last_run, _HOURLY
    )
    turnstile_df, staff = _read_inputs(warehouse, runs.first)
    check_keys({name: warehouse.read(name) for name in STAFF_LOOKUP_TABLES})
    history = _get_history_table(warehouse)

    completed = set() if redo else history.parts()
    pending = [
        run for run in runs.times if format_compact_timestamp(run) not in completed
    ]
    while pending:
        batch = [run for run in pending if run < pending[0] + _HOURLY * _RUNS_PER_DAY]
        _log.info(
            "building %d of %d missing snapshots from %s",
            len(batch),
            len(pending),
            batch[0],
        )
        ticks = Ticks.between(batch[0], batch[-1], _HOURLY)
        snapshots_df = materialize(
            snapshots(turnstile_df, staff, ticks, warehouse.shift_rules)
        )
        for run in batch:
            history.put(
                format_compact_timestamp(run),
                snapshots_df.filter(col("dt_last_load") == run),
            )
        pending = pending[len(batch) :]
    warehouse.expose(history)
    return history.read()


def _read_inputs(
    warehouse: Warehouse, first_run: datetime
) -> tuple[DataFrame, StaffTables]:
    warehouse.looking_back(first_run, turnstile=warehouse.shift_rules.lookback_days)
    return warehouse.turnstile, StaffTables.read(warehouse, first_run)


def _get_history_table(warehouse: Warehouse) -> HistoryTable:
    return HistoryTable(
        warehouse.spark, warehouse.target("long_shifts"), SNAPSHOT_SCHEMA
    )
