"""Helpers for building small inputs and comparing results."""

import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from eventmart import Settings
from eventmart.operators.sized import MAX_BROADCAST_ROWS
from eventmart.operators.skew import MIN_SLICE_ROWS
from eventmart.settings import EXTRACT_AS_OF
from eventmart.sinks.versions import VersionFolder
from eventmart.sources.schemas import INPUT_SCHEMAS, LOG_SCHEMAS

# Forces small inputs through the large-scale code paths, in a time zone with a fractional offset.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS: "1",
    MAX_BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def jan(day: int, time: str = "00:00") -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d}T{time}").replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> Path:
    """Write all nine input tables as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return folder


def make_persistent_settings(data_dir: Path, output_dir: Path, **overrides) -> Settings:
    """Build settings that persist output tables across runs."""
    defaults = {
        "data_dir": str(data_dir),
        "output_dir": str(output_dir),
        "as_of": EXTRACT_AS_OF,
    }
    return Settings(**{**defaults, **overrides})


def run_sql(
    folder: Path, statement: str, logs_until: datetime | None = None
) -> pa.Table:
    """Run SQL in DuckDB over a folder of inputs, with an optional inclusive cutoff for the logs."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            where_clause = (
                f"WHERE dt <= '{logs_until}'"
                if logs_until and name in LOG_SCHEMAS
                else ""
            )
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' {where_clause}"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, folder: Path, statement: str
) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(folder, statement)
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema} != {expected_table.schema}"
    assert_same_rows(actual_table, expected_table)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class TaskMetrics:
    """Record counts for total input, total shuffle write and per-task shuffle read.

    `replies` holds the size in bytes of the result each task sent to the driver.
    """

    scanned: int = 0
    shuffled: int = 0
    loads: list[int] = field(default_factory=list)
    replies: list[int] = field(default_factory=list)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Collect metrics from Spark's event log for the tasks that run inside the `with` block."""
    metrics = TaskMetrics()
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    flush()
    with log_path.open() as event_log:
        event_log.seek(0, os.SEEK_END)
        yield metrics
        flush()
        for line in event_log:
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                task_metrics = json.loads(line)["Task Metrics"]
                metrics.scanned += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.loads.append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                metrics.replies.append(task_metrics["Result Size"])


def _sort_key(value) -> tuple:
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


class Interrupted(Exception):
    """Raised to simulate a job crash."""


def inject_crash_after_write(monkeypatch, at_write: int) -> None:
    """Simulate a job crash right after the n-th table write succeeds."""
    original_publish = VersionFolder.publish
    write_counter = itertools.count(1)

    def publish_and_crash(folder, *args):
        original_publish(folder, *args)
        if next(write_counter) == at_write:
            raise Interrupted

    monkeypatch.setattr(VersionFolder, "publish", publish_and_crash)


def list_subfolders(path: Path) -> list[str]:
    return sorted(entry.name for entry in path.glob("*") if entry.is_dir())


def read_column_in_file_order(table_folder: Path, column: str) -> list:
    """Read a column from the latest version of a table, preserving on-disk row order."""
    latest_version = table_folder / list_subfolders(table_folder)[-1]
    files = sorted(latest_version.glob("*.parquet"))
    assert len(files) > 1
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]
