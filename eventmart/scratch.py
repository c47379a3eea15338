"""Scratch tables on shared cluster storage, which survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros

from eventmart.files import RunFolder
from eventmart.functions.aggregates import alias_columns

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[RunFolder]] = ContextVar("working_tables")
_unscoped_scratch_folders: list[RunFolder] = []


@dataclass(frozen=True)
class Measured:
    """A scratch table with its exact row count and any metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]

    def time(self, metric_name: str) -> Column:
        """Return an epoch-microsecond metric as a timestamp literal, which allows file skipping."""
        return timestamp_micros(lit(self.figures[metric_name]).cast("long"))

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed."""
        return Measured(self.rows.toDF(*columns), self.count, self.figures)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out. It gets a temporary folder that goes
    away with the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or _get_local_scratch_dir(
            spark
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly evaluate a DataFrame and truncate its lineage by writing it to a scratch table.

    Unlike `DataFrame.checkpoint`, Parquet supports column pruning and gives the optimizer accurate
    size statistics. A checkpoint inherits an estimate, which iterative joins inflate without bound.
    """
    spark = df.sparkSession
    folder = RunFolder(spark, f"{get_scratch_dir(spark)}/working")
    folder.write(df, partition_by)
    _scoped_scratch_folders.get(_unscoped_scratch_folders).append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


def measure(df: DataFrame, **metrics: Column) -> Measured:
    """Materialize a DataFrame, collecting its row count and the given metrics in the same pass."""
    observation = Observation()
    rows = materialize(
        df.observe(observation, *alias_columns({"_count": F.count("*"), **metrics}))
    )
    observed_metrics = dict(observation.get)
    return Measured(rows, observed_metrics.pop("_count"), observed_metrics)


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, even after a failure.

    Any data needed afterwards must be written elsewhere before the context exits.
    """
    folders: list[RunFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.delete()


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    caller_context = copy_context()
    with working_tables():
        return caller_context.run(materialize, build_df())


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it when the context exits."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@atexit.register
def _clean_up_at_exit() -> None:
    """Delete scratch tables created outside `working_tables` when the process exits."""
    with suppress(Py4JError, ConnectionError):
        for folder in _unscoped_scratch_folders:
            folder.delete()


def _get_local_scratch_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="eventmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
