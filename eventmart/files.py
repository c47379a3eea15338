"""File utilities that work on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike, fspath
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from eventmart.session import session_conf

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class StagedPartition:
    """A partition of a `RunFolder` whose files can be moved into place instead of rewritten."""

    path: str


class RunFolder:
    """A uniquely named Parquet directory owned by this run. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.path = f"{prefix}.{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write `df` as Parquet, then the success marker. Delete partial output on failure."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        try:
            with session_conf(df.sparkSession, PARQUET_CONF):
                writer.parquet(self.path, partitionBy=list(partition_by) or None)
        except Exception:
            self.delete()
            raise

    def partitions(self) -> dict[str, StagedPartition]:
        """Return the written partitions keyed by value. Assumes a single partition column."""
        paths = glob_descending(self._spark, f"{self.path}/*=*")
        return {path.rpartition("=")[2]: StagedPartition(path) for path in paths}

    def move_in(self, staged: StagedPartition) -> None:
        """Move a partition staged on the same file system here, then write the success marker."""
        fs, target_path = _get_fs_and_path(self._spark, self.path)
        _, source_path = _get_fs_and_path(self._spark, staged.path)
        _, marker_path = _get_fs_and_path(self._spark, f"{self.path}/{SUCCESS_MARKER}")
        try:
            if not fs.rename(source_path, target_path):
                raise OSError(f"cannot move {staged.path} to {self.path}")
            fs.create(marker_path).close()
        except Exception:
            self.delete()
            raise

    def delete(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def read_text(location: str | PathLike) -> str:
    """Read a small config file from a local path, or from a URI using the active session."""
    if not urlparse(fspath(location)).scheme:
        return Path(location).read_text(encoding="utf-8")
    return (
        SparkSession.active()
        .read.text(fspath(location), wholetext=True)
        .first()["value"]
    )


def glob_descending(spark: SparkSession, pattern: str) -> list[str]:
    """Return paths matching a glob in descending order, fetched from the JVM in one batch."""
    fs, path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(joined_paths.split("\n"), reverse=True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
