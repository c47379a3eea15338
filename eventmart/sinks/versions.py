"""Versioned Parquet commits that never overwrite data in place.

Overwriting a Parquet directory deletes the old data before the new data exists, so a failed job
loses the table. Instead, each write goes to a new numbered subdirectory and is committed once its
success marker exists. A `full` write supersedes all earlier versions, `changes` apply on top of
them, and a `part` supersedes the earlier partition with the same label.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from eventmart.files import SUCCESS_MARKER, RunFolder, StagedPartition, glob_descending

_LABEL_PATTERN = r"[\w-]*"
_FOLDER_NAME_RE = re.compile(
    rf"v(\d+)\.(full|changes|part)-?({_LABEL_PATTERN})\.[0-9a-f]+"
)
_STAGING_NAME_RE = re.compile(r"_staging-(\d+)\.[0-9a-f]+")


class WriteKind(StrEnum):
    """How a write affects earlier versions."""

    FULL = "full"
    CHANGES = "changes"
    PART = "part"


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for one write: its sequence number, kind, label and path."""

    number: int
    kind: WriteKind
    label: str
    path: str


class VersionFolder:
    """Manages the versions under a table path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._written_here: dict[Version, RunFolder] = {}

    def live(self, partition: str | None = None) -> list[Version]:
        """Return the live versions of the table, or of one partition, oldest first."""
        pattern = "v*" if partition is None else f"v*.{WriteKind.PART}-{partition}.*"
        markers = glob_descending(
            self._spark, f"{self._path}/{pattern}/{SUCCESS_MARKER}"
        )
        return _get_live_versions(self._versions(map(dirname, markers)))

    def obsolete(self) -> list[str]:
        """Return paths of superseded versions and uncommitted writes older than the last commit."""
        live_versions = set(self.live())
        latest_number = max((version.number for version in live_versions), default=0)
        older_versions = {
            version for version in self._attempted() if version.number < latest_number
        }
        staging_names = map(
            basename, glob_descending(self._spark, f"{self._path}/_staging-*")
        )
        orphaned_paths = [
            f"{self._path}/{match[0]}"
            for match in map(_STAGING_NAME_RE.fullmatch, staging_names)
            if match and int(match[1]) <= latest_number
        ]
        return [
            version.path for version in sorted(older_versions - live_versions)
        ] + orphaned_paths

    @contextmanager
    def staging(
        self, df: DataFrame, partition_by: str, versions: int
    ) -> Iterator[dict[str, StagedPartition]]:
        """Stage data for the next `versions` versions in one pass, partitioned by a column.

        Files are invisible to readers until committed, and uncommitted ones are deleted on exit.
        The directory is named after the last of those versions so `obsolete` can detect orphans.
        """
        final_number = self._last_number() + versions
        folder = RunFolder(self._spark, f"{self._path}/_staging-{final_number:08d}")
        folder.write(df, [partition_by])
        try:
            yield folder.partitions()
        finally:
            folder.delete()

    def publish(
        self, data: DataFrame | StagedPartition, kind: WriteKind, label: str = ""
    ) -> None:
        """Commit the next version by writing a DataFrame or moving staged files into place.

        Superseded versions are deleted only if this instance wrote them, and only one write later,
        so that in-flight reads can finish.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label has only letters, digits, '_' and '-', got {label!r}"
            )
        next_number = self._last_number() + 1
        folder_name = f"v{next_number:08d}.{kind}-{label}".removesuffix("-")
        folder = RunFolder(self._spark, f"{self._path}/{folder_name}")
        if isinstance(data, StagedPartition):
            folder.move_in(data)
        else:
            folder.write(data)
        self.free_own_superseded()
        self._written_here[Version(next_number, kind, label, folder.path)] = folder

    def free_own_superseded(self) -> None:
        """Delete the versions that this instance wrote and has since superseded."""
        for version in self._written_here.keys() - _get_live_versions(
            reversed(self._written_here)
        ):
            self._written_here.pop(version).delete()

    def _last_number(self) -> int:
        return next((version.number for version in self._attempted()), 0)

    def _attempted(self) -> Iterator[Version]:
        return self._versions(glob_descending(self._spark, f"{self._path}/v*"))

    def _versions(self, folders: Iterable[str]) -> Iterator[Version]:
        for folder in folders:
            if match := _FOLDER_NAME_RE.fullmatch(basename(folder)):
                yield Version(
                    int(match[1]),
                    WriteKind(match[2]),
                    match[3],
                    f"{self._path}/{match[0]}",
                )


def _get_live_versions(versions_desc: Iterable[Version]) -> list[Version]:
    live_versions: dict[int | str, Version] = {}
    for version in versions_desc:
        live_versions.setdefault(
            version.label if version.kind == WriteKind.PART else version.number, version
        )
        if version.kind == WriteKind.FULL:
            break
    return sorted(live_versions.values())
