"""Versioned Parquet tables: current-state snapshot tables and history tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from eventmart.files import StagedPartition
from eventmart.operators.sets import union_by_name
from eventmart.operators.snapshots import get_latest_records
from eventmart.sinks.versions import WriteKind, Version, VersionFolder
from eventmart.sources.schemas import conform_to_schema

RowFilter = Callable[[DataFrame], DataFrame]

_VERSION_PROPERTY = "eventmart.version"
_CHANGE_METADATA_FIELDS = (
    StructField("_deleted", BooleanType()),
    StructField("_change_set", IntegerType()),
)


def _no_filter(df: DataFrame) -> DataFrame:
    return df


class StoredTable(ABC):
    """A Parquet table with a declared schema. It reads as empty until the first write.

    Args:
        spark: The SparkSession.
        path: The table's root directory.
        schema: The table schema. Writes are resolved by column name and validated against it.
        sort_by: Columns to sort by within and across the files of a write, so that filters on
            them skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self._sort_by = sort_by
        self._folder = VersionFolder(spark, path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table contents as of this call."""

    @abstractmethod
    def register(self, name: str) -> None:
        """Register the current data as a catalog table for SQL access. Call after each write."""

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return bool(self._folder.live())

    def free_own_superseded(self) -> None:
        """Immediately delete this instance's superseded versions. Other runs' files are kept."""
        self._folder.free_own_superseded()

    def _arranged(self, df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(df, self.schema, self.path)
        if not self._sort_by:
            return conformed_df
        # Salt so that a skewed sort key can span several files, even with exact duplicate rows.
        salt = xxhash64(*conformed_df.columns, spark_partition_id())
        return (
            conformed_df.withColumn("_spread", salt)
            .repartitionByRange(*self._sort_by, "_spread")
            .drop("_spread")
            .sortWithinPartitions(*self._sort_by)
        )

    def _load(
        self, versions: Iterable[Version], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        paths = [version.path for version in versions]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class Table(StoredTable):
    """A current-state table that supports full overwrites and merges by key.

    Uses merge-on-read: a merge writes only the changed rows, and reads apply them to the last full
    version. After `max_change_sets` merges, the next one compacts into a new full version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        key: Sequence[str] = (),
        max_change_sets: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, sort_by)
        self.key = list(key)
        self._max_change_sets = max_change_sets

    def read(self, only: RowFilter = _no_filter) -> DataFrame:
        """Return the current rows.

        `only` must select each row independently, like a filter or a semi join. It is pushed below
        the merge with the change sets, so that the rest of a large table is never shuffled.
        """
        base, change_sets = self._layers()
        if not change_sets:
            return only(self._load(base))
        return self._overlaid(
            base, self._load(change_sets, *_CHANGE_METADATA_FIELDS), only
        )

    def version(self) -> int:
        """Return the version number, which increases with every write, or 0 before the first."""
        return max((version.number for version in self._folder.live()), default=0)

    def last_tag(self) -> str:
        """Return the tag of the latest write, which jobs use to detect completed steps."""
        live_versions = self._folder.live()
        return live_versions[-1].label if live_versions else ""

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._folder.publish(self._arranged(df), WriteKind.FULL, tag)

    def merge(
        self, df: DataFrame, delete_if: Column | None = None, tag: str = ""
    ) -> None:
        """Upsert the rows of `df`, whose keys must be unique and non-null.

        Keys whose rows match `delete_if` are deleted instead.
        """
        self._require_key()
        base, change_sets = self._layers()
        metadata_columns = {
            "_deleted": (
                lit(False) if delete_if is None else coalesce(delete_if, lit(False))
            ),
            "_change_set": lit(len(change_sets)),
        }
        change_schema = StructType([*self.schema, *_CHANGE_METADATA_FIELDS])
        changes = conform_to_schema(
            df.withColumns(metadata_columns), change_schema, self.path
        )
        if len(change_sets) < self._max_change_sets:
            self._folder.publish(changes, WriteKind.CHANGES, tag)
        else:
            all_changes = union_by_name(
                self._load(change_sets, *_CHANGE_METADATA_FIELDS), changes
            )
            self.replace(self._overlaid(base, all_changes), tag)

    def apply(self, changes: DataFrame, tag: str = "") -> None:
        """Merge the output of `diff_by_key` between stored rows and their replacements."""
        is_delete = col("change_type") == "delete"
        flattened_df = changes.select(*self.key, "change_type", "new.*")
        if self.exists():
            self.merge(flattened_df, is_delete, tag)
        else:
            self.replace(flattened_df, tag)

    def register(self, name: str) -> None:
        """Compact any change sets, then register: a catalog table needs a single directory."""
        if [version.kind for version in self._folder.live()] != [WriteKind.FULL]:
            self.replace(self.read(), self.last_tag())
        location = self._folder.live()[-1].path
        if self.spark.catalog.tableExists(name):
            statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location"
            self.spark.sql(statement, {"name": name, "location": location})
        else:
            self.spark.catalog.createTable(name, location, "parquet", self.schema)

    def _layers(self) -> tuple[list[Version], list[Version]]:
        live_versions = self._folder.live()
        base = [version for version in live_versions if version.kind == WriteKind.FULL]
        return base, live_versions[len(base) :]

    def _overlaid(
        self, base: Sequence[Version], changes: DataFrame, only: RowFilter = _no_filter
    ) -> DataFrame:
        self._require_key()
        latest_changes = get_latest_records(changes, self.key, "_change_set")
        upserts = only(
            latest_changes.filter(~col("_deleted")).select(*self.schema.names)
        )
        if not base:
            return upserts
        unchanged_df = only(self._load(base)).join(
            changes.select(*self.key), self.key, "left_anti"
        )
        return upserts.unionByName(unchanged_df)

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(f"changes to {self.path} need a key")


class HistoryTable(StoredTable):
    """A table appended to in named partitions, such as one per run or per batch.

    Rewriting a partition replaces it, so retries are idempotent. A partition may be empty.
    """

    def read(self, excluding: str | None = None) -> DataFrame:
        return self._load(
            version for version in self._folder.live() if version.label != excluding
        )

    def read_part(self, partition: str) -> DataFrame:
        """Read a single partition."""
        return self._load(self._folder.live(partition))

    def parts(self) -> set[str]:
        """Return the names of the committed partitions."""
        return {
            version.label
            for version in self._folder.live()
            if version.kind == WriteKind.PART
        }

    def put(self, partition: str, df: DataFrame | StagedPartition) -> None:
        """Add a partition, or replace it if it already exists."""
        self._folder.publish(
            df if isinstance(df, StagedPartition) else self._arranged(df),
            WriteKind.PART,
            partition,
        )

    def put_days(self, days: Sequence[date], df: DataFrame, day_column: Column) -> None:
        """Write a `YYYYMMDD` partition for each of `days`, which must be distinct, in one pass.

        Partitions are committed one at a time. A day without rows gets an empty partition.
        """
        if not days:
            return
        dated_df = self._arranged(df.filter(day_column.isin(*days))).withColumn(
            "_day", day_column
        )
        sorted_df = dated_df.sortWithinPartitions("_day", *self._sort_by)
        empty_df = df.limit(0)
        with self._folder.staging(sorted_df, "_day", len(days)) as staged_partitions:
            for day in days:
                self.put(
                    f"{day:%Y%m%d}", staged_partitions.get(day.isoformat(), empty_df)
                )

    def register(self, name: str) -> None:
        """Sync partitions to the catalog. A table property tracks the last registered version."""
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}, part STRING) "
                "USING parquet PARTITIONED BY (part) LOCATION :path",
                {"name": name, "path": self.path},
            )

        def alter_table(clause: str, **params: str) -> None:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) {clause}", {"name": name, **params}
            )

        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}
        )
        registered_version = int(dict(properties.collect()).get(_VERSION_PROPERTY, 0))
        for version in self._folder.live():
            if version.kind != WriteKind.PART:
                raise ValueError(f"{self.path} has been trimmed, so its parts are gone")
            if version.number > registered_version:
                partition_spec = f"PARTITION (part = '{version.label}')"
                alter_table(
                    f"ADD IF NOT EXISTS {partition_spec} LOCATION :path",
                    path=version.path,
                )
                alter_table(f"{partition_spec} SET LOCATION :path", path=version.path)
                alter_table(
                    f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version.number}')"
                )

    def trim(self, min_partitions: int, retain_if: Column | str = "true") -> None:
        """Compact the table once it has `min_partitions`, keeping rows that match `retain_if`."""
        if len(self.parts()) >= min_partitions:
            self._folder.publish(
                self._arranged(self.read().filter(retain_if)), WriteKind.FULL
            )
