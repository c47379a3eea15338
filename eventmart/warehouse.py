"""Per-run access to the warehouse's five event logs and four lookup tables."""

from datetime import UTC, date, datetime, timedelta
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.times import instant
from eventmart.scratch import new_scratch_path
from eventmart.session import run_concurrently
from eventmart.settings import Settings, SettingsError
from eventmart.sinks.tables import StoredTable
from eventmart.sources.schemas import INPUT_SCHEMAS

SettingsOrFolder = Settings | str | PathLike


class _InputTableDescriptor:
    """Descriptor that reads the input table with the same name as the attribute."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._table = name

    def __get__(
        self, warehouse: "Warehouse | None", owner: type
    ) -> "DataFrame | _Input":
        return self if warehouse is None else warehouse.read(self._table)


class Warehouse:
    """Bind settings to a Spark session, providing typed inputs, output paths and a fixed run time.

    Passing a folder as `settings` is shorthand for `Settings.for_extract(folder)`.
    """

    order_details = _InputTableDescriptor()
    item_locations = _InputTableDescriptor()
    item_states = _InputTableDescriptor()
    operations = _InputTableDescriptor()
    turnstile = _InputTableDescriptor()
    storage_places = _InputTableDescriptor()
    employees = _InputTableDescriptor()
    departments = _InputTableDescriptor()
    prod_types = _InputTableDescriptor()

    def __init__(self, spark: SparkSession, settings: SettingsOrFolder) -> None:
        if not isinstance(settings, Settings):
            settings = Settings.for_extract(settings)
        unknown_tables = sorted(
            {*settings.sources, *settings.streams} - set(INPUT_SCHEMAS)
        )
        if unknown_tables:
            raise SettingsError(f"not input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.settings = settings
        self.order_rules = settings.order_rules
        self.shift_rules = settings.shift_rules
        self.as_of = self.now()
        self._tables: dict[str, DataFrame] = {}
        self._from_day: dict[str, date] = {}
        self._targets: dict[str, str] = {}

    def now(self) -> datetime:
        """Return the configured run time, or else the wall-clock time, which advances unlike `as_of`."""
        return instant(self.settings.as_of or datetime.now(UTC)).replace(microsecond=0)

    def looking_back(
        self, reference_time: datetime | None = None, **lookback_days: int
    ) -> None:
        """Set the lookback window, in days, for each named log. Call this before reading the logs.

        Days count back from `reference_time`, which defaults to the run time. This only prunes old
        day partitions; reports still apply their own time filters.
        """
        for table, days in lookback_days.items():
            self._from_day[table] = (
                instant(reference_time or self.as_of) - timedelta(days=days)
            ).date()

    def read(self, table: str) -> DataFrame:
        """Read an input table and validate its schema."""
        if table not in self._tables:
            source = self.settings.source(table)
            from_day = self._from_day.get(table)
            self._tables[table] = source.read(
                self.spark, INPUT_SCHEMAS[table], table, from_day
            )
        return self._tables[table]

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read several input tables, listing and validating their files concurrently."""
        return run_concurrently(self.spark, self.read, tables)

    def stream(self, table: str) -> DataFrame:
        """Read an input log as a stream. Incoming files must match its declared schema."""
        return self.settings.stream(table).stream(
            self.spark, INPUT_SCHEMAS[table], table
        )

    def target(self, table: str) -> str:
        """Return a table's configured output path, falling back to a scratch folder."""
        if table not in self._targets:
            self._targets[table] = self.settings.target(table) or new_scratch_path(
                self.spark, table
            )
        return self._targets[table]

    def expose(self, stored_table: StoredTable) -> None:
        """Register or refresh a target table in the catalog, if it has a configured catalog name."""
        for table, catalog_name in self.settings.catalog.items():
            if self._targets.get(table) == stored_table.path:
                stored_table.register(catalog_name)
