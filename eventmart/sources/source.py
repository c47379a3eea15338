"""Configurable sources that read any Spark format losslessly into an expected schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    assert_true,
    col,
    concat,
    concat_ws,
    current_timestamp,
    expr,
    json_object_keys,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from eventmart.sinks.tables import Table
from eventmart.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    require_columns,
    schema,
)

FILE_SCHEMA = schema(file=STRING, size=BIGINT, modified=TIMESTAMP)

_FILE_FORMATS = ("parquet", "orc", "csv", "json")

# Spark fills a column missing from a file with its default value. Unlike null, these sentinels
# never occur in the logs, so they identify files with missing columns.
_MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854775783L",
    INT: "-2147483629",
    STRING: "'<this file lacks the column>'",
    TIMESTAMP: "TIMESTAMP '1901-02-03 04:05:06.789012Z'",
    DATE: "DATE '1601-02-03'",
}

# By default, Spark reads malformed values and empty strings as null and splits records at
# newlines. These options preserve every value; a source's own options override them.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "mode": "FAILFAST",
        "timeZone": "UTC",
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}


@dataclass(frozen=True)
class Source:
    """The location, format and reader options of an input table.

    Attributes:
        format: A Spark data source such as `parquet`, `orc`, `csv`, `json` or `jdbc`; `table`
            for a table in the session catalog; or `stored` for one written by an import job.
        path: The location, or the catalog name of a `table`.
        options: Reader options. Excluded from the repr because they may contain credentials.
        day_partition: Optional partition column holding the UTC date of a log's `dt`. Enables
            partition pruning for jobs with a short lookback window.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    day_partition: str | None = None

    def read(
        self,
        spark: SparkSession,
        expected_schema: StructType,
        table_name: str,
        start_date: date | None = None,
    ) -> DataFrame:
        """Read the expected columns, failing if one is missing or has an incompatible type.

        Rows dated before `start_date` may be pruned.
        """
        reader = spark.read.options(**self._options())
        if self.format == "table":
            df = reader.table(self.path)
        elif self.format == "stored":
            df = self._read_stored(spark, expected_schema)
        elif self.format == "csv":
            df = self._read_csv(reader, expected_schema, table_name)
        elif self.format == "json":
            df = self._read_json(reader, expected_schema, table_name)
        else:
            df = reader.format(self.format).load(self.path)
        if start_date and self.day_partition:
            df = df.filter(col(self.day_partition) >= start_date)
        return conform_to_schema(df, expected_schema, table_name)

    def stream(
        self, spark: SparkSession, expected_schema: StructType, table_name: str
    ) -> DataFrame:
        """Read files arriving at the source path as a stream.

        A Parquet, ORC or CSV file with a missing column fails its micro-batch. JSON records may
        omit null fields, so a JSON directory is validated as a whole when the stream starts.
        """
        reader = spark.readStream.format(self.format).options(**self._options())
        if self.format == "json" and not self.files(spark).isEmpty():
            self.read(spark, expected_schema, table_name)
        if self.format not in ("parquet", "orc"):
            return (
                reader.schema(expected_schema)
                .load(self.path)
                .select(*expected_schema.names)
            )
        return _read_with_required_columns(
            reader, self.path, expected_schema, table_name
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List source files as `FILE_SCHEMA` rows. Non-file sources always appear just modified."""
        if self.format not in _FILE_FORMATS:
            listing = spark.range(1).select(lit(self.format), "id", current_timestamp())
        else:
            files_df = (
                spark.read.format("binaryFile").options(**self.options).load(self.path)
            )
            listing = files_df.select(
                "_metadata.file_path", "length", "modificationTime"
            )
        return listing.toDF(*FILE_SCHEMA.names)

    def _options(self) -> dict[str, str]:
        return {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    def _is_on(self, option: str) -> bool:
        return str(self._options().get(option)).lower() == "true"

    def _read_stored(
        self, spark: SparkSession, expected_schema: StructType
    ) -> DataFrame:
        table = Table(spark, self.path, expected_schema)
        if not table.exists():
            raise FileNotFoundError(f"no table is stored in {self.path}")
        return table.read()

    def _read_csv(
        self, reader: DataFrameReader, expected_schema: StructType, table_name: str
    ) -> DataFrame:
        if not self._is_on("header"):
            return reader.schema(expected_schema).csv(self.path)
        # Spark applies a CSV schema by position, so order the fields to match the header.
        header = reader.csv(self.path).columns
        require_columns(header, expected_schema, table_name)
        types_by_name = {
            column.name.lower(): column.dataType for column in expected_schema
        }
        fields = [
            StructField(name, types_by_name.get(name.lower(), STRING))
            for name in header
        ]
        return reader.schema(StructType(fields)).csv(self.path)

    def _read_json(
        self, reader: DataFrameReader, expected_schema: StructType, table_name: str
    ) -> DataFrame:
        if self._is_on("multiLine"):
            field_names = reader.json(self.path).columns
        else:
            field_names = _find_json_fields(
                reader.text(self.path), expected_schema.names
            )
        require_columns(field_names, expected_schema, table_name)
        return reader.schema(expected_schema).json(self.path)


def _read_with_required_columns(
    reader: DataStreamReader, path: str, expected_schema: StructType, table_name: str
) -> DataFrame:
    read_schema, missing_checks = StructType(), []
    for column in expected_schema:
        sentinel = _MISSING_COLUMN_SENTINELS[column.dataType]
        read_schema.add(
            column.name, column.dataType, metadata={"EXISTS_DEFAULT": sentinel}
        )
        missing_checks.append(when(col(column.name) == expr(sentinel), column.name))
    missing_names = concat_ws(", ", *missing_checks)
    error_message = concat(lit(f"{table_name} lacks required columns: "), missing_names)
    df = (
        reader.schema(read_schema)
        .load(path)
        .filter(assert_true(missing_names == "", error_message).isNull())
    )
    return df.select(
        *(col(name).alias(name, metadata={}) for name in expected_schema.names)
    )


def _find_json_fields(lines: DataFrame, expected: list[str]) -> list[str]:
    """Return the expected fields present in any record, or all of them if the input is empty.

    Writers often omit null fields, so checking one record is not enough. Each search stops at the
    first match, so only a field missing from every record requires a full scan.
    """
    keys_df = lines.select(json_object_keys("value").alias("fields"))
    missing = list(expected)
    while missing:
        matched_row = keys_df.filter(arrays_overlap("fields", lit(missing))).first()
        if matched_row is None:
            return (
                expected
                if lines.isEmpty()
                else [name for name in expected if name not in missing]
            )
        missing = [name for name in missing if name not in matched_row["fields"]]
    return expected
