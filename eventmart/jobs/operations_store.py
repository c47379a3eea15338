"""Write the operations log sorted by timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import EPOCH, utc_day
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import LOG_SCHEMAS
from eventmart.warehouse import SettingsOrFolder, Warehouse

_MISSING_COUNTS = {
    "item_id": "n_no_item",
    "employee_id": "n_no_employee",
    "prodtype_id": "n_no_type",
}


def operations_sorted_store(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Rebuild `operations_by_time`, sorted by timestamp so lookback queries can skip files.

    Overwrites any existing table using the declared schema, with rows sorted within and across
    files. Returns daily statistics for the stored table.
    """
    warehouse = Warehouse(spark, settings)
    normalized_df = fill_missing_values(warehouse.operations)
    table = Table(
        spark,
        warehouse.target("operations_by_time"),
        LOG_SCHEMAS["operations"],
        sort_by=["dt"],
    )
    table.replace(normalized_df)
    warehouse.expose(table)
    return compute_daily_stats(table.read())


def fill_missing_values(operations_df: DataFrame) -> DataFrame:
    """Replace nulls with sentinel values: 0 for IDs and the epoch for timestamps."""
    id_exprs = {name: null_to_zero(name) for name in _MISSING_COUNTS}
    return operations_df.withColumns({**id_exprs, "dt": coalesce("dt", lit(EPOCH))})


def compute_daily_stats(operations_df: DataFrame) -> DataFrame:
    """Return the row count, timestamp range and missing ID counts for each day."""
    return operations_df.groupBy(utc_day("dt").alias("event_day")).agg(
        count("*").alias("n_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        *(
            count_if(col(name) == 0).alias(alias)
            for name, alias in _MISSING_COUNTS.items()
        ),
    )
