"""Reconcile a log replica with its source by day partition, without relying on a primary key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, lit
from pyspark.sql.types import BooleanType

from eventmart.functions.aggregates import total
from eventmart.functions.times import EPOCH, utc_day
from eventmart.operators.sets import union_by_name
from eventmart.scratch import materialize, working_tables
from eventmart.settings import SettingsError
from eventmart.sinks.tables import HistoryTable, Table
from eventmart.sources.schemas import BIGINT, DATE, LOG_SCHEMAS, schema
from eventmart.warehouse import SettingsOrFolder, Warehouse

RECONCILIATION_SCHEMA = schema(
    event_day=DATE,
    source_rows=BIGINT,
    copy_rows=BIGINT,
    n_missing=BIGINT,
    n_surplus=BIGINT,
    is_reloaded=BooleanType(),
    final_rows=BIGINT,
)


@working_tables()
def reconcile_log_copy(
    spark: SparkSession, settings: SettingsOrFolder, log: str = "operations"
) -> DataFrame:
    """Compare `<log>_copy` with its source row by row and reload only the days that differ.

    Each day partition is overwritten independently, so an interrupted job is safe to rerun. The
    first run is a full load. Returns the stored report of daily counts before and after the reload.

    Args:
        log: The name of the log.
    """
    warehouse = Warehouse(spark, settings)
    replica = get_log_replica(warehouse, log)
    source_df = warehouse.read(log)
    daily_diff_df = materialize(reconcile_by_day(source_df, replica.read()))
    overwrite_day_partitions(replica, source_df, daily_diff_df.filter("is_reloaded"))
    warehouse.expose(replica)
    final_counts_df = (
        replica.read().groupBy(event_day()).agg(count("*").alias("final_rows"))
    )
    report_table = Table(
        spark, warehouse.target(f"{log}_copy_account"), RECONCILIATION_SCHEMA
    )
    report_table.replace(
        daily_diff_df.join(final_counts_df, "event_day", "left").fillna(0)
    )
    return report_table.read()


def get_log_replica(warehouse: Warehouse, log: str) -> HistoryTable:
    """Return a log's replica table, partitioned by day."""
    if log not in LOG_SCHEMAS:
        raise SettingsError(f"{log} is not one of the logs: {', '.join(LOG_SCHEMAS)}")
    return HistoryTable(
        warehouse.spark, warehouse.target(f"{log}_copy"), LOG_SCHEMAS[log]
    )


def event_day() -> Column:
    """Return the row's UTC date, or the epoch date if its timestamp is null."""
    return utc_day(coalesce("dt", lit(EPOCH))).alias("event_day")


def reconcile_by_day(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Count source, replica, missing and surplus rows per day, using a multiset comparison."""
    inputs = {"source_rows": source_df, "copy_rows": replica_df}
    combined_df = union_by_name(
        *(df.withColumn(name, lit(1)) for name, df in inputs.items())
    )
    count_exprs = [total(name).alias(name) for name in inputs]
    count_diff = col("source_rows") - col("copy_rows")
    return (
        combined_df.groupBy(*source_df.columns)
        .agg(*count_exprs)
        .groupBy(event_day())
        .agg(
            *count_exprs,
            F.sum(greatest(count_diff, lit(0))).alias("n_missing"),
            F.sum(greatest(-count_diff, lit(0))).alias("n_surplus"),
            bool_or(count_diff != 0).alias("is_reloaded"),
        )
    )


def overwrite_day_partitions(
    replica: HistoryTable, log: DataFrame, days_df: DataFrame
) -> None:
    """Overwrite the partition for each `event_day` in `days_df` from a single scan of `log`."""
    days = sorted(day for (day,) in days_df.select("event_day").collect())
    replica.put_days(days, log, event_day())
