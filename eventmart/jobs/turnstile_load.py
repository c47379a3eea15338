"""Validate the raw turnstile log and load it into clean and quarantine tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructField, StructType

from eventmart.functions.times import time_is_set
from eventmart.operators.sets import expand_copies, union_by_name
from eventmart.plans.shifts.sessions import ENTRY, EXIT
from eventmart.scratch import cached, working_tables
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import LOG_SCHEMAS, STRING
from eventmart.warehouse import SettingsOrFolder, Warehouse

QUARANTINE_SCHEMA = StructType(
    [*LOG_SCHEMAS["turnstile"], StructField("verdict", STRING)]
)


@working_tables()
def turnstile_validated_load(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Split the turnstile log into `turnstile_clean` and `turnstile_quarantine`.

    Returns the union of both tables: exactly the input rows, each with its `verdict`.
    """
    warehouse = Warehouse(spark, settings)
    with cached(validate_reads(warehouse.turnstile, warehouse.as_of)) as validated_df:
        quarantine_table = Table(
            spark, warehouse.target("turnstile_quarantine"), QUARANTINE_SCHEMA
        )
        quarantine_table.replace(get_rejected_rows(validated_df))
        clean_table = Table(
            spark, warehouse.target("turnstile_clean"), LOG_SCHEMAS["turnstile"]
        )
        clean_table.replace(validated_df.filter(col("fault").isNull()))
    warehouse.expose(clean_table)
    warehouse.expose(quarantine_table)
    return union_by_name(
        clean_table.read().withColumn("verdict", lit("accepted")),
        quarantine_table.read(),
    )


def validate_reads(turnstile_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return distinct rows with their count (`copies`) and first failed check (`fault`), if any."""
    rejection_reason = (
        when(col("employee_id").isNull(), "no_employee")
        .when(col("dt").isNull() | ~time_is_set("dt"), "no_time")
        .when(col("dt") > as_of, "future_time")
        .when(col("is_in").isNull() | ~col("is_in").isin(ENTRY, EXIT), "bad_direction")
    )
    counts_df = turnstile_df.groupBy(*turnstile_df.columns).agg(
        count("*").alias("copies")
    )
    return counts_df.withColumn("fault", rejection_reason)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return all invalid rows, plus all but the first occurrence of each valid row."""
    accepted_count = col("fault").isNull().cast("int")
    rejected_df = validated_df.withColumn("copies", col("copies") - accepted_count)
    return expand_copies(rejected_df).withColumn(
        "verdict", coalesce("fault", lit("repeat"))
    )
