"""Stored tables derived from the order change log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from eventmart.functions.aggregates import latest_non_null
from eventmart.operators.sized import sized_join
from eventmart.operators.snapshots import get_latest_records
from eventmart.rules import OrderRules
from eventmart.scratch import measure, working_tables
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import LOG_SCHEMAS
from eventmart.warehouse import SettingsOrFolder, Warehouse

_LOAD_AGES = (timedelta(weeks=3), timedelta(weeks=1))


def position_version_upsert(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Upsert the latest change log record for each position into `position_versions`.

    The log is split into three batches by age to limit the size of each merge. Returns the stored
    rows.
    """
    warehouse = Warehouse(spark, settings)
    batches = split_by_time(
        warehouse.order_details, [warehouse.as_of - age for age in _LOAD_AGES]
    )
    table = Table(
        spark,
        warehouse.target("position_versions"),
        LOG_SCHEMAS["order_details"],
        key=["position_id"],
    )
    for batch_df in batches:
        upsert_if_newer(table, batch_df, "log_id")
    warehouse.expose(table)
    return table.read()


def split_by_time(log_df: DataFrame, boundaries: Sequence[datetime]) -> list[DataFrame]:
    """Split a log at ascending time boundaries. Rows with a null timestamp go in the last batch."""
    event_time, batches = col("dt"), []
    for boundary in boundaries:
        batches.append(log_df.filter(event_time < boundary))
        log_df = log_df.filter((event_time >= boundary) | event_time.isNull())
    return [*batches, log_df]


def upsert_if_newer(table: Table, batch_df: DataFrame, version_col: str) -> None:
    """Upsert the batch's latest row per key, unless the table has the same or a newer version."""
    existing_df = table.read().select(
        *table.key, col(version_col).alias("_stored_version")
    )
    incoming_df = get_latest_records(batch_df, table.key, version_col).join(
        existing_df, table.key, "left"
    )
    table.merge(
        incoming_df.filter(
            coalesce(col(version_col) > col("_stored_version"), lit(True))
        )
    )


@working_tables()
def closed_position_purge(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Delete all rows of closed positions from `open_order_log`, a replica of the change log.

    Each run starts with a full refresh of the replica, then deletes that version once the purged
    one is published. The source is never modified. Returns the stored rows.
    """
    warehouse = Warehouse(spark, settings)
    table = Table(
        spark, warehouse.target("open_order_log"), LOG_SCHEMAS["order_details"]
    )
    table.replace(warehouse.order_details)
    table.replace(drop_closed_positions(table.read(), warehouse.order_rules))
    warehouse.expose(table)
    table.free_own_superseded()
    return table.read()


def drop_closed_positions(order_details_df: DataFrame, rules: OrderRules) -> DataFrame:
    """Drop positions, marketplace or not, whose latest non-null status is a closing status.

    Most positions are closed, so a semi join against the few open ones rarely needs a shuffle.
    """
    is_closed = latest_non_null("status_id", "log_id").isin(*rules.closing_statuses)
    positions_df = order_details_df.groupBy("position_id").agg(
        is_closed.alias("is_closed")
    )
    open_ids_df = positions_df.filter(~col("is_closed").eqNullSafe(True)).select(
        "position_id"
    )
    return sized_join(
        order_details_df, measure(open_ids_df), "position_id", "left_semi"
    )
