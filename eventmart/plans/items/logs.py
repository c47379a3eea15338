"""Validity filters for the item location, state and operation logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eventmart.functions.ids import has_item


def is_valid_location_scan() -> Column:
    """Check that a scan has a place and is not soft-deleted. Deletion affects only that row."""
    return (col("isdeleted") == 0) & (col("mx") != 0)


def get_valid_scans(item_locations: DataFrame) -> DataFrame:
    """Return `item_id`, `dt` and `mx` for valid scans with an item, timestamp and place."""
    return select_non_null_events(item_locations.filter(is_valid_location_scan()), "mx")


def select_non_null_events(events: DataFrame, value_col: str) -> DataFrame:
    """Select `item_id`, `dt` and `value_col`, dropping rows where any of them is missing."""
    is_complete = has_item() & col("dt").isNotNull() & col(value_col).isNotNull()
    return events.filter(is_complete).select("item_id", "dt", value_col)
