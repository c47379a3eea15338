"""Helpers for ID columns. The logs use both null and 0 for a missing ID."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def has_item() -> Column:
    """Return whether the row references a physical item."""
    return col("item_id") > 0


def item_id_or_null() -> Column:
    """Return `item_id`, or null if the row does not reference an item."""
    return when(has_item(), col("item_id"))
