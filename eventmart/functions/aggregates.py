"""Aggregate expressions with consistent null and tie handling across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when


def latest_non_null(value_col: str, version_col: str) -> Column:
    """Return the non-null value with the highest version. Tied rows must have the same value."""
    return max_by(value_col, when(col(value_col).isNotNull(), col(version_col)))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over rows matching `condition`, returning 0 if none match."""
    return total(when(condition, col(value_col)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
