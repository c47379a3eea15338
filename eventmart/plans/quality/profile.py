"""Table profiling for nulls, placeholder values and duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, inline, lit, struct

from eventmart.functions.aggregates import total, sum_if
from eventmart.operators.sequence import to_sortable_long
from eventmart.operators.sets import union_by_name
from eventmart.sources.schemas import STRING


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact counts per column, scanning each table once.

    Distinct rows are unpivoted to long format and counted by value, which is much cheaper than one
    distinct aggregate per column. Timestamps and dates are converted to epoch offsets, so the
    placeholder for a missing value is always 0 or an empty string.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    unpivoted = union_by_name(
        *(
            _unpivot_columns(df, columns.index((table, df.columns[0])))
            for table, df in tables.items()
        )
    )
    value_counts = unpivoted.groupBy("column_no", "number", "text").agg(
        F.sum("copies").alias("rows"), F.sum(col("copies") - 1).alias("repeats")
    )
    column_indices = unpivoted.sparkSession.range(len(columns), numPartitions=1).toDF(
        "column_no"
    )

    has_value = col("number").isNotNull() | col("text").isNotNull()
    is_placeholder = (col("number") == 0) | (col("text") == "")
    table_names, column_names = (lit(list(names)) for names in zip(*columns))
    counts = (
        union_by_name(value_counts, column_indices)
        .groupBy(col("column_no").cast("int").alias("column_no"))
        .agg(
            total("rows").alias("n_rows"),
            total("repeats").alias("n_repeats"),
            sum_if(~has_value, "rows").alias("n_null"),
            sum_if(is_placeholder, "rows").alias("n_zero"),
            count_if(has_value).alias("n_distinct"),
        )
    )
    return counts.select(
        get(table_names, "column_no").alias("table_name"),
        get(column_names, "column_no").alias("column_name"),
        *counts.columns[1:],
    )


def _unpivot_columns(df: DataFrame, start_index: int) -> DataFrame:
    def build_value_struct(column_index: int, name: str) -> Column:
        is_string = df.schema[name].dataType == STRING
        return struct(
            lit(column_index).alias("column_no"),
            (lit(None) if is_string else to_sortable_long(df, name))
            .cast("long")
            .alias("number"),
            (col(name) if is_string else lit(None)).cast("string").alias("text"),
        )

    value_structs = (
        build_value_struct(*indexed_column)
        for indexed_column in enumerate(df.columns, start_index)
    )
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return distinct_rows.select(inline(array(*value_structs)), "copies")
