"""Operation volumes by type and employee."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from eventmart.functions.ids import null_to_zero, item_id_or_null
from eventmart.functions.times import (
    is_at_or_before,
    utc_day,
    week_start,
    within_lookback,
)
from eventmart.operators.joins import lookup
from eventmart.operators.ranking import top_k

# 2^15 registers give a standard error of about 0.6 percent.
_SKETCH_PRECISION = 15


def count_recent_operations(
    operations: DataFrame, prod_types: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    """Count operations per employee and type in the lookback window, and add the type group."""
    counts = (
        operations.filter(
            col("employee_id").isNotNull() & within_lookback(as_of, lookback_days)
        )
        .groupBy("employee_id", null_to_zero("prodtype_id").alias("prodtype_id"))
        .agg(count("*").alias("qty_opers"))
    )
    return lookup(counts, prod_types).select(
        "employee_id", "prodtype_id", "prodtypepart_id", "qty_opers"
    )


def rank_top_operators(
    operations: DataFrame,
    prod_types: DataFrame,
    employees: DataFrame,
    as_of: datetime,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` accounts by operation count per week and type group, with their share."""
    group_keys = ["week_start", "prodtypepart_id"]
    valid_operations = operations.filter(
        col("employee_id").isNotNull() & is_at_or_before(as_of)
    )
    counts = (
        lookup(valid_operations, prod_types)
        .withColumn("week_start", week_start("dt"))
        .groupBy(*group_keys, "employee_id")
        .agg(count("*").alias("qty_opers"))
    )
    top_operators = top_k(
        counts, group_keys, [desc("qty_opers"), "employee_id"], top_n, "operator_rank"
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("qty_opers").alias("group_opers"))
    return lookup(top_operators.join(totals, group_keys), employees).select(
        *group_keys,
        "operator_rank",
        "employee_id",
        "department_id",
        "qty_opers",
        (col("qty_opers") / col("group_opers")).alias("group_share"),
    )


def estimate_rolling_distinct_counts(
    operations: DataFrame, prod_types: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate distinct items (daily and 7-day) and employees (7-day) per type group and day.

    Daily HyperLogLog sketches are merged over a rolling 7-day window to avoid a second pass.
    """
    daily_sketches = (
        lookup(operations.filter(is_at_or_before(as_of)), prod_types)
        .groupBy("prodtypepart_id", utc_day("dt").alias("work_day"))
        .agg(
            count("*").alias("qty_opers"),
            hll_sketch_agg(item_id_or_null(), _SKETCH_PRECISION).alias("items"),
            hll_sketch_agg("employee_id", _SKETCH_PRECISION).alias("employees"),
        )
    )
    group_window = Window.partitionBy("prodtypepart_id").orderBy(unix_date("work_day"))

    def estimate_weekly_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(sketch_col).over(group_window.rangeBetween(-6, 0))
        )

    return daily_sketches.select(
        "prodtypepart_id",
        "work_day",
        "qty_opers",
        hll_sketch_estimate("items").alias("day_items"),
        estimate_weekly_distinct("items").alias("week_items"),
        estimate_weekly_distinct("employees").alias("week_employees"),
    )
