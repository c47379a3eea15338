"""Mine frequent itemsets of operation types performed by the same employee on the same day."""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    product,
    size,
    sort_array,
)

from eventmart.functions.aggregates import total
from eventmart.functions.times import is_at_or_before, utc_day
from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import sized_join
from eventmart.scratch import Measured, measure


def find_frequent_itemsets(
    operations: DataFrame,
    as_of: datetime,
    max_size: int = 3,
    min_support: Fraction = Fraction(1, 1000),
    min_work_days: int = 2,
) -> DataFrame:
    """Return sets of operation types that often co-occur in a work day, with support and lift.

    MLlib's FP-growth cannot cap the itemset size, so a machine account performing every type daily
    would make it enumerate every subset. This uses Apriori instead: only frequent itemsets are
    extended, and work days with identical types are collapsed into one weighted basket.
    """
    valid_operations = operations.filter(is_at_or_before(as_of)).dropna(
        subset=["employee_id", "prodtype_id"]
    )
    work_days = valid_operations.groupBy("employee_id", utc_day("dt")).agg(
        sort_array(collect_set("prodtype_id")).alias("remaining")
    )
    baskets = measure(
        work_days.groupBy("remaining").agg(count("*").alias("days")),
        all_days=total("days"),
    )
    total_days = max(baskets.figures["all_days"], 1)
    levels = _mine_itemsets_by_size(
        baskets.rows, max_size, max(min_work_days, math.ceil(total_days * min_support))
    )

    members = union_by_name(*(level.rows for level in levels)).withColumn(
        "member", explode("types")
    )
    singletons = levels[0].renamed("single", "single_days")
    itemsets = (
        sized_join(members.withColumn("single", array("member")), singletons, "single")
        .groupBy("types", "n_work_days")
        .agg(product(col("single_days") / total_days).alias("expected"))
    )
    support = col("n_work_days") / total_days
    return itemsets.select(
        array_join(col("types").cast("array<string>"), ",").alias("type_set"),
        size("types").alias("set_size"),
        "n_work_days",
        support.alias("support"),
        (support / col("expected")).alias("lift"),
    )


def _mine_itemsets_by_size(
    baskets: DataFrame, max_size: int, min_days: int
) -> list[Measured]:
    """Return the frequent itemsets of each size as sorted `types` with their `n_work_days`."""
    candidates = baskets.withColumn("types", array().cast("array<bigint>"))
    levels: list[Measured] = []
    for _ in range(max_size):
        if levels:
            candidates = sized_join(candidates, levels[-1], "types", "left_semi")
        candidates = candidates.select(
            "*", posexplode("remaining").alias("index", "added")
        ).select(
            array_append("types", col("added")).alias("types"),
            F.slice("remaining", col("index") + 2, size("remaining")).alias(
                "remaining"
            ),
            "days",
        )
        support_counts = candidates.groupBy("types").agg(
            F.sum("days").alias("n_work_days")
        )
        levels.append(measure(support_counts.filter(col("n_work_days") >= min_days)))
    return levels
