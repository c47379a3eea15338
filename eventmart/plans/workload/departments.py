"""Department hierarchy lookups, workload rollups and handoffs."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, lit, nullif

from eventmart.functions.aggregates import total
from eventmart.functions.ids import has_item
from eventmart.functions.times import is_at_or_before, seconds_between
from eventmart.operators.graphs import ancestor_closure
from eventmart.operators.joins import lookup, lookup_chain
from eventmart.operators.sequence import Sequencer, lag
from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import dictionary_join, sized_join
from eventmart.scratch import measure

DEPARTMENT_LEVELS = ("dept_id", "parent_dept_id", "parent2_dept_id")

_ITEM_PAIRS_PER_TASK = 4_000_000


def with_departments(
    df: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add the employee's department, its parent and its grandparent, each 0 if unknown."""
    dept_col, *ancestor_cols = DEPARTMENT_LEVELS
    return lookup_chain(
        lookup(df, employees, into=dept_col), departments, dept_col, ancestor_cols
    )


def build_ancestor_closure(departments: DataFrame) -> DataFrame:
    """Pair each department with itself and all its ancestors, even those missing from the table.

    A chain with a cycle or a missing parent has no row where `is_top` is true.
    """
    edges = departments.select(
        col("department_id").alias("node"),
        nullif("parent_department_id", lit(0)).alias("parent"),
    )
    root_flags = edges.select(
        col("node").alias("ancestor"), isnull("parent").alias("is_top")
    )
    return lookup(ancestor_closure(edges), root_flags, default=False).toDF(
        "department_id", "ancestor_id", "distance", "is_top"
    )


def aggregate_subtree_workload(
    departments: DataFrame, employees: DataFrame, operations: DataFrame
) -> DataFrame:
    """Count departments, employees, operations and distinct items in each department's subtree.

    Distinct counts are not additive, so department-item pairs are partitioned by item. Each task
    joins its pairs to their ancestors and emits only counts. The partition count scales with log
    size and hierarchy depth to bound the number of ancestor-item pairs per task.
    """
    known_departments = departments.select(col("department_id").alias("ancestor_id"))
    ancestors = measure(
        build_ancestor_closure(departments)
        .drop("is_top")
        .join(known_departments, "ancestor_id", "left_semi"),
        levels=F.max("distance") + 1,
    )
    dept_operations = dictionary_join(
        operations.drop("prodtype_id", "dt"), employees, "employee_id", "inner"
    )
    operation_counts = measure(
        dept_operations.groupBy("department_id").agg(count("*").alias("qty_opers")),
        all=total("qty_opers"),
    )
    max_pairs = operation_counts.figures["all"] * (ancestors.figures["levels"] or 0)
    parallelism = dept_operations.sparkSession.sparkContext.defaultParallelism
    dept_items = (
        dept_operations.filter(has_item())
        .select("department_id", "item_id")
        .distinct()
        .repartition(
            max(math.ceil(max_pairs / _ITEM_PAIRS_PER_TASK), parallelism), "item_id"
        )
    )
    subtree_items = (
        sized_join(dept_items, ancestors, "department_id")
        .select("ancestor_id", "item_id")
        .distinct()
    )
    direct_counts = union_by_name(
        departments.select("department_id", lit(1).alias("n_departments")),
        employees.groupBy("department_id").agg(count("*").alias("n_employees")),
        operation_counts.rows,
    )
    return (
        union_by_name(
            sized_join(direct_counts, ancestors, "department_id"), subtree_items
        )
        .groupBy(col("ancestor_id").alias("department_id"))
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_departments", "n_employees", "qty_opers")
            ),
            count("item_id").alias("n_items"),
        )
    )


def aggregate_handoffs(
    operations: DataFrame, employees: DataFrame, as_of: datetime
) -> DataFrame:
    """Return item handoff counts and mean wait time per pair of departments."""
    item_events = operations.filter(
        has_item() & col("employee_id").isNotNull() & is_at_or_before(as_of)
    ).select("item_id", "dt", "employee_id")
    sequencer = Sequencer.fit(item_events, ["item_id"], "dt")
    handoffs = sequencer.walk(
        sequencer.thin(item_events),
        then_by=["employee_id"],
        giver=lag(col("employee_id")),
        dt_given=lag(col("dt")),
    ).filter(col("employee_id") != col("giver"))
    enriched = lookup(handoffs, employees, "giver", "from_dept_id")
    enriched = lookup(enriched, employees, "employee_id", "to_dept_id")
    return enriched.groupBy("from_dept_id", "to_dept_id").agg(
        count("*").alias("n_handoffs"),
        count_distinct("item_id").alias("n_items"),
        avg(seconds_between("dt_given", "dt")).alias("avg_wait_seconds"),
    )
