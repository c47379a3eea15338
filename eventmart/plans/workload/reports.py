"""Workload reports built from the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans.workload import departments, habits, volumes
from eventmart.warehouse import SettingsOrFolder, Warehouse


def recent_operation_counts(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Count each employee's recent operations (five days by default) by type and type group."""
    warehouse = Warehouse(spark, settings)
    lookback_days = warehouse.shift_rules.recent_work_days
    warehouse.looking_back(operations=lookback_days)
    return volumes.count_recent_operations(
        warehouse.operations, warehouse.prod_types, warehouse.as_of, lookback_days
    )


def top_operators_by_group(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Return the top 10 accounts by operation count per week and type group."""
    warehouse = Warehouse(spark, settings)
    return volumes.rank_top_operators(
        warehouse.operations, warehouse.prod_types, warehouse.employees, warehouse.as_of
    )


def approx_distinct_items_rolling(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Estimate distinct items (daily and 7-day) and employees (7-day) per type group."""
    warehouse = Warehouse(spark, settings)
    return volumes.estimate_rolling_distinct_counts(
        warehouse.operations, warehouse.prod_types, warehouse.as_of
    )


def frequent_operation_sets(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Find sets of operation types frequently performed by the same employee on the same day."""
    warehouse = Warehouse(spark, settings)
    return habits.find_frequent_itemsets(warehouse.operations, warehouse.as_of)


def department_ancestors(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Flatten the department hierarchy to any depth, handling cycles and missing parents."""
    return departments.build_ancestor_closure(Warehouse(spark, settings).departments)


def department_subtree_workload(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Count employees and operations in each department's full subtree."""
    warehouse = Warehouse(spark, settings)
    return departments.aggregate_subtree_workload(
        warehouse.departments, warehouse.employees, warehouse.operations
    )


def department_handoffs(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return item handoff counts and mean wait time between departments."""
    warehouse = Warehouse(spark, settings)
    return departments.aggregate_handoffs(
        warehouse.operations, warehouse.employees, warehouse.as_of
    )
