"""Order report entry points that read from the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.times import daily_ticks
from eventmart.plans.orders import positions, statuses, timing
from eventmart.warehouse import SettingsOrFolder, Warehouse


def active_positions(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each active marketplace position's current item, status, start and delivery date."""
    data = Warehouse(spark, settings)
    return positions.get_active_positions(data.order_details, data.order_rules)


def operation_position_asof(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Attribute each operation to the most recently started position for its item."""
    data = Warehouse(spark, settings)
    return positions.attribute_operations(
        data.operations, data.order_details, data.order_rules
    )


def start_next_operation_asof(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Compute the time from each active position's start to the next operation on its item."""
    data = Warehouse(spark, settings)
    active = positions.get_active_positions(data.order_details, data.order_rules)
    return positions.add_first_operation_after_start(active, data.operations)


def state_first_position_match(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Match each item state change to one of the item's active positions and count candidates."""
    data = Warehouse(spark, settings)
    active = positions.get_active_positions(data.order_details, data.order_rules)
    return positions.attribute_states(data.item_states, active)


def position_item_clusters(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Cluster positions whose stages can affect each other through shared or swapped items."""
    return positions.find_connected_positions(Warehouse(spark, settings).order_details)


def position_status_history(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Return each position's status intervals with their start and end times."""
    data = Warehouse(spark, settings)
    return statuses.history(
        statuses.build_status_intervals(data.order_details, data.as_of)
    )


def status_transition_times(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Summarize status transitions with their exact median and 90th percentile durations."""
    data = Warehouse(spark, settings)
    return statuses.aggregate_transition_times(
        statuses.build_status_intervals(data.order_details, data.as_of)
    )


def status_path_variants(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count positions per distinct status path, including rework loops."""
    data = Warehouse(spark, settings)
    return statuses.count_path_variants(
        statuses.build_status_intervals(data.order_details, data.as_of),
        data.order_rules,
    )


def daily_status_backlog(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count positions per open status at each historical midnight snapshot."""
    data = Warehouse(spark, settings)
    snapshots = daily_ticks(data.as_of, data.settings.history_days)
    return statuses.count_backlog(data.order_details, snapshots, data.order_rules)


def closing_status_odds(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Estimate each active position's probability of ending in each closing status."""
    data = Warehouse(spark, settings)
    return statuses.compute_closing_probabilities(
        positions.get_active_positions(data.order_details, data.order_rules),
        statuses.build_status_intervals(data.order_details, data.as_of),
        data.order_rules,
    )


def order_log_lateness(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Measure how late order changes arrive, for sizing lookback windows and allowed lateness."""
    data = Warehouse(spark, settings)
    return timing.compute_log_lateness(data.order_details, data.as_of)


def delivery_date_slips(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return positions whose promised delivery date changed."""
    return timing.summarize_delivery_date_changes(
        Warehouse(spark, settings).order_details
    )


def time_to_close_curve(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Compute the share of started positions still open by hours since start."""
    data = Warehouse(spark, settings)
    lifetimes = timing.compute_lifetimes(
        data.order_details, data.as_of, data.order_rules
    )
    return timing.compute_survival_curve(lifetimes, data.as_of)
