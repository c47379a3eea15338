"""Entry points that run the item and storage reports on the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.functions.times import daily_ticks
from eventmart.plans.items import movement, occupancy, snapshot, timeline
from eventmart.plans.orders import positions
from eventmart.rules import RuleInput
from eventmart.warehouse import SettingsOrFolder, Warehouse


def item_latest_snapshot(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return the latest place, state and operation for each item."""
    return _load_latest_snapshot(Warehouse(spark, settings))


def located_positions(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each active position with its item's last scanned place, even if it has no stage."""
    warehouse = Warehouse(spark, settings)
    active = positions.get_active_positions(
        warehouse.order_details, warehouse.order_rules
    )
    return snapshot.add_latest_location(active, warehouse.item_locations)


def idle_stock(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return stored items with no active position and no activity in the last two weeks."""
    warehouse = Warehouse(spark, settings)
    active = positions.get_active_positions(
        warehouse.order_details, warehouse.order_rules
    )
    return snapshot.find_idle_items(
        _load_latest_snapshot(warehouse), active, warehouse.as_of, warehouse.order_rules
    )


def operation_context_asof(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Return each operation with its item's most recent prior place and state."""
    warehouse = Warehouse(spark, settings)
    return snapshot.add_operation_context(
        *warehouse.read_all("operations", "item_locations", "item_states")
    )


def item_event_timeline(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Build a numbered timeline per item from the order, location, state and operation logs."""
    warehouse = Warehouse(spark, settings)
    logs = warehouse.read_all(
        "order_details", "item_locations", "item_states", "operations"
    )
    return timeline.build_event_timeline(*logs, warehouse.as_of)


def item_place_stays(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each item's stay intervals at storage places."""
    warehouse = Warehouse(spark, settings)
    return movement.add_place_type(_load_stays(warehouse), warehouse.storage_places)


def place_type_flows(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return daily item flows between place types, with the mean dwell time before a move."""
    warehouse = Warehouse(spark, settings)
    return movement.aggregate_daily_type_flows(
        _load_stays(warehouse), warehouse.storage_places
    )


def approx_stay_quantiles(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Estimate the p50, p90 and p99 item dwell time for each place type."""
    warehouse = Warehouse(spark, settings)
    return movement.estimate_stay_quantiles(
        _load_stays(warehouse), warehouse.storage_places
    )


def place_flow_rank(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Score storage places by PageRank centrality in the item flow graph."""
    return movement.compute_flow_pagerank(_load_stays(Warehouse(spark, settings)))


def place_hops_to_stage8(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count hops to the nearest place whose type maps to a stage; null if none is reachable."""
    warehouse = Warehouse(spark, settings)
    target_types = warehouse.order_rules.codes(RuleInput.PLACE_TYPE)
    return movement.compute_hops_to_types(
        _load_stays(warehouse), warehouse.storage_places, target_types
    )


def daily_stock_by_place_type(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Return daily midnight snapshots of stock and occupied places per place type."""
    warehouse = Warehouse(spark, settings)
    snapshots = daily_ticks(warehouse.as_of, warehouse.settings.history_days)
    return occupancy.aggregate_stock_by_type(
        warehouse.item_locations, warehouse.storage_places, snapshots
    )


def approx_busiest_places(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return places that account for at least 0.1% of all scans, with estimated counts."""
    warehouse = Warehouse(spark, settings)
    return occupancy.estimate_busiest_places(
        warehouse.item_locations, warehouse.storage_places
    )


def _load_latest_snapshot(warehouse: Warehouse) -> DataFrame:
    return snapshot.latest(
        *warehouse.read_all(
            "item_locations", "item_states", "operations", "storage_places"
        )
    )


def _load_stays(warehouse: Warehouse) -> DataFrame:
    return movement.build_stays(warehouse.item_locations, warehouse.as_of)
