"""Current state of order positions and the relationships between positions and items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    when,
)

from eventmart.functions.ids import has_item
from eventmart.functions.times import seconds_between, time_is_set
from eventmart.operators.asof import AsofCandidates, asof_join
from eventmart.operators.components import connected_components
from eventmart.operators.joins import first_match_join
from eventmart.operators.sized import prefilter, sized_join
from eventmart.operators.skew import HotKeys
from eventmart.operators.snapshots import Aggregations, aggregate_by_key
from eventmart.rules import OrderRules
from eventmart.scratch import materialize, measure
from eventmart.sources.schemas import BIGINT, DATE, TIMESTAMP, schema

POSITION_SCHEMA = schema(
    item_id=BIGINT,
    position_id=BIGINT,
    status_id=BIGINT,
    dt=TIMESTAMP,
    dt_start=TIMESTAMP,
    delivery_dt=DATE,
)


def filter_marketplace_changes(order_details: DataFrame) -> DataFrame:
    """Return changes flagged as marketplace. The flag can vary between a position's changes."""
    return order_details.filter(col("is_marketplace") == 1)


def filter_start_changes(order_details: DataFrame, rules: OrderRules) -> DataFrame:
    """Return changes that start work on an item. A position can have several."""
    is_start = col("status_id") == rules.start_status
    return filter_marketplace_changes(order_details).filter(
        is_start & has_item() & time_is_set("dt")
    )


def to_position_states(order_details: DataFrame, rules: OrderRules) -> DataFrame:
    """Convert each marketplace change to a state row to aggregate with `build_position_fold`."""
    return filter_marketplace_changes(order_details).select(
        "position_id",
        "item_id",
        when(col("item_id").isNotNull(), col("log_id")).alias("item_version"),
        "status_id",
        when(col("status_id").isNotNull(), col("log_id")).alias("status_version"),
        "dt",
        when(col("status_id") == rules.start_status, col("dt")).alias("dt_start"),
        "delivery_dt",
    )


def build_position_fold() -> Aggregations:
    """Build the aggregations that reduce a position's state rows to its current state.

    Item and status take the latest non-null value by `log_id`; each time column takes its own
    maximum. Log order and event time can disagree, so this differs from selecting the latest row.
    """
    max_cols = ("item_version", "status_version", "dt", "dt_start", "delivery_dt")
    return {
        "item_id": max_by("item_id", "item_version"),
        "status_id": max_by("status_id", "status_version"),
        **{name: F.max(name) for name in max_cols},
    }


def is_active(rules: OrderRules) -> Column:
    """Check that a position has an item, has started and is not closed. Never returns null."""
    is_open = ~col("status_id").isin(*rules.closing_statuses)
    return coalesce(has_item() & is_open & time_is_set("dt_start"), lit(False))


def get_active_positions(order_details: DataFrame, rules: OrderRules) -> DataFrame:
    """Return one row per active marketplace position."""
    states = aggregate_by_key(
        to_position_states(order_details, rules), ["position_id"], build_position_fold()
    )
    return states.filter(is_active(rules)).select(*POSITION_SCHEMA.names)


def attribute_operations(
    operations: DataFrame, order_details: DataFrame, rules: OrderRules
) -> DataFrame:
    """As-of join each operation to the most recently started position for its item.

    Operations with no preceding start are dropped. Ties are broken by the lowest `position_id`.
    """
    starts = filter_start_changes(order_details, rules).select(
        "item_id", "position_id", col("dt").alias("dt_start")
    )
    tiebreakers = [bitwise_not("position_id")]
    matched = asof_join(
        operations,
        AsofCandidates(starts, "dt_start", tiebreakers),
        by=["item_id"],
        time="dt",
        how="inner",
    )
    return matched.withColumn("wait_seconds", seconds_between("dt_start", "dt"))


def add_first_operation_after_start(
    positions: DataFrame, operations: DataFrame
) -> DataFrame:
    """Add the first operation on each position's item after its start, and the wait time.

    Ties are broken by the lowest `prodtype_id`, then the lowest `employee_id`, with nulls last.
    """
    starts = measure(positions.select("position_id", "item_id", "dt_start"))
    item_operations = prefilter(
        operations.filter(has_item()), starts, "item_id"
    ).select("item_id", col("dt").alias("dt_operation"), "prodtype_id", "employee_id")
    tiebreakers = [
        key
        for name in ("prodtype_id", "employee_id")
        for key in (isnull(name), col(name))
    ]
    matched = asof_join(
        starts.rows,
        AsofCandidates(item_operations, "dt_operation", tiebreakers),
        by=["item_id"],
        time="dt_start",
        direction="forward",
    )
    return matched.withColumn(
        "wait_seconds", seconds_between("dt_start", "dt_operation")
    )


def attribute_states(item_states: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each state change to its item's lowest `position_id`, dropping unmatched changes."""
    candidates = positions.select("item_id", "position_id", "status_id", "delivery_dt")
    return first_match_join(
        item_states.filter(has_item()),
        candidates,
        "item_id",
        "position_id",
        "n_candidates",
    )


def find_connected_positions(order_details: DataFrame) -> DataFrame:
    """Find connected components of positions linked by shared or swapped items.

    Each position is linked to the lowest `position_id` for each of its items, which connects an
    item's positions without generating all pairs. Most positions share no items and are excluded
    from the iterative step.
    """
    links = (
        filter_marketplace_changes(order_details)
        .filter(has_item())
        .select("position_id", "item_id")
    )
    min_positions = links.groupBy("item_id").agg(F.min("position_id").alias("holder"))
    links_with_min = materialize(
        HotKeys.find(links, "item_id").join(links.distinct(), min_positions)
    )

    is_min_position = col("position_id") == col("holder")
    nodes = links_with_min.groupBy("position_id").agg(
        count_if(is_min_position).alias("own_items")
    )
    edges = (
        links_with_min.filter(~is_min_position)
        .select("position_id", "holder")
        .toDF("src", "dst")
    )
    components = connected_components(edges)
    labeled_nodes = nodes.join(
        components.toDF("position_id", "component"), "position_id", "left"
    )
    connected_nodes = labeled_nodes.filter(col("component").isNotNull())
    component_stats = connected_nodes.groupBy("component").agg(
        F.min("position_id").alias("cluster_id"),
        count("*").alias("n_positions"),
        F.sum("own_items").alias("n_items"),
    )
    return sized_join(
        labeled_nodes, measure(component_stats), "component", "left"
    ).select(
        "position_id",
        coalesce("cluster_id", "position_id").alias("cluster_id"),
        coalesce("n_positions", lit(1)).alias("n_positions"),
        coalesce("n_items", "own_items").alias("n_items"),
    )
