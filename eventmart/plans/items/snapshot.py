"""Latest and point-in-time snapshots of each item."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from eventmart.functions.ids import has_item, null_to_zero
from eventmart.functions.times import hour_diff, time_is_set
from eventmart.operators.asof import AsofCandidates, asof_join
from eventmart.operators.joins import lookup
from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import prefilter
from eventmart.operators.skew import salted_join
from eventmart.operators.snapshots import aggregate_by_key
from eventmart.plans.items.logs import (
    select_non_null_events,
    get_valid_scans,
    is_valid_location_scan,
)
from eventmart.rules import RuleInput, OrderRules
from eventmart.scratch import measure


def latest(
    item_locations: DataFrame,
    item_states: DataFrame,
    operations: DataFrame,
    storage_places: DataFrame,
) -> DataFrame:
    """Return one row per item found in any log, with its latest place, state and operation.

    Ties within the same second are broken by the highest value.
    """

    def select_events(
        df: DataFrame, output_col: str, value_col: str, is_valid: Column
    ) -> DataFrame:
        event = when(is_valid & col("dt").isNotNull(), struct("dt", value_col))
        return df.filter(has_item()).select("item_id", event.alias(output_col))

    events = union_by_name(
        select_events(item_locations, "place", "mx", is_valid_location_scan()),
        select_events(item_states, "state", "state_id", col("state_id").isNotNull()),
        select_events(
            operations, "operation", "prodtype_id", col("prodtype_id").isNotNull()
        ),
    )
    latest_aggs = {name: F.max(name) for name in ("place", "state", "operation")}
    items = aggregate_by_key(events, ["item_id"], latest_aggs)
    return lookup(items, storage_places, on="place.mx").select(
        "item_id",
        null_to_zero("place.mx").alias("mx"),
        "mx_type_id",
        col("place.dt").alias("dt_place"),
        "state.state_id",
        col("state.dt").alias("dt_state"),
        null_to_zero("operation.prodtype_id").alias("prodtype_id"),
        col("operation.dt").alias("dt_operation"),
    )


def add_latest_location(positions: DataFrame, item_locations: DataFrame) -> DataFrame:
    """Add the item's latest place to each position, or 0 if the item has no valid scan."""
    measured_positions = measure(positions)
    scans = prefilter(get_valid_scans(item_locations), measured_positions, "item_id")
    latest_places = scans.groupBy("item_id").agg(
        F.max(struct("dt", "mx")).alias("place")
    )
    return salted_join(
        measured_positions.rows, latest_places, "item_id", "left"
    ).select(
        "item_id",
        "position_id",
        "status_id",
        null_to_zero("place.mx").alias("mx"),
        "dt",
        "dt_start",
        "delivery_dt",
    )


def find_idle_items(
    items: DataFrame,
    positions: DataFrame,
    as_of: datetime,
    rules: OrderRules,
    idle_days: int = 14,
) -> DataFrame:
    """Find stored items in a non-final state with no position and no activity for `idle_days`.

    `items` is the output of `latest`.
    """
    last_seen = greatest("dt_place", "dt_state", "dt_operation")
    is_final = coalesce(col("state_id").isin(*rules.codes(RuleInput.STATE)), lit(False))
    is_stale = time_is_set(last_seen) & (last_seen < as_of - timedelta(days=idle_days))
    return (
        items.filter((col("mx") != 0) & is_stale & ~is_final)
        .join(positions.select("item_id").distinct(), "item_id", "left_anti")
        .select(
            "item_id",
            "mx",
            "mx_type_id",
            "state_id",
            last_seen.alias("dt_last_seen"),
            hour_diff(last_seen, as_of).alias("idle_h"),
        )
    )


def add_operation_context(
    operations: DataFrame, item_locations: DataFrame, item_states: DataFrame
) -> DataFrame:
    """As-of join each operation to its item's most recent prior place and state."""
    places = get_valid_scans(item_locations).select(
        "item_id", "mx", col("dt").alias("dt_place")
    )
    states = select_non_null_events(item_states, "state_id").select(
        "item_id", "state_id", col("dt").alias("dt_state")
    )
    return asof_join(
        operations,
        AsofCandidates(places, "dt_place"),
        AsofCandidates(states, "dt_state"),
        by=["item_id"],
        time="dt",
    )
