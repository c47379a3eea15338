"""Occupancy and scan volume metrics for storage places."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from eventmart.functions.times import Ticks, time_is_set
from eventmart.operators.joins import lookup
from eventmart.operators.snapshots import (
    explode_ticks,
    count_active_spans,
    build_state_history,
)
from eventmart.plans.items.logs import get_valid_scans, is_valid_location_scan

# The error of a frequent-items sketch that tracks m values is at most this factor times N / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_PARTITIONS = 64


def aggregate_stock_by_type(
    item_locations: DataFrame, storage_places: DataFrame, snapshots: Ticks
) -> DataFrame:
    """Compute item count, occupied places and max items per place, by place type and snapshot.

    A stationary item is stored as one span rather than one row per snapshot. Spans are exploded
    into snapshots only after they have been aggregated by type.
    """
    scans = get_valid_scans(item_locations).filter(time_is_set("dt"))
    place_events = scans.withColumn("place", struct("dt", "mx"))
    spans = build_state_history(
        place_events, ["item_id"], {"place": F.max("place")}, snapshots
    )
    stock_by_place = count_active_spans(
        spans.withColumn("mx", col("place.mx")), "mx", "n_items"
    )
    stock_by_type = (
        lookup(stock_by_place, storage_places)
        .groupBy("mx_type_id", "from_tick", "to_tick")
        .agg(
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_places"),
            F.max("n_items").alias("max_place_items"),
        )
    )
    return (
        explode_ticks(stock_by_type)
        .groupBy(snapshots.time_of("tick").alias("dt_snapshot"), "mx_type_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("n_places").alias("n_places"),
            F.max("max_place_items").alias("max_place_items"),
        )
    )


def estimate_busiest_places(
    item_locations: DataFrame, storage_places: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find places with at least `min_share` of all scans using a frequent-items sketch.

    Each task shuffles one fixed-size sketch instead of a count per place. The error is at most
    `min_share / 4` of the total, so the result includes every qualifying place and none with a
    share below `min_share / 2`.
    """
    max_error = min_share / 4
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    partial_sketches = (
        item_locations.filter(is_valid_location_scan())
        .groupBy(spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            count("*").alias("scans"),
            expr(f"approx_top_k_accumulate(mx, {max_tracked})").alias("sketch"),
        )
    )
    # A global aggregate would initialize an empty sketch per task, which Spark cannot serialize.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("scans").alias("total_scans"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    estimates = merged_sketch.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
            "mx", "est_scans"
        ),
        "total_scans",
    )
    busiest = estimates.filter(
        col("est_scans") >= col("total_scans") * (min_share - max_error)
    )
    return lookup(busiest, storage_places).select(
        "mx", "mx_type_id", "est_scans", "total_scans"
    )
