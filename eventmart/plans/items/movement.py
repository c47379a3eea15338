"""Item stays at storage places, moves between places, and the resulting flow graph."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    percentile_approx,
)

from eventmart.functions.times import is_at_or_before, seconds_between, utc_day
from eventmart.operators.graphs import nearest_targets, pagerank
from eventmart.operators.joins import lookup
from eventmart.operators.runs import collapse_runs
from eventmart.operators.sequence import Sequencer
from eventmart.plans.items.logs import get_valid_scans
from eventmart.scratch import materialize

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_stays(item_locations: DataFrame, as_of: datetime) -> DataFrame:
    """Collapse consecutive scans of an item at the same place into stay intervals.

    Each stay ends when the next begins, so an item's last stay has null `dt_to`, `stay_seconds` and
    `next_mx`. Scans in the same second are deduplicated by keeping the highest `mx`.
    """
    scans = get_valid_scans(item_locations).filter(is_at_or_before(as_of))
    sequencer = Sequencer.fit(scans, ["item_id"], "dt")
    deduplicated_scans = sequencer.group(scans).agg(F.max("mx").alias("mx"))
    return collapse_runs(deduplicated_scans, sequencer, "mx").select(
        "item_id",
        col("run_no").alias("stay_no"),
        "mx",
        "dt_from",
        "dt_to",
        seconds_between("dt_from", "dt_to").alias("stay_seconds"),
        col("next_value").alias("next_mx"),
    )


def add_place_type(stays: DataFrame, storage_places: DataFrame) -> DataFrame:
    """Add the storage place type to each stay."""
    return lookup(stays, storage_places).select(
        "item_id", "stay_no", "mx", "mx_type_id", "dt_from", "dt_to", "stay_seconds"
    )


def get_moves(stays: DataFrame) -> DataFrame:
    """Return completed stays, each representing a move from `mx` to `next_mx` at `dt_to`."""
    return stays.filter(col("next_mx").isNotNull())


def aggregate_daily_type_flows(
    stays: DataFrame, storage_places: DataFrame
) -> DataFrame:
    """Aggregate daily moves between place types, with the mean dwell time before a move."""
    moves = lookup(get_moves(stays), storage_places, "mx", "from_type")
    moves = lookup(moves, storage_places, "next_mx", "to_type")
    return moves.groupBy(
        utc_day("dt_to").alias("move_day"), "from_type", "to_type"
    ).agg(
        count("*").alias("n_moves"),
        count_distinct("item_id").alias("n_items"),
        avg("stay_seconds").alias("avg_wait_seconds"),
    )


def estimate_stay_quantiles(
    stays: DataFrame, storage_places: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate duration quantiles of completed stays per place type.

    The quantile sketches are partially aggregated before the shuffle.
    """
    quantiles = percentile_approx(
        "stay_seconds", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        lookup(get_moves(stays), storage_places)
        .groupBy("mx_type_id")
        .agg(
            count("*").alias("n_stays"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_flow_edges(stays: DataFrame) -> DataFrame:
    """Build flow graph edges from `src` to `dst` place, with the move count as `weight`."""
    return (
        get_moves(stays).groupBy("mx", "next_mx").count().toDF("src", "dst", "weight")
    )


def compute_flow_pagerank(
    stays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank centrality of each place in the item flow graph."""
    return pagerank(build_flow_edges(stays), iterations, damping).select(
        col("node").alias("mx"),
        col("weight_in").alias("n_in"),
        col("weight_out").alias("n_out"),
        col("rank").alias("flow_rank"),
    )


def compute_hops_to_types(
    stays: DataFrame, storage_places: DataFrame, target_types: Sequence[int]
) -> DataFrame:
    """Compute each place's minimum hop count in the flow graph to a place of a target type."""
    edges = materialize(build_flow_edges(stays).drop("weight"))
    places = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    nodes = lookup(places, storage_places, "node").select(
        "node", col("mx_type_id").isin(*target_types).alias("is_target")
    )
    return nearest_targets(edges, nodes).select(
        col("node").alias("mx"),
        col("hops").alias("n_hops"),
        col("target").alias("target_mx"),
    )
