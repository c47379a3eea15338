"""Status history and transition analysis for order positions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    floor,
    least,
    lit,
    max_by,
    size,
    sort_array,
    split,
    struct,
)

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import (
    Ticks,
    is_at_or_before,
    seconds_between,
    time_is_set,
)
from eventmart.operators.markov import absorption_probabilities
from eventmart.operators.ranking import exact_percentiles
from eventmart.operators.runs import collapse_runs
from eventmart.operators.sequence import Sequencer
from eventmart.operators.snapshots import (
    explode_ticks,
    count_active_spans,
    build_state_history,
)
from eventmart.plans.orders.positions import filter_marketplace_changes
from eventmart.rules import OrderRules
from eventmart.scratch import materialize

_PATH_SEPARATOR = ">"
_INTERVALS_PER_CHUNK = 4096


def build_status_intervals(order_details: DataFrame, as_of: datetime) -> DataFrame:
    """Build each position's intervals of unchanged status in log order; see `collapse_runs`."""
    changes = (
        filter_marketplace_changes(order_details)
        .filter(col("status_id").isNotNull() & is_at_or_before(as_of))
        .select("position_id", "log_id", "status_id", "dt")
    )
    sequencer = Sequencer.fit(changes, ["position_id"], "log_id")
    return collapse_runs(sequencer.distinct(changes), sequencer, "status_id")


def history(intervals: DataFrame) -> DataFrame:
    """Return numbered status intervals with durations, negative for out-of-order timestamps."""
    return intervals.select(
        "position_id",
        col("run_no").alias("spell_no"),
        "status_id",
        "n_rows",
        "dt_from",
        "dt_to",
        seconds_between("dt_from", "dt_to").alias("spell_seconds"),
    )


def get_transitions(intervals: DataFrame) -> DataFrame:
    """Return one row per status transition of each position."""
    return intervals.filter(col("next_value").isNotNull()).select(
        "position_id",
        col("status_id").alias("from_status"),
        col("next_value").alias("to_status"),
        seconds_between("dt_from", "dt_to").alias("seconds"),
    )


def aggregate_transition_times(intervals: DataFrame) -> DataFrame:
    """Compute transition counts and exact duration percentiles per status pair."""
    group_keys = ["from_status", "to_status"]
    transitions = materialize(get_transitions(intervals))
    counts = transitions.groupBy(*group_keys).agg(
        count("*").alias("n_changes"),
        count_distinct("position_id").alias("n_positions"),
        count_if(col("seconds") < 0).alias("n_backward"),
    )
    durations = materialize(
        transitions.filter(col("seconds") >= 0).groupBy(*group_keys, "seconds").count()
    )
    percentile_levels = {"p50_seconds": 50, "p90_seconds": 90}
    percentiles = exact_percentiles(
        durations, group_keys, "seconds", "count", percentile_levels
    )
    outgoing_count = F.sum("n_changes").over(Window.partitionBy("from_status"))
    return counts.join(percentiles, group_keys, "left").select(
        *group_keys,
        "n_changes",
        "n_positions",
        (col("n_changes") / outgoing_count).alias("from_share"),
        "n_backward",
        *percentile_levels,
    )


def count_path_variants(intervals: DataFrame, rules: OrderRules) -> DataFrame:
    """Count positions per distinct status path, such as `4>18>23`.

    Paths are built in bounded chunks and then concatenated, so a position with many intervals is
    held in memory only as its path string.
    """
    chunks = intervals.groupBy(
        "position_id", floor(col("run_no") / _INTERVALS_PER_CHUNK).alias("piece_no")
    ).agg(_concat_in_order(col("status_id").cast("string"), "run_no").alias("piece"))
    paths = chunks.groupBy("position_id").agg(
        _concat_in_order(col("piece"), "piece_no").alias("status_path")
    )
    variants = paths.groupBy("status_path").agg(count("*").alias("n_positions"))
    total_positions = variants.agg(F.sum("n_positions")).scalar()
    statuses = split("status_path", _PATH_SEPARATOR).cast("array<bigint>")
    return variants.select(
        "status_path",
        size(statuses).cast("long").alias("n_spells"),
        (size(array_distinct(statuses)) < size(statuses)).alias("has_loop"),
        element_at(statuses, -1).isin(*rules.closing_statuses).alias("is_closed"),
        "n_positions",
        (col("n_positions") / total_positions).alias("position_share"),
    )


def _concat_in_order(text: Column, order_by: str) -> Column:
    sorted_parts = sort_array(collect_list(struct(order_by, text.alias("text"))))
    return array_join(sorted_parts["text"], _PATH_SEPARATOR)


def count_backlog(
    order_details: DataFrame, snapshots: Ticks, rules: OrderRules
) -> DataFrame:
    """Count positions per open status at each snapshot."""
    changes = filter_marketplace_changes(order_details).filter(
        col("status_id").isNotNull() & time_is_set("dt")
    )
    latest_aggs = {
        "status_id": max_by("status_id", "log_id"),
        "log_id": F.max("log_id"),
    }
    state_history = build_state_history(
        changes, ["position_id"], latest_aggs, snapshots
    )
    open_states = state_history.filter(~col("status_id").isin(*rules.closing_statuses))
    return explode_ticks(
        count_active_spans(open_states, "status_id", "n_positions")
    ).select(snapshots.time_of("tick").alias("dt_snapshot"), "status_id", "n_positions")


def compute_closing_probabilities(
    positions: DataFrame, intervals: DataFrame, rules: OrderRules, steps: int = 30
) -> DataFrame:
    """Estimate closing status probabilities per position, assuming past transition rates hold."""
    transitions = get_transitions(intervals).groupBy("from_status", "to_status").count()
    absorbing_states = {
        f"p_status_{status}": status for status in rules.closing_statuses
    }
    probabilities = absorption_probabilities(
        transitions.toDF("src", "dst", "weight"), absorbing_states, steps
    )
    return positions.join(
        probabilities, col("status_id") == col("node"), "left"
    ).select(
        "position_id",
        "status_id",
        *(least(null_to_zero(name), lit(1.0)).alias(name) for name in absorbing_states),
    )
