"""Stage history: point-in-time mart snapshots and cohort funnels over item milestones."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from eventmart.functions.times import Ticks, is_at_or_before, seconds_between, utc_day
from eventmart.operators.funnel import compute_funnel
from eventmart.operators.sized import dictionary_join, prefilter
from eventmart.operators.skew import HotKeys
from eventmart.operators.snapshots import explode_ticks, build_state_history
from eventmart.plans.items.logs import select_non_null_events, get_valid_scans
from eventmart.plans.orders.positions import (
    POSITION_SCHEMA,
    is_active,
    to_position_states,
    build_position_fold,
    filter_start_changes,
)
from eventmart.plans.stages.mart import (
    MART_SCHEMA,
    StageInputs,
    assign_stages,
    with_place_type,
)
from eventmart.plans.stages.signals import signal_fold
from eventmart.rules import RuleInput, StageRule
from eventmart.scratch import measure


def get_recent_mart_runs(as_of: datetime, num_runs: int) -> Ticks:
    """Return the latest scheduled mart rebuilds, which run at 00:12 and 12:12 UTC."""
    return Ticks.trailing(
        as_of, timedelta(hours=12), num_runs, offset=timedelta(minutes=12)
    )


def build_historical_marts(inputs: StageInputs, runs: Ticks) -> DataFrame:
    """Build the mart for every run, identified by `tick`, reading each log only once."""
    rules = inputs.rules
    changes = to_position_states(inputs.order_details, rules)
    states = build_state_history(
        changes, ["position_id"], build_position_fold(), runs
    ).filter(is_active(rules))
    active_intervals = measure(
        states.select(*POSITION_SCHEMA.names, "from_tick", "to_tick")
    )
    filtered_signals = prefilter(inputs.signals(), active_intervals, "item_id")
    signal_history = build_state_history(
        filtered_signals, ["item_id"], signal_fold(rules), runs
    )

    positions = explode_ticks(active_intervals.rows)
    hot_items = HotKeys.find(positions, "item_id")
    is_valid_at_tick = col("tick").between(col("from_tick"), col("to_tick"))
    enriched_signals = with_place_type(signal_history, inputs.storage_places, rules)
    candidates = hot_items.join(
        positions, enriched_signals, "left", condition=is_valid_at_tick
    )
    staged = assign_stages(candidates, rules, hot_items, within=["tick"])
    return staged.filter(col("stage").isNotNull()).select("tick", *MART_SCHEMA.names)


def compute_backlog_trend(inputs: StageInputs, runs: Ticks) -> DataFrame:
    """Return backlog size, newly entered positions and oldest stage time per run and stage."""
    position_window = Window.partitionBy("position_id").orderBy("tick")
    is_unchanged = (lag("tick").over(position_window) == col("tick") - 1) & (
        lag("stage").over(position_window) == col("stage")
    )
    return (
        build_historical_marts(inputs, runs)
        .withColumn("entered", ~coalesce(is_unchanged, lit(False)))
        .groupBy(runs.time_of("tick").alias("dt_run"), "stage")
        .agg(
            count("*").alias("n_positions"),
            count_if("entered").alias("n_entered"),
            F.min("dt_stage").alias("oldest_dt_stage"),
        )
    )


def count_stage_transitions(inputs: StageInputs, runs: Ticks) -> DataFrame:
    """Count stage transitions between consecutive runs, including exits from the mart.

    Stages are numbered in fulfilment order, so a transition to a lower stage is a setback.
    """
    position_window = Window.partitionBy("position_id").orderBy("tick")
    in_next_run = lead("tick").over(position_window) == col("tick") + 1
    return (
        build_historical_marts(inputs, runs)
        .withColumn("to_stage", when(in_next_run, lead("stage").over(position_window)))
        .filter(
            (col("tick") < runs.count - 1) & ~col("to_stage").eqNullSafe(col("stage"))
        )
        .groupBy(col("stage").alias("from_stage"), "to_stage")
        .agg(count("*").alias("n_moves"))
        .withColumn(
            "is_setback", coalesce(col("to_stage") < col("from_stage"), lit(False))
        )
    )


def build_cohort_funnel(inputs: StageInputs, as_of: datetime) -> DataFrame:
    """Count positions whose item reached each milestone in order, grouped by first start date."""
    inputs_as_of = inputs.filter(is_at_or_before(as_of))
    starts = (
        filter_start_changes(inputs_as_of.order_details, inputs_as_of.rules)
        .groupBy("position_id")
        .agg(F.min(struct("dt", "log_id", "item_id")).alias("first"))
        .select("first.item_id", "first.dt")
    )
    milestones = inputs_as_of.rules.milestones
    steps = [_get_milestone_events(inputs_as_of, rule) for rule in milestones]
    step_counts = (
        count_if(col("steps_reached") >= step_number).alias(f"n_stage{rule.stage}")
        for step_number, rule in enumerate(milestones, start=1)
    )
    return (
        compute_funnel(starts, steps, "item_id")
        .groupBy(utc_day("dt").alias("start_day"))
        .agg(
            count("*").alias("n_started"),
            *step_counts,
            avg(seconds_between("dt", "dt_finished")).alias("avg_seconds"),
        )
    )


def _get_milestone_events(inputs: StageInputs, rule: StageRule) -> DataFrame:
    if rule.evidence == RuleInput.PLACE_TYPE:
        places = inputs.storage_places.filter(col("mx_type_id").isin(*rule.codes))
        return dictionary_join(
            get_valid_scans(inputs.item_locations), places, "mx", "left_semi"
        )
    is_state = rule.evidence == RuleInput.STATE
    events, code_col = (
        (inputs.item_states, "state_id")
        if is_state
        else (inputs.operations, "prodtype_id")
    )
    return select_non_null_events(events, code_col).filter(
        col(code_col).isin(*rule.codes)
    )
