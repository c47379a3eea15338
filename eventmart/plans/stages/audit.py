"""Audit the stage rules: matches per rule and positions left without a stage."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from eventmart.operators.ranking import sample_per_group
from eventmart.plans.stages.mart import claim
from eventmart.rules import OrderRules
from eventmart.scratch import measure


def count_rule_matches(staged: DataFrame, rules: OrderRules) -> DataFrame:
    """Count remaining, matching, eligible (both) and assigned positions per rule in one pass."""
    stage = col("stage")
    rule_stats = []
    for priority, rule in enumerate(rules.stages, start=1):
        remaining_stages = [other.stage for other in rules.stages[priority - 1 :]]
        in_pool = stage.isNull() | stage.isin(*remaining_stages)
        matches = claim(rule).holds
        rule_stats.append(
            struct(
                lit(rule.stage).cast("long").alias("stage"),
                lit(priority).alias("priority"),
                count_if(in_pool).alias("n_pool"),
                count_if(matches).alias("n_matching"),
                count_if(in_pool & matches).alias("n_eligible"),
                count_if(stage == rule.stage).alias("n_claimed"),
            )
        )
    return staged.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def find_unstaged_positions(staged: DataFrame, rules: OrderRules) -> DataFrame:
    """Return unstaged positions, flagging where another position of the same item got the stage."""
    matches_item_rule = reduce(
        or_, (claim(rule).holds for rule in rules.milestones), lit(False)
    )
    return staged.filter(col("stage").isNull()).select(
        "position_id",
        "item_id",
        "status_id",
        "mx",
        "dt",
        "dt_start",
        "delivery_dt",
        matches_item_rule.alias("lost_to_sibling"),
    )


def sample(
    mart: DataFrame, rules: OrderRules, rows_per_stage: int = 50, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample stratified by stage, weighted to extrapolate to the full stage."""
    stage = col("stage")
    stage_conditions = {
        f"stage_{rule.stage}": stage == rule.stage for rule in rules.stages
    }
    measured = measure(
        mart,
        **{name: count_if(condition) for name, condition in stage_conditions.items()},
    )
    sizes = (
        when(condition, measured.figures[name])
        for name, condition in stage_conditions.items()
    )
    stage_size = coalesce(*sizes).cast("long")
    return sample_per_group(
        measured.rows, ["stage"], "position_id", rows_per_stage, seed
    ).select(
        "position_id",
        "stage",
        "item_id",
        "mx",
        "dt_stage",
        stage_size.alias("n_stage"),
        (stage_size / least(stage_size, lit(rows_per_stage))).alias("sample_weight"),
    )
