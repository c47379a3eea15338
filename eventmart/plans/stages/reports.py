"""Stage reports built from the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans.stages import audit, backlog, progress
from eventmart.plans.stages.mart import StageInputs, build_mart, staged_positions
from eventmart.warehouse import SettingsOrFolder, Warehouse

_RUNS_PER_WEEK = 14


def stage_rule_audit(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count the positions each stage rule matches, loses to higher-priority rules and assigns."""
    inputs = StageInputs.read(Warehouse(spark, settings))
    return audit.count_rule_matches(staged_positions(inputs), inputs.rules)


def unstaged_positions(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return active positions excluded from the mart because no rule assigns them a stage."""
    inputs = StageInputs.read(Warehouse(spark, settings))
    return audit.find_unstaged_positions(staged_positions(inputs), inputs.rules)


def stage_audit_sample(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Sample up to 50 positions per stage for manual review."""
    inputs = StageInputs.read(Warehouse(spark, settings))
    return audit.sample(build_mart(inputs), inputs.rules)


def stage_backlog_ageing(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count each stage's positions by time spent in the stage."""
    warehouse = Warehouse(spark, settings)
    return backlog.aggregate_by_age_band(
        build_mart(StageInputs.read(warehouse)), warehouse.as_of
    )


def longest_waiting_positions(
    spark: SparkSession, settings: SettingsOrFolder
) -> DataFrame:
    """Return a work list of the 100 longest-waiting positions per stage."""
    warehouse = Warehouse(spark, settings)
    return backlog.build_work_lists(
        build_mart(StageInputs.read(warehouse)), warehouse.as_of
    )


def order_stage_trend(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return each stage's backlog trend over the last week of mart rebuilds."""
    warehouse = Warehouse(spark, settings)
    return progress.compute_backlog_trend(
        StageInputs.read(warehouse),
        progress.get_recent_mart_runs(warehouse.as_of, _RUNS_PER_WEEK),
    )


def stage_moves(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count stage transitions, including setbacks, over the last week of mart rebuilds."""
    warehouse = Warehouse(spark, settings)
    runs = progress.get_recent_mart_runs(warehouse.as_of, _RUNS_PER_WEEK)
    return progress.count_stage_transitions(StageInputs.read(warehouse), runs)


def start_cohort_funnel(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return the item milestone funnel for each daily cohort of started positions."""
    warehouse = Warehouse(spark, settings)
    return progress.build_cohort_funnel(StageInputs.read(warehouse), warehouse.as_of)
