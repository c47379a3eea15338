"""Entry points that run the models on the configured tables.

The predictive reports are backtests: they hold out the days before the run time and return each
prediction alongside the actual outcome.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans.models import (
    badge_use,
    late_closing,
    shift_length,
    volume_forecast,
    work_profiles,
)
from eventmart.warehouse import SettingsOrFolder, Warehouse


def late_closing_risk(
    spark: SparkSession, settings: SettingsOrFolder, holdout_days: int = 16
) -> DataFrame:
    """Estimate, as of its start, the probability that a position misses its delivery date.

    Args:
        holdout_days: Positions started within this many days are excluded from training and scored.
    """
    warehouse = Warehouse(spark, settings)
    cutoff = warehouse.as_of - timedelta(days=holdout_days)
    return late_closing.predict(
        warehouse.order_details, cutoff, warehouse.as_of, warehouse.order_rules
    )


def shift_length_prediction(
    spark: SparkSession, settings: SettingsOrFolder, holdout_days: int = 4
) -> DataFrame:
    """Predict the length of each recent shift as of its start time.

    Args:
        holdout_days: Shifts started within this many days are excluded from training and scored.
    """
    warehouse = Warehouse(spark, settings)
    cutoff = warehouse.as_of - timedelta(days=holdout_days)
    warehouse.looking_back(turnstile=warehouse.shift_rules.lookback_days)
    return shift_length.predict(
        warehouse.turnstile, cutoff, warehouse.as_of, warehouse.shift_rules
    )


def operation_volume_forecast(
    spark: SparkSession,
    settings: SettingsOrFolder,
    holdout_days: int = 7,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast hourly operation counts per type group for staff planning.

    Args:
        holdout_days: The forecast starts this many days before the run time; use 0 to forecast
            future hours.
        horizon_days: The number of days to forecast.
    """
    warehouse = Warehouse(spark, settings)
    warehouse.looking_back(operations=warehouse.settings.history_days)
    since = warehouse.as_of - timedelta(days=warehouse.settings.history_days)
    cutoff = warehouse.as_of - timedelta(days=holdout_days)
    until = cutoff + timedelta(days=horizon_days)
    return volume_forecast.predict(
        warehouse.operations, warehouse.prod_types, since, cutoff, until
    )


def work_profile_clusters(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Infer employee roles by clustering employees on their mix of operations."""
    warehouse = Warehouse(spark, settings)
    return work_profiles.cluster(warehouse.operations, warehouse.prod_types)


def unusual_badge_use(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Return a daily anomaly score per employee; high scores suggest a shared badge or login."""
    warehouse = Warehouse(spark, settings)
    return badge_use.score_days(
        warehouse.turnstile, warehouse.operations, warehouse.employees, warehouse.as_of
    )
