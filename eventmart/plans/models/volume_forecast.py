"""Forecast hourly operation counts per type group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import HOUR_SECONDS, epoch_hour
from eventmart.operators.joins import lookup
from eventmart.scratch import materialize


def predict(
    operations: DataFrame,
    prod_types: DataFrame,
    since: datetime,
    cutoff: datetime,
    until: datetime,
) -> DataFrame:
    """Forecast hourly counts from `cutoff` to `until`, training on data from `since` to `cutoff`.

    A few weeks of history are too noisy to estimate a mean per group and hour of the week. Instead,
    each group's hour-of-day mean is scaled by a weekday seasonality factor for that hour, pooled
    across all groups. Actual counts are included where available.
    """
    counts = materialize(
        lookup(
            operations.filter((col("dt") >= since) & (col("dt") < until)), prod_types
        )
        .groupBy("prodtypepart_id", epoch_hour("dt").alias("hour"))
        .agg(count("*").alias("actual_opers"))
    )
    hour = col("hour")
    is_training = hour < epoch_hour(cutoff)
    all_hours = explode(sequence(epoch_hour(since), epoch_hour(until) - 1))
    groups = counts.filter(is_training).select("prodtypepart_id").distinct()
    hourly_grid = groups.withColumn("hour", all_hours).join(
        counts, ["prodtypepart_id", "hour"], "left"
    )

    def training_mean(*partition_cols: Column | str) -> Column:
        return avg(when(is_training, null_to_zero("actual_opers"))).over(
            Window.partitionBy(*partition_cols)
        )

    weekday_factor = coalesce(
        try_divide(training_mean(hour % 168), training_mean(hour % 24)), lit(1.0)
    )
    forecast = (
        null_to_zero(training_mean("prodtypepart_id", hour % 24)) * weekday_factor
    )
    return (
        hourly_grid.withColumn("predicted_opers", forecast)
        .filter(~is_training)
        .select(
            "prodtypepart_id",
            timestamp_seconds(hour * HOUR_SECONDS).alias("dt_hour"),
            null_to_zero("actual_opers").alias("actual_opers"),
            "predicted_opers",
        )
    )
