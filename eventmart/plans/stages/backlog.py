"""Backlog ageing: the time positions have spent in their current stage."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from eventmart.functions.times import date_is_set, is_at_or_before, hour_diff, utc_day
from eventmart.operators.ranking import top_k


def aggregate_by_age_band(mart: DataFrame, as_of: datetime) -> DataFrame:
    """Count total, overdue and unlocated positions per stage and age band."""
    age = hour_diff("dt_stage", as_of)
    band = (
        when(~is_at_or_before(as_of, "dt_stage"), "unknown")
        .when(age < 24, "h0_23")
        .when(age < 72, "h24_71")
        .when(age < 168, "h72_167")
        .otherwise("h168_plus")
    )
    is_overdue = date_is_set("delivery_dt") & (col("delivery_dt") < utc_day(as_of))
    band_counts = mart.groupBy("stage", band.alias("age_band")).agg(
        count("*").alias("n_positions"),
        count_if(is_overdue).alias("n_overdue"),
        count_if(col("mx") == 0).alias("n_unlocated"),
    )
    stage_size = F.sum("n_positions").over(Window.partitionBy("stage"))
    return band_counts.withColumn("stage_share", col("n_positions") / stage_size)


def build_work_lists(mart: DataFrame, as_of: datetime, top_n: int = 100) -> DataFrame:
    """Return the `top_n` longest-waiting positions in each stage."""
    dated_positions = mart.filter(is_at_or_before(as_of, "dt_stage"))
    return top_k(
        dated_positions, ["stage"], ["dt_stage", "position_id"], top_n, "wait_rank"
    ).select(
        "stage",
        "wait_rank",
        "position_id",
        "item_id",
        "mx",
        "dt_stage",
        "delivery_dt",
        hour_diff("dt_stage", as_of).alias("wait_h"),
    )
