"""Order timing metrics: late-arriving events, delivery date changes and time to close."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    max_by,
    min_by,
    struct,
    when,
)

from eventmart.functions.times import (
    date_is_set,
    is_at_or_before,
    hour_diff,
    seconds_between,
    to_time_column,
    utc_day,
)
from eventmart.operators.sequence import Sequencer, max_before, min_after, lag
from eventmart.plans.orders.positions import filter_marketplace_changes
from eventmart.rules import OrderRules

_LATENESS_BOUNDS = {"n_over_minute": 60, "n_over_hour": 3600, "n_over_12h": 43200}


def compute_log_lateness(order_details: DataFrame, as_of: datetime) -> DataFrame:
    """Compute daily event lateness relative to the maximum previously logged timestamp.

    The whole log is a single sequence, which the sequencer splits into `log_id` ranges.
    """
    changes = order_details.filter(is_at_or_before(as_of)).select(
        "log_id", "position_id", "dt"
    )
    sequencer = Sequencer.fit(changes, [], "log_id")
    with_high_watermark = sequencer.scan(
        sequencer.distinct(changes), dt_clock=max_before(col("dt"))
    )
    lateness = greatest(seconds_between("dt", "dt_clock"), lit(0))
    return with_high_watermark.groupBy(utc_day("dt").alias("event_day")).agg(
        count("*").alias("n_rows"),
        *(
            count_if(lateness > bound).alias(name)
            for name, bound in _LATENESS_BOUNDS.items()
        ),
        F.max(lateness).alias("max_late_seconds"),
    )


def summarize_delivery_date_changes(order_details: DataFrame) -> DataFrame:
    """Count delivery date changes by direction, with the net slip, per rescheduled position."""
    changes = (
        filter_marketplace_changes(order_details)
        .filter(date_is_set("delivery_dt"))
        .select("position_id", "log_id", "delivery_dt")
    )
    sequencer = Sequencer.fit(changes, ["position_id"], "log_id")
    delivery_date = col("delivery_dt")
    previous_date = col("before")
    with_previous = sequencer.walk(sequencer.thin(changes), before=lag(delivery_date))
    date_changes = with_previous.filter(delivery_date != previous_date)
    summary = date_changes.groupBy("position_id").agg(
        min_by(previous_date, "log_id").alias("first_delivery_dt"),
        max_by(delivery_date, "log_id").alias("last_delivery_dt"),
        count_if(delivery_date > previous_date).alias("n_later"),
        count_if(delivery_date < previous_date).alias("n_earlier"),
    )
    return summary.withColumn(
        "slip_days", datediff("last_delivery_dt", "first_delivery_dt")
    )


def compute_lifetimes(
    order_details: DataFrame, as_of: datetime, rules: OrderRules
) -> DataFrame:
    """Return each position's first start, its delivery date at that time and the next close."""
    is_start = col("status_id") == rules.start_status
    is_closing = col("status_id").isin(*rules.closing_statuses)
    changes = filter_marketplace_changes(order_details).filter(
        is_at_or_before(as_of) & (is_start | is_closing)
    )
    starts = (
        Sequencer.fit(changes, ["position_id"], "dt")
        .scan(changes, dt_closed=min_after(when(is_closing, col("dt"))))
        .filter(is_start)
    )
    first_start = F.min(
        struct(col("dt").alias("dt_start"), "log_id", "delivery_dt", "dt_closed")
    )
    return (
        starts.groupBy("position_id")
        .agg(first_start.alias("first"))
        .select("position_id", "first.dt_start", "first.delivery_dt", "first.dt_closed")
    )


def compute_survival_curve(lifetimes: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of positions still open by duration in hours.

    Open positions are right-censored at `as_of`. The unpartitioned windows process one row per
    distinct duration, so their size depends on the history's time span, not on data volume.
    """
    duration = hour_diff("dt_start", coalesce("dt_closed", to_time_column(as_of)))
    outcome_counts = lifetimes.groupBy(duration.alias("duration_h")).agg(
        count("dt_closed").alias("n_closed"),
        count_if(col("dt_closed").isNull()).alias("n_censored"),
    )
    descending_window = Window.orderBy(desc("duration_h"))
    ascending_window = Window.orderBy("duration_h")
    at_risk = outcome_counts.withColumn(
        "n_at_risk", F.sum(col("n_closed") + col("n_censored")).over(descending_window)
    )
    hazard = col("n_closed") / col("n_at_risk")
    survival = exp(F.sum(log1p(-hazard)).over(ascending_window))
    return at_risk.select(
        "duration_h",
        "n_at_risk",
        "n_closed",
        "n_censored",
        when(hazard < 1, survival).otherwise(0.0).alias("open_share"),
    )
