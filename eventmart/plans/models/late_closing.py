"""Predict, as of its start, whether a position will remain open past its promised delivery date."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sin,
    unix_date,
    unix_seconds,
)

from eventmart.functions.times import (
    DAY_SECONDS,
    date_is_set,
    is_at_or_before,
    seconds_between,
    utc_day,
)
from eventmart.plans.orders.positions import filter_marketplace_changes
from eventmart.plans.orders.timing import compute_lifetimes
from eventmart.rules import OrderRules
from eventmart.scratch import measure


def predict(
    order_details: DataFrame, cutoff: datetime, as_of: datetime, rules: OrderRules
) -> DataFrame:
    """Score positions started at or after `cutoff` whose promised delivery date has passed.

    A logistic regression is trained on positions whose outcome was known before `cutoff`. If the
    training set lacks either class, every position gets the Laplace-smoothed late rate instead.
    """
    is_training = (col("dt_start") < cutoff) & (col("delivery_dt") < utc_day(cutoff))
    is_holdout = (col("dt_start") >= cutoff) & (col("delivery_dt") < utc_day(as_of))
    dataset = measure(
        _build_labeled_positions(order_details, as_of, rules).filter(
            is_training | is_holdout
        ),
        late=count_if(is_training & col("is_late")),
        timely=count_if(is_training & ~col("is_late")),
    )
    late_count = dataset.figures["late"]
    on_time_count = dataset.figures["timely"]
    if late_count and on_time_count:
        probability = _fit_probability_expr(dataset.rows.filter(is_training))
    else:
        probability = lit((late_count + 1) / (late_count + on_time_count + 2))
    return dataset.rows.filter(is_holdout).select(
        "position_id", "dt_start", "delivery_dt", "is_late", probability.alias("p_late")
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression, so scoring needs no UDF."""
    features = _build_features()
    examples = training_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_late").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_labeled_positions(
    order_details: DataFrame, as_of: datetime, rules: OrderRules
) -> DataFrame:
    creation_times = (
        filter_marketplace_changes(order_details)
        .filter(is_at_or_before(as_of))
        .groupBy("position_id")
        .agg(F.min("dt").alias("dt_created"))
    )
    is_late = coalesce(utc_day("dt_closed") > col("delivery_dt"), lit(True))
    lifetimes = compute_lifetimes(order_details, as_of, rules).filter(
        date_is_set("delivery_dt")
    )
    return lifetimes.join(creation_times, "position_id").withColumn("is_late", is_late)


def _build_features() -> list[Column]:
    """Build features from the time to deadline, queue time before the start, and time of day."""
    start_seconds = unix_seconds("dt_start")
    days_to_deadline = unix_date("delivery_dt") + 1 - start_seconds / DAY_SECONDS
    urgency = 1 / greatest(days_to_deadline, lit(1.0))
    queue_seconds = seconds_between("dt_created", "dt_start")
    time_of_day_angle = start_seconds % DAY_SECONDS * (2 * math.pi / DAY_SECONDS)
    return [
        urgency,
        log(urgency),
        log1p(least(queue_seconds, lit(DAY_SECONDS))),
        (queue_seconds == 0).cast("double"),
        sin(time_of_day_angle),
        cos(time_of_day_angle),
    ]
