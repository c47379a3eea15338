"""Daily anomaly scores for unusual or physically implausible badge and login activity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    dense_rank,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
)

from eventmart.functions.aggregates import alias_columns
from eventmart.functions.ids import null_to_zero
from eventmart.functions.times import is_at_or_before, hour_of_day, utc_day
from eventmart.operators.joins import lookup
from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import sized_join
from eventmart.plans.presence.faults import with_last_gate_event
from eventmart.plans.shifts.sessions import EXIT, filter_gate_events
from eventmart.scratch import materialize, measure

HABIT_FACETS = ("hours", "office", "work")
CONFLICT_FACETS = ("absence", "overlap")

_HOURS_PER_BLOCK = 3
_DEPARTMENT_PRIOR_DAYS = 1.0


def score_days(
    turnstile: DataFrame, operations: DataFrame, employees: DataFrame, as_of: datetime
) -> DataFrame:
    """Return an anomaly score and its top contributing facet per employee and active day.

    Daily features are grouped into five facets. The three habit facets (activity hours, offices and
    work types) are compared with the employee's other days. The two conflict facets (operations
    logged while badged out, and badge reads at multiple offices within one hour) are compared with
    all employees, so that persistent badge sharing does not become an employee's baseline.

    A feature's surprisal is `-log2(probability)`. Each facet takes the maximum surprisal of its
    features, and `score` is the sum over all facets.
    """
    features = materialize(
        lookup(_extract_daily_features(turnstile, operations, as_of), employees)
    )
    facet = col("trait.facet")
    surprisal = col("surprise")
    facet_scores = {
        f"{name}_surprise": null_to_zero(F.max(when(facet == name, surprisal)))
        for name in (*HABIT_FACETS, *CONFLICT_FACETS)
    }
    employee_days = _add_surprisal(features).groupBy(
        "employee_id", "work_day", "department_id"
    )
    reasons = (
        struct(col(f"{name}_surprise").alias("bits"), lit(name).alias("facet"))
        for name in (*HABIT_FACETS, *CONFLICT_FACETS)
    )
    return employee_days.agg(*alias_columns(facet_scores)).withColumns(
        {
            "main_reason": greatest(*reasons)["facet"],
            "score": sum(map(col, facet_scores)),
        }
    )


def _extract_daily_features(
    turnstile: DataFrame, operations: DataFrame, as_of: datetime
) -> DataFrame:
    def unpivot_facets(df: DataFrame, **facets: Column) -> DataFrame:
        pairs = (
            struct(lit(facet).alias("facet"), value.cast("long").alias("value"))
            for facet, value in facets.items()
        )
        return df.select(
            "employee_id", utc_day("dt").alias("work_day"), inline(array(*pairs))
        )

    hour_block = floor(hour_of_day("dt") / _HOURS_PER_BLOCK)
    gate_events = filter_gate_events(turnstile).filter(is_at_or_before(as_of))
    work_events = with_last_gate_event(operations.drop("item_id"), turnstile, as_of)
    absence_flag = when(col("is_in") == EXIT, 1)
    overlaps = (
        gate_events.groupBy("employee_id", utc_day("dt"), hour_of_day("dt"))
        .agg(F.min("dt").alias("dt"), count_distinct("office_id").alias("offices"))
        .filter(col("offices") > 1)
    )
    return (
        union_by_name(
            unpivot_facets(gate_events, hours=hour_block, office=col("office_id")),
            unpivot_facets(
                work_events,
                hours=hour_block,
                work=col("prodtype_id"),
                absence=absence_flag,
            ),
            unpivot_facets(overlaps, overlap=col("offices")),
        )
        .dropna(subset=["value"])
        .distinct()
        .select("employee_id", "work_day", struct("facet", "value").alias("trait"))
    )


def _add_surprisal(features: DataFrame) -> DataFrame:
    """Add each feature's surprisal in bits.

    Habit probabilities are leave-one-out estimates over the employee's days, smoothed with a
    department prior. Excluding the scored day stops a one-off event from inflating its own
    probability. An employee has at most one row per day and feature, so window partitions stay
    small even for a machine account.
    """
    is_habit = col("trait.facet").isin(*HABIT_FACETS)
    peer_key = struct(when(is_habit, col("department_id")).alias("peers"), "trait")
    features = features.withColumn("peer_trait", peer_key)
    employee_days = features.select(
        "department_id", "employee_id", "work_day"
    ).distinct()
    peer_days = employee_days.rollup("department_id").agg(count("*").alias("peer_days"))
    peer_rates = (
        features.groupBy("peer_trait")
        .count()
        .join(peer_days, col("peer_trait.peers").eqNullSafe(col("department_id")))
        .select("peer_trait", (col("count") / col("peer_days")).alias("peer_rate"))
    )

    employee_window = Window.partitionBy("employee_id")
    ranked_features = sized_join(
        features, measure(peer_rates), "peer_trait"
    ).withColumn("day_no", dense_rank().over(employee_window.orderBy("work_day")))
    other_days = F.max("day_no").over(employee_window) - 1
    other_occurrences = count("*").over(Window.partitionBy("employee_id", "trait")) - 1
    peer_rate = col("peer_rate")
    smoothed_rate = (other_occurrences + _DEPARTMENT_PRIOR_DAYS * peer_rate) / (
        other_days + _DEPARTMENT_PRIOR_DAYS
    )
    probability = when(is_habit, smoothed_rate).otherwise(peer_rate)
    return ranked_features.withColumn("surprise", log2(1 / probability))
