"""Tests for operators that replicate, compare, rank or aggregate rows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, spark_partition_id

from eventmart.functions.times import Ticks
from eventmart.operators.funnel import compute_funnel
from eventmart.operators.ranking import exact_percentiles, top_k
from eventmart.operators.sets import diff_by_key, expand_copies
from eventmart.operators.snapshots import (
    explode_ticks,
    get_latest_records,
    build_state_history,
)
from tests.support import (
    assert_same_rows,
    make_df,
    jan,
    get_physical_plan,
    collect_sorted_rows,
)


def test_expand_copies_numbers_rows_consecutively_across_batches(spark):
    counts_df = make_df(
        spark, "k bigint, copies bigint", [(1, 25_001), (2, 1), (3, 0), (None, 2)]
    )
    aggregations = (
        count("*"),
        count_distinct("copy_no"),
        F.min("copy_no"),
        F.max("copy_no"),
    )
    assert_same_rows(
        expand_copies(counts_df).groupBy("k").agg(*aggregations),
        [(1, 25_001, 25_001, 1, 25_001), (2, 1, 1, 1, 1), (None, 2, 2, 1, 2)],
    )


def test_expand_copies_distributes_large_expansion_across_partitions(spark):
    expanded_df = expand_copies(
        make_df(spark, "k bigint, copies bigint", [(1, 2_000_000)])
    )
    partition_sizes = collect_sorted_rows(
        expanded_df.groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes) < 2_000_000 / 4


def test_diff_by_key_distinguishes_null_value_from_missing_row(spark):
    old_df = make_df(
        spark, "k bigint, v bigint", [(1, None), (2, None), (3, None), (5, 5)]
    )
    new_df = make_df(
        spark, "k bigint, v bigint", [(1, None), (2, 0), (4, None), (5, 5)]
    )
    changes_df = diff_by_key(old_df, new_df, ["k"]).select("k", "change_type")
    assert_same_rows(changes_df, [(2, "update"), (3, "delete"), (4, "insert")])


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_is_consistent_below_and_above_pushdown_threshold(spark, k):
    df = spark.range(3000).withColumn("g", col("id") % 2)
    top_df = top_k(df, ["g"], [desc("id")], k, "rank")
    assert_same_rows(
        top_df, [(2999 - n, (2999 - n) % 2, n // 2 + 1) for n in range(2 * k)]
    )


def test_top_k_applies_small_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(99).withColumn("g", col("id") % 2), ["g"], ["id"], 5, "rank"
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df).partition("Exchange")[2]


def test_exact_percentiles_returns_observed_values(spark, as_if_huge):
    rows = [(1, value, 1) for value in range(1, 101)] + [(2, 5, 9), (2, 70, 1)]
    histogram_df = make_df(spark, "g bigint, v bigint, n bigint", rows)
    result_df = exact_percentiles(
        histogram_df, ["g"], "v", "n", {"a": 50, "b": 90, "c": 91}
    )
    assert_same_rows(result_df, [(1, 50, 90, 91), (2, 5, 5, 70)])


def test_get_latest_records_does_not_fill_nulls_from_older_versions(spark):
    df = make_df(
        spark,
        "v string, k bigint, n bigint",
        [("old", 1, 1), (None, 1, 2), (None, 1, 2)],
    )
    assert_same_rows(get_latest_records(df, ["k"], "n"), [(None, 1, 2)])


def test_state_history_includes_rows_on_tick_boundary_and_forward_fills_empty_ticks(
    spark,
):
    rows = [
        (1, jan(1), 1),
        (1, jan(5), 2),
        (1, jan(6, "00:00:01"), 4),
        (1, jan(9), 8),
        (1, None, 16),
    ]
    events_df = make_df(spark, "k bigint, dt timestamp, v bigint", rows)
    history_df = build_state_history(
        events_df, ["k"], {"v": F.sum("v")}, Ticks(jan(5), timedelta(days=1), 4)
    )
    assert_same_rows(
        explode_ticks(history_df).select("tick", "v"), [(0, 3), (1, 3), (2, 7), (3, 7)]
    )


def test_funnel_step_must_occur_strictly_after_previous_step(spark):
    def make_events_df(*key_day_pairs):
        return make_df(
            spark, "k bigint, dt timestamp", [(k, jan(day)) for k, day in key_day_pairs]
        )

    starts_df = make_events_df((1, 1), (1, 2), (1, 5), (2, 1))
    step_dfs = [
        make_events_df((1, 2), (1, 4)),
        make_events_df((1, 2), (1, 3), (1, 4), (2, 9)),
    ]
    assert_same_rows(
        compute_funnel(starts_df, step_dfs, "k"),
        [
            (1, jan(1), 2, jan(3)),
            (1, jan(2), 1, None),
            (1, jan(5), 0, None),
            (2, jan(1), 0, None),
        ],
    )
