import operator

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from eventmart.operators.asof import AsofCandidates, asof_join
from eventmart.operators.joins import (
    first_match_join,
    interval_join,
    lookup,
    lookup_chain,
)
from eventmart.operators.sized import prefilter, sized_join
from eventmart.operators.skew import HotKeys, salted_join
from eventmart.scratch import measure
from eventmart.session import session_conf
from tests.support import assert_same_rows, make_df, jan, get_physical_plan

keys = st.sampled_from([None, 1, 1, 1, 2])
times = st.sampled_from([None, *range(6)])
rows = st.lists(st.tuples(keys, times, st.integers(0, 9)), min_size=15, max_size=40)

ASOF_MATCH_RULES = {
    ("backward", True): (operator.lt, max),
    ("backward", False): (operator.le, max),
    ("forward", True): (operator.gt, min),
    ("forward", False): (operator.ge, min),
}


@pytest.mark.parametrize(("direction", "strict"), ASOF_MATCH_RULES)
@settings(max_examples=3)
@given(left=rows, right=rows, how=st.sampled_from(["left", "inner"]))
@example(
    left=[(1, 2, 0)] * 40 + [(1, None, 0)],
    right=[(1, t, 9 - t) for t in (1, 2, 3)],
    how="left",
)
def test_asof_join_matches_brute_force(
    spark, as_if_huge, direction, strict, left, right, how
):
    joined_df = asof_join(
        make_df(spark, "k bigint, t bigint, a bigint", left),
        AsofCandidates(make_df(spark, "k bigint, u bigint, b bigint", right), "u"),
        by=["k"],
        time="t",
        direction=direction,
        strict=strict,
        how=how,
    )
    is_eligible, select_nearest = ASOF_MATCH_RULES[direction, strict]
    expected = []
    for key, time, value in left:
        candidates = [
            (u, b) for k, u, b in right if None not in (k, u, time) and k == key
        ]
        match = select_nearest(
            (row for row in candidates if is_eligible(row[0], time)), default=None
        )
        if match or how == "left":
            expected.append((key, time, value, *(match or (None, None))))
    assert_same_rows(joined_df, expected)


def test_asof_join_with_two_right_sides_uses_one_shuffle(spark):
    def make_input_df(time_col):
        return spark.range(100).selectExpr("id % 7 AS k", f"id AS {time_col}")

    right_sides = AsofCandidates(make_input_df("u"), "u"), AsofCandidates(
        make_input_df("v"), "v"
    )
    assert (
        get_physical_plan(
            asof_join(make_input_df("t"), *right_sides, by=["k"], time="t")
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    hot_key_rows = [(1, 0)] * 50 + [(None, 0)] * 30 + [(9, n) for n in range(30)]
    skewed_df = make_df(spark, "k bigint, a bigint", [*hot_key_rows, (2, 0), (3, 0)])
    small_df = make_df(spark, "k bigint, b bigint", [(1, 5), (1, 6), (2, 7), (None, 8)])
    assert len(HotKeys.find(skewed_df, "k").hashes) == 3
    assert_same_rows(
        salted_join(skewed_df, small_df, "k", how), skewed_df.join(small_df, "k", how)
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        HotKeys(("id",)).join(spark.range(1), spark.range(1), "full")


def test_sized_join_does_not_broadcast_above_size_limit(spark, as_if_huge):
    joined_df = sized_join(spark.range(100), measure(spark.range(5)), "id", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_huge):
    filtered_df = prefilter(
        spark.range(-50_000, 50_000), measure(spark.range(-2000, 2000)), "id"
    )
    assert filtered_df.filter(col("id").between(-2000, 1999)).count() == 4000
    assert filtered_df.count() < 4000 + 96_000 * 0.03


def test_lookup_splits_hot_key_when_table_is_too_large_to_broadcast(spark, as_if_huge):
    n_rows = 200_000
    skewed_df = spark.range(n_rows, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = spark.range(n_rows).selectExpr("id + 0 AS k", "id AS v")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, skew_join_conf):
        joined_df = lookup(skewed_df, lookup_df)
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("id"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < n_rows / 10


def test_lookup_chain_continues_from_default_and_follows_cycles(spark):
    parents_df = make_df(
        spark, "node bigint, parent bigint", [(0, 7), (1, 2), (2, 1), (3, None)]
    )
    input_df = make_df(spark, "own bigint", [(1,), (3,), (4,), (None,)])
    assert_same_rows(
        lookup_chain(input_df, parents_df, "own", ["up", "up2"]),
        [(1, 2, 1), (3, 0, 7), (4, 0, 7), (None, 0, 7)],
    )


def test_first_match_join_preserves_left_duplicates_and_selects_entire_right_row(spark):
    left_df = make_df(spark, "k bigint", [(1,), (1,), (2,), (None,)])
    right_df = make_df(
        spark,
        "k bigint, n bigint, v string",
        [(1, 8, "x"), (1, 3, None), (None, 1, "y")],
    )
    assert_same_rows(
        first_match_join(left_df, right_df, "k", "n"), [(1, 3, None, 2)] * 2
    )


def test_interval_join_includes_both_bounds_and_every_overlapping_interval(spark):
    points_df = make_df(
        spark, "k bigint, t timestamp", [(1, jan(day)) for day in range(1, 7)]
    )
    intervals_df = make_df(
        spark,
        "k bigint, s timestamp, e timestamp",
        [
            (1, jan(2), jan(4)),
            (1, jan(4), jan(5, "23:59")),
            (1, jan(1), None),
            (2, jan(1), jan(9)),
        ],
    )
    joined_df = interval_join(points_df, intervals_df, HotKeys(("k",)), "t", ("s", "e"))
    expected = [(jan(t), jan(s)) for t, s in [(2, 2), (3, 2), (4, 2), (4, 4), (5, 4)]]
    assert_same_rows(joined_df.select("t", "s"), expected)
