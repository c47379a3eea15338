import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from eventmart.operators.asof import AsofCandidates, asof_join
from eventmart.operators.runs import sessionize_spans, collapse_runs
from eventmart.operators.sequence import (
    Sequencer,
    lead,
    max_before,
    partition_max,
    min_after,
    lag,
    sum_preceding,
    partition_sum,
)
from eventmart.session import session_conf
from tests.support import (
    assert_same_rows,
    make_df,
    jan,
    measured_work,
    get_physical_plan,
)

ROW_SCHEMA = "k bigint, t bigint, v bigint"
keys = st.sampled_from([None, 1, 1, 1, 2, 3])
rows = st.lists(
    st.tuples(keys, st.integers(-8, 8), st.integers(-50, 50)), min_size=30, max_size=90
)


@given(rows)
@example([(1, 5, 1)] * 60 + [(1, t, t) for t in range(10)] + [(2, 5, 7)])
def test_scan_excludes_ties_from_preceding_and_following_rows(spark, as_if_huge, data):
    df = make_df(spark, ROW_SCHEMA, data).repartition(3)
    value_col = col("v")
    result_df = Sequencer.fit(df, ["k"], "t").scan(
        df,
        a=max_before(value_col),
        b=sum_preceding(value_col),
        c=min_after(value_col),
        d=partition_max(value_col),
        e=partition_sum(value_col),
    )
    expected = []
    for key, time, value in data:
        partition_rows = [(t, v) for k, t, v in data if k == key]
        preceding = [v for t, v in partition_rows if t < time]
        following = [v for t, v in partition_rows if t > time]
        partition_values = [v for _, v in partition_rows]
        window_results = (
            max(preceding, default=None),
            sum(preceding),
            min(following, default=None),
        )
        expected.append(
            (
                key,
                time,
                value,
                *window_results,
                max(partition_values),
                sum(partition_values),
            )
        )
    assert_same_rows(result_df.select(*"ktvabcde"), expected)


@given(rows)
def test_walk_computes_lag_and_lead_across_slices(spark, as_if_huge, data):
    df = make_df(spark, ROW_SCHEMA, data)
    value_col = col("v")
    sequencer = Sequencer.fit(df, ["k"], "t")
    result_df = sequencer.walk(
        sequencer.distinct(df),
        ["v"],
        a=lag(value_col),
        b=lead(value_col),
        c=sum_preceding(col("copies")),
    )
    expected = []
    for key in {row[0] for row in data}:
        distinct_rows = sorted({row[1:] for row in data if row[0] == key})
        padded_values = [None, *(value for _, value in distinct_rows), None]
        for index, sort_key in enumerate(distinct_rows):
            n_preceding = sum(row[0] == key and row[1:] < sort_key for row in data)
            expected.append(
                (
                    key,
                    *sort_key,
                    padded_values[index],
                    padded_values[index + 2],
                    n_preceding,
                )
            )
    assert_same_rows(result_df.select(*"ktvabc"), expected)


def test_scan_without_keys_uses_global_order_across_many_slices(spark, as_if_huge):
    df = spark.range(3000).withColumn("t", least("id", lit(2900)))
    with session_conf(spark, {"spark.sql.shuffle.partitions": "200"}):
        sequencer = Sequencer.fit(df, [], "t")
    assert len(sequencer.cuts) > 1000 and sequencer.tied_slices
    result_df = sequencer.scan(df, before=sum_preceding(lit(1)))
    assert_same_rows(
        result_df.select("id", "before"), [(n, min(n, 2900)) for n in range(3000)]
    )


@pytest.mark.parametrize("hot_time", ["id", "0L"], ids=["hot key", "repeated row"])
def test_scan_splits_hot_key_across_partitions(spark, hot_time):
    n_rows = 300_000
    df = spark.range(n_rows, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS k", f"if(id % 3 = 0, {hot_time}, id) AS t"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, shuffle_conf):
        result_df = Sequencer.fit(df, ["k"], "t").scan(df, seen=max_before(col("t")))
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("seen"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == n_rows
    assert max(row[1] for row in partition_stats) < n_rows / 7


def test_chained_calls_share_one_shuffle_and_constant_slice_boundaries(
    spark, as_if_huge
):
    df = spark.range(50_000).selectExpr("id % 2 AS k", "id AS dt", "id div 7 AS v")
    sequencer = Sequencer.fit(df, ["k"], "dt")
    assert sequencer.cuts
    with measured_work(spark) as metrics:
        runs_df = collapse_runs(sequencer.distinct(df), sequencer, "v")
        runs_df.toArrow()
    assert metrics.scanned == 50_000
    assert metrics.shuffled <= 50_000 + 3 * len(sequencer.cuts)
    assert "split(" not in get_physical_plan(runs_df)


def test_tied_slices_add_no_shuffle_to_chained_scans(spark, as_if_huge):
    df = spark.range(500).selectExpr("id % 2 AS k", "greatest(id, 300) AS t")
    sequencer = Sequencer.fit(df, ["k"], "t")
    assert sequencer.tied_slices
    first_scan_df = sequencer.scan(df, a=max_before(col("t")))
    second_scan_df = sequencer.scan(first_scan_df, b=max_before(col("a")))
    assert get_physical_plan(second_scan_df).count("Exchange hashpartitioning") == 1


def test_strings_propagate_across_slices_without_broadcast_or_second_shuffle(
    spark, as_if_huge
):
    left_df = spark.range(20_000).selectExpr("nullif(id % 2, 0) AS k", "id AS t")
    notes_df = spark.range(1, 20_000, 5000).selectExpr(
        "id % 2 AS k", "id AS at", "string(id) AS note"
    )
    joined_df = asof_join(
        left_df, AsofCandidates(notes_df, "at"), by=["k"], time="t", strict=False
    )
    with measured_work(spark) as metrics:
        actual = joined_df.select("t", "note").toArrow()
    assert_same_rows(
        actual, [(t, str(t - t % 5000 + 1) if t % 2 else None) for t in range(20_000)]
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert metrics.shuffled < 21_000


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, False), (1_000_000, True)])
def test_tied_slices_use_broadcast_only_within_size_limit(
    spark, as_if_huge, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("eventmart.operators.sequence._MAX_BROADCAST_BYTES", limit)
    df = spark.range(500).selectExpr("nullif(id % 2, 0) AS k", "greatest(id, 300) AS t")
    result_df = Sequencer.fit(df, ["k"], "t").scan(
        df, seen=max_before(col("t").cast("string"))
    )
    assert ("Broadcast" in get_physical_plan(result_df)) == is_broadcast
    expected_after_ties = [(t, str(max(t - 2, 300))) for t in range(301, 500)]
    assert_same_rows(
        result_df.select("t", "seen"), [(300, None)] * 301 + expected_after_ties
    )


def test_scan_without_hot_keys_uses_plain_window(spark):
    df = spark.range(100_000).selectExpr("id % 1000 AS k", "id AS t")
    result_df = Sequencer.fit(df, ["k"], "t").scan(df, seen=max_before(col("t")))
    assert result_df.columns == ["k", "t", "seen"]
    assert "Join" not in get_physical_plan(result_df)


def test_fit_rejects_string_order_column(spark):
    with pytest.raises(TypeError, match="cannot sequence by t"):
        Sequencer.fit(make_df(spark, "k bigint, t string", []), ["k"], "t")


def test_long_span_extends_session_past_nested_spans(spark):
    minute_ranges = [(0, 30), (1, 2), (35, 36), (42, 42), (42, 43)]
    spans_df = make_df(
        spark,
        "k bigint, s timestamp, e timestamp",
        [
            (1, jan(1, f"00:{start:02d}"), jan(1, f"00:{end:02d}"))
            for start, end in minute_ranges
        ],
    )
    sessions_df = sessionize_spans(
        spans_df, Sequencer.fit(spans_df, ["k"], "s"), "e", 300, "chain"
    )
    assert_same_rows(
        sessions_df.select("chain"), [(jan(1),)] * 3 + [(jan(1, "00:42"),)] * 2
    )
