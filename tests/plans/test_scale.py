"""Test the scan volume, shuffle volume and skew of reports using Spark task metrics."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr
from eventmart.catalog import JOBS, REPORTS
from eventmart.operators.joins import lookup
from eventmart.operators.sized import MAX_BROADCAST_ROWS
from eventmart.operators.skew import MIN_SLICE_ROWS
from eventmart.plain_sql import plain_sql
from eventmart.session import session_conf
from tests.support import assert_matches_sql, jan, measured_work, write_tables

ROWS = 30_000
MANY_PARTITIONS_CONF = {
    MIN_SLICE_ROWS: "100",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed logs, each with one hot key (item or badge) holding a third of the rows."""
    events = [
        (n, 1 if n % 3 == 0 else 2 + n % 2000, jan(17) + timedelta(seconds=40 * n))
        for n in range(ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        order_details=[(n // 5, n, key, 4, dt, None, 1) for n, key, dt in events],
        item_locations=[(key, 1 + n // 7 % 9, dt, 0) for n, key, dt in events],
        item_states=[(key, "ABC", dt) for _, key, dt in events],
        operations=[(key, 7, 1004, dt) for _, key, dt in events],
        turnstile=[
            (key, 3, dt, n // 2000 % 2 ^ (n % 40 == 0)) for n, key, dt in events
        ],
    )


@pytest.mark.parametrize(
    ("name", "logs"),
    [
        ("shift_sessions", 1),
        ("item_place_stays", 1),
        ("operation_context_asof", 3),
        ("order_log_lateness", 1),
    ],
)
def test_splits_hot_key_with_at_most_two_scans_per_log(spark, skewed_dir, name, logs):
    with session_conf(spark, MANY_PARTITIONS_CONF), measured_work(spark) as metrics:
        rows = REPORTS[name](spark, skewed_dir).toArrow()
    assert metrics.scanned <= 2 * logs * ROWS
    assert max(metrics.loads) < logs * ROWS / 7
    assert_matches_sql(rows, skewed_dir, plain_sql(name))


@pytest.mark.parametrize(
    ("name", "scans"), [("long_open_shifts", 2), ("long_shift_report", 3)]
)
def test_long_shifts_scan_turnstile_twice_and_operations_once(
    spark, skewed_dir, name, scans
):
    with measured_work(spark) as metrics:
        rows = (REPORTS | JOBS)[name](spark, skewed_dir).toArrow()
    assert rows.num_rows and metrics.scanned < (scans + 0.2) * ROWS


def test_deep_hierarchy_does_not_shuffle_items_per_level(spark, tmp_path):
    name = "department_subtree_workload"
    levels = range(1, 31)
    write_tables(
        tmp_path,
        departments=[(level, level - 1) for level in levels],
        employees=[(level, level) for level in levels],
        operations=[(n // 2, 30 - n % 7, 1004, jan(17)) for n in range(ROWS)],
    )
    with measured_work(spark) as metrics:
        rows = REPORTS[name](spark, tmp_path).toArrow()
    assert metrics.shuffled < 2.5 * ROWS
    assert_matches_sql(rows, tmp_path, plain_sql(name))


def test_non_broadcast_lookup_splits_hot_key_without_aqe(spark):
    no_broadcast_or_aqe_conf = {
        MAX_BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    scans_df = spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 1, id % 500) AS mx")
    with session_conf(
        spark, MANY_PARTITIONS_CONF | no_broadcast_or_aqe_conf
    ), measured_work(spark) as metrics:
        enriched_df = lookup(
            scans_df, spark.range(400).selectExpr("id AS mx", "id + 1 AS kind")
        )
        num_correct = (
            enriched_df.filter(expr("kind = if(mx < 400, mx + 1, 0)"))
            .toArrow()
            .num_rows
        )
    assert num_correct == ROWS and max(metrics.loads) < ROWS / 7
