"""Test that sketch-based reports stay within their documented error bounds."""

import bisect

import pytest

from eventmart.plain_sql import with_dependencies
from eventmart.plans.items.reports import approx_busiest_places, approx_stay_quantiles
from eventmart.plans.workload.reports import approx_distinct_items_rolling
from tests.support import jan, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_root, awkward_dir):
    return data_root / "sf0.1" if request.param == "realistic" else awkward_dir


def check_busiest_places(spark, folder):
    exact_sql = "SELECT mx, count(*) FROM item_locations WHERE isdeleted = 0 AND mx <> 0 GROUP BY mx"
    scan_counts = dict(collect_sorted_rows(run_sql(folder, exact_sql)))
    place_types = dict(collect_sorted_rows(run_sql(folder, "FROM storage_places")))
    total = sum(scan_counts.values())
    actual = collect_sorted_rows(approx_busiest_places(spark, folder))
    assert {mx for mx, n in scan_counts.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for mx, mx_type, estimate, reported_total in actual:
        assert (mx_type, reported_total) == (place_types.get(mx) or 0, total)
        assert scan_counts[mx] >= total / 2000
        assert abs(estimate - scan_counts[mx]) <= total / 4000


def test_busiest_places_within_error_bounds(spark, folder):
    check_busiest_places(spark, folder)


def test_busiest_places_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    near_threshold_places = [mx for mx in range(80, 260) for _ in range(mx)]
    places = (
        near_threshold_places[::2]
        + list(range(1000, 171_000))
        + near_threshold_places[1::2]
    )
    write_tables(tmp_path, item_locations=[(1, mx, jan(1), 0) for mx in places])
    check_busiest_places(spark, tmp_path)


def test_stay_quantiles_within_rank_error_bounds(spark, folder):
    exact_sql = """-- uses: item_moves
        SELECT from_type, list(stay_seconds ORDER BY stay_seconds) FROM item_moves GROUP BY 1"""
    durations_by_type = dict(
        collect_sorted_rows(run_sql(folder, with_dependencies(exact_sql)))
    )
    actual = collect_sorted_rows(approx_stay_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (place_type, len(durations))
        for place_type, durations in durations_by_type.items()
    ]
    for place_type, num_stays, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(durations_by_type[place_type], estimate) + 1
            max_rank = bisect.bisect_right(durations_by_type[place_type], estimate)
            tolerance = 1 + 0.002 * num_stays
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * num_stays <= max_rank + tolerance


def test_rolling_distinct_counts_within_error_bounds(spark, folder):
    exact_sql = """-- uses: past_operations
        SELECT d.prodtypepart_id, work_day, count(*) FILTER (dt::DATE = work_day),
               count(DISTINCT item_id) FILTER (item_id > 0 AND dt::DATE = work_day),
               count(DISTINCT item_id) FILTER (item_id > 0), count(DISTINCT employee_id)
        FROM (SELECT DISTINCT prodtypepart_id, dt::DATE AS work_day FROM past_operations) d
        JOIN past_operations o
            ON o.prodtypepart_id = d.prodtypepart_id AND dt::DATE BETWEEN work_day - 6 AND work_day
        GROUP BY 1, 2"""
    expected = collect_sorted_rows(run_sql(folder, with_dependencies(exact_sql)))
    actual = collect_sorted_rows(approx_distinct_items_rolling(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, exact_count in zip(actual_row[3:], expected_row[3:]):
            assert abs(estimate - exact_count) <= 0.05 * exact_count
