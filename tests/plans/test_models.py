"""Test model accuracy on held-out days and check for leakage of future data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventmart import Warehouse
from eventmart.operators.sequence import Sequencer
from eventmart.plain_sql import with_dependencies
from eventmart.plans.models import late_closing, reports, shift_length, volume_forecast
from tests.support import (
    assert_same_rows,
    jan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MODEL_INDEPENDENT_SQL = {
    "late_closing_risk": """-- uses: position_lifetimes
        SELECT position_id, dt_start, delivery_dt,
               dt_closed IS NULL OR dt_closed::DATE > delivery_dt AS is_late
        FROM position_lifetimes
        WHERE dt_start >= '2024-01-15' AND delivery_dt BETWEEN '1970-01-02' AND '2024-01-30'""",
    "shift_length_prediction": """-- uses: distinct_shifts
        SELECT employee_id, dt_smena_start,
               date_diff('hour', dt_smena_start, dt_smena_end) AS actual_h
        FROM distinct_shifts
        WHERE dt_smena_start >= '2024-01-27' AND dt_smena_end IS NOT NULL""",
    "operation_volume_forecast": """-- uses: past_operations
        SELECT g.prodtypepart_id, dt_hour, count(o.dt) AS actual_opers
        FROM (
            SELECT prodtypepart_id, unnest(
                range(TIMESTAMPTZ '2024-01-24', TIMESTAMPTZ '2024-01-31', INTERVAL 1 HOUR)
            ) AS dt_hour
            FROM past_operations
            WHERE dt >= '2023-12-20' AND dt < '2024-01-24'
            GROUP BY 1
        ) g
        LEFT JOIN past_operations o
            ON o.prodtypepart_id = g.prodtypepart_id AND date_trunc('hour', o.dt) = dt_hour
        GROUP BY 1, 2""",
    "work_profile_clusters": """
        SELECT employee_id, sum(n)::BIGINT AS qty_opers, first(g ORDER BY n DESC, g) AS main_group
        FROM (
            SELECT employee_id, coalesce(prodtypepart_id, 0) AS g, count(*) AS n
            FROM operations LEFT JOIN prod_types USING (prodtype_id)
            GROUP BY ALL
        )
        WHERE employee_id IS NOT NULL
        GROUP BY 1
        HAVING sum(n) >= 20""",
}


def run_and_check_model(spark, name, folder):
    """Run a model, check its model-independent columns against SQL and return the result."""
    result = getattr(reports, name)(spark, folder).toArrow()
    expected = run_sql(folder, with_dependencies(MODEL_INDEPENDENT_SQL[name]))
    assert_same_rows(result.select(expected.column_names), expected)
    predictions = result.drop_columns(expected.column_names).to_pandas().to_numpy(float)
    assert (
        predictions.size and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
    return result.to_pandas()


@pytest.mark.parametrize("name", MODEL_INDEPENDENT_SQL)
def test_model_handles_edge_case_tables(spark, awkward_dir, as_if_huge, name):
    run_and_check_model(spark, name, awkward_dir)


def test_late_closing_risk_meets_auc_and_calibration_thresholds(spark, data_root):
    result = run_and_check_model(spark, "late_closing_risk", data_root / "sf0.1")
    num_late = result.is_late.sum()
    num_on_time = (~result.is_late).sum()
    auc = (
        result.p_late.rank()[result.is_late].sum() - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert auc >= 0.7
    assert abs(result.p_late.mean() - result.is_late.mean()) <= 0.05


def test_most_shift_length_predictions_are_within_90_minutes(spark, data_root):
    result = run_and_check_model(spark, "shift_length_prediction", data_root / "sf0.1")
    assert ((result.predicted_h - result.actual_h).abs() <= 1.5).mean() >= 0.75


def test_forecast_error_is_at_most_half_of_mean_baseline(spark, data_root):
    folder = data_root / "sf0.1"
    result = run_and_check_model(spark, "operation_volume_forecast", folder)
    hourly_mean_sql = """-- uses: past_operations
        SELECT prodtypepart_id, count(*) / 840 FROM past_operations
        WHERE dt >= '2023-12-20' AND dt < '2024-01-24' GROUP BY 1"""
    baseline = result.prodtypepart_id.map(
        dict(collect_sorted_rows(run_sql(folder, with_dependencies(hourly_mean_sql))))
    )
    error = (result.predicted_opers - result.actual_opers).abs().sum()
    assert error <= 0.5 * (baseline - result.actual_opers).abs().sum()


def test_clusters_explain_most_profile_variance(spark, data_root):
    folder = data_root / "sf0.1"
    result = run_and_check_model(spark, "work_profile_clusters", folder).set_index(
        "employee_id"
    )
    groups_sql = """SELECT employee_id, coalesce(prodtypepart_id, 0) AS g
        FROM operations LEFT JOIN prod_types USING (prodtype_id) WHERE employee_id IS NOT NULL"""
    operations = run_sql(folder, groups_sql).to_pandas()
    shares = operations.groupby("employee_id").g.value_counts(normalize=True)
    profiles = shares.unstack(fill_value=0).loc[result.index]
    residuals = profiles - profiles.groupby(result.cluster_no).transform("mean")
    assert set(result.cluster_no) == set(range(6))
    assert np.allclose(result.distance, np.linalg.norm(residuals, axis=1))
    assert (result.distance**2).sum() <= 0.2 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_predictions_do_not_leak_future_data(spark, data_root):
    warehouse = Warehouse(spark, data_root / "sf0.01")

    def predict_risks(log_df):
        scored_df = late_closing.predict(
            log_df, jan(15), warehouse.as_of, warehouse.order_rules
        )
        return scored_df.where(col("dt_start") < jan(17)).drop("is_late")

    def predict_shift_lengths(log_df):
        rows = collect_sorted_rows(
            shift_length.predict(
                log_df, jan(27), warehouse.as_of, warehouse.shift_rules
            )
        )
        return {row[:2]: row[3] for row in rows}

    def predict_volumes(log_df):
        forecast_df = volume_forecast.predict(
            log_df, warehouse.prod_types, jan(1), jan(24), warehouse.as_of
        )
        return forecast_df.drop("actual_opers")

    def filter_before(log_df, day):
        return log_df.where(col("dt") < jan(day))

    assert_same_rows(
        predict_risks(filter_before(warehouse.order_details, 17)),
        predict_risks(warehouse.order_details),
    )
    assert_same_rows(
        predict_volumes(filter_before(warehouse.operations, 24)),
        predict_volumes(warehouse.operations),
    )
    early_predictions = predict_shift_lengths(filter_before(warehouse.turnstile, 28))
    assert (
        early_predictions
        and early_predictions.items()
        <= predict_shift_lengths(warehouse.turnstile).items()
    )


def test_flags_injected_badge_misuse_but_not_atypical_routines(spark, tmp_path):
    turnstile, operations = [], []

    def add_work_day(employee, start, office=1, prodtype=1004, badged=True):
        if badged:
            end = start + timedelta(hours=8)
            turnstile.extend([(employee, office, start, 1), (employee, office, end, 0)])
        operations.extend(
            (5, employee, prodtype, start + timedelta(hours=h)) for h in (1, 4, 7)
        )

    for day in range(1, 29):
        add_work_day(1, jan(day, "08:00"))
        add_work_day(2, jan(day, "00:10"), office=7, prodtype=30001)
        add_work_day(3, jan(day, "08:00"), office=7 if day == 10 else 1)
        add_work_day(4, jan(day, "08:00"), badged=day != 11)
        add_work_day(5, jan(day, "08:00"), prodtype=30001 if day == 12 else 1004)
        add_work_day(6, jan(day, "00:10" if day == 13 else "08:00"))
    for day in (20, 21, 22):
        add_work_day(9, jan(day, "08:00"))
        add_work_day(9, jan(day, "08:05"), office=7)
    turnstile += [(None, 1, jan(3), 1), (1, None, None, 1), turnstile[0]]
    employees = [(employee, 100) for employee in range(1, 7)]
    write_tables(
        tmp_path, turnstile=turnstile, operations=operations, employees=employees
    )

    daily_scores = reports.unusual_badge_use(spark, tmp_path).toArrow().to_pylist()
    assert len(daily_scores) == 6 * 28 + 3
    flagged = {
        (row["employee_id"], row["work_day"].day, row["main_reason"])
        for row in daily_scores
        if row["score"] > 3
    }
    single_day_anomalies = {
        (3, 10, "office"),
        (4, 11, "absence"),
        (5, 12, "work"),
        (6, 13, "hours"),
    }
    shared_badge_anomalies = {(9, day, "overlap") for day in (20, 21, 22)}
    assert flagged == single_day_anomalies | shared_badge_anomalies


def test_clustering_recovers_roles_with_2000_type_groups(spark, tmp_path):
    operations = [
        (1, employee, employee % 6 * 300 if n < 24 else employee * 6 + n, jan(2))
        for employee in range(300)
        for n in range(30)
    ]
    write_tables(
        tmp_path, operations=operations, prod_types=[(n, n) for n in range(2000)]
    )
    result = run_and_check_model(spark, "work_profile_clusters", tmp_path)
    role_cluster_pairs = set(zip(result.employee_id % 6, result.cluster_no))
    assert len(role_cluster_pairs) == result.cluster_no.nunique() == 6


def test_training_set_contains_exactly_the_finalized_shifts(spark, tmp_path):
    long_shift_events = [(1, 3, jan(18, "08:00"), 1), (1, 3, jan(19, "20:00"), 0)]
    resumed_shift_events = [
        (1, 3, jan(26, f"{hour:02d}:00"), hour % 2) for hour in (7, 10, 11)
    ]
    write_tables(tmp_path, turnstile=long_shift_events + resumed_shift_events)
    warehouse = Warehouse(spark, tmp_path)
    sequencer = Sequencer(("employee_id",), "dt")
    finalized_df = shift_length.get_finalized_shifts(
        warehouse.turnstile, jan(27), warehouse.shift_rules, sequencer
    )
    assert_same_rows(finalized_df, [(1, 8, 36 * 60.0)])


def test_ranks_risk_with_two_training_examples_per_class(spark, tmp_path):
    changes = []
    start_and_due_days = [(2, 2), (3, 3), (2, 9), (3, 11), (20, 20), (20, 28)]
    for position, (start_day, due_day) in enumerate(start_and_due_days):
        changes.append((position, 1, 7, 18, jan(start_day), jan(due_day).date(), 1))
        changes.append((position, 2, 7, 14, jan(start_day + 3), None, 1))
    write_tables(tmp_path, order_details=changes)
    (_, short_lead_time_risk), (_, long_lead_time_risk) = collect_sorted_rows(
        reports.late_closing_risk(spark, tmp_path).select("position_id", "p_late")
    )
    assert short_lead_time_risk > 0.5 > long_lead_time_risk
