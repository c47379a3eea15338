from dataclasses import replace
from datetime import datetime

import pytest

from eventmart import Settings, ShiftRules, Warehouse
from eventmart.functions.times import utc_day
from eventmart.jobs.shift_history import long_shift_report
from eventmart.plans.shifts.reports import long_open_shifts, shift_sessions
from eventmart.session import session_conf
from eventmart.sources.source import Source
from tests.support import assert_same_rows, jan, get_physical_plan, write_tables

AS_OF = jan(15, "12:00")

# Maps each employee ID to their entries (I) and exits (O) as day/time, and the expected shifts.
SHIFT_CASES = {
    # 14 h 31 min crosses 15 hour boundaries, and a mean length of 8.5 h is reported as 8.
    1: (
        "I10/08:00 O10/16:00 I11/08:00 O11/17:00 I14/20:59",
        "10/08:00-10/16:00 11/08:00-11/17:00 14/20:59-",
    ),
    # A 7 h gap after an exit does not split the shift, and a shift open for 22 h is reported.
    2: (
        "I12/08:00 O12/12:00 I12/19:59 O12/22:00 I14/13:00",
        "12/08:00-12/22:00 14/13:00-",
    ),
    # A new employee with a duplicate entry event.
    3: ("I14/18:00 I14/18:00", "14/18:00- 14/18:00-"),
    # The shift counts as closed even though the employee re-entered after a break.
    4: (
        "I12/08:00 O12/16:00 I14/18:00 O14/22:00 I14/22:30",
        "12/08:00-12/16:00 14/18:00-14/22:30",
    ),
    # A 23 h gap after an entry splits the shift; the unmatched entry takes the next shift's end.
    5: ("I10/08:00 I11/07:00 O11/15:00", "10/08:00-11/15:00 11/07:00-11/15:00"),
    # A 22 h gap does not split the shift, and the entry takes precedence over a simultaneous exit.
    6: ("I10/08:00 O10/08:00 I11/06:59 O11/15:00", "10/08:00-11/15:00"),
    # 7 h 01 min crosses 8 hour boundaries, and a shift open for 23 h is not reported.
    7: (
        "I12/08:00 O12/12:59 I12/20:00 O12/23:00 I14/12:59",
        "12/08:00-12/12:59 12/20:00-12/23:00 14/12:59-",
    ),
    # The start of the lookback window is inclusive and truncates a shift.
    8: ("I01/11:59 I01/12:00 O01/18:00", "01/12:00-01/18:00"),
    # Exits alone create no shift, but the latest one before the run time sets the reference time.
    9: ("O15/11:30 O19/11:30", ""),
    # A shift open for 14 h is not reported.
    10: ("I12/08:00 O12/16:00 I14/21:00", "12/08:00-12/16:00 14/21:00-"),
}


def moment(text: str) -> datetime | None:
    return jan(int(text[:2]), text[3:]) if text else None


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory) -> Settings:
    folder = write_tables(
        tmp_path_factory.mktemp("shifts"),
        turnstile=[
            (employee, 1, moment(event[1:]), int(event[0] == "I"))
            for employee, (events, _) in SHIFT_CASES.items()
            for event in events.split()
        ],
        operations=[(0, 1, 1004, jan(day)) for day in (9, 11, 12, 16)]
        + [(0, 1, 16021, jan(14))],
        employees=[(1, 100)],
        departments=[(100, 10), (10, 1)],
        prod_types=[(1004, 2), (16021, 1)],
    )
    return Settings(str(folder), as_of=AS_OF)


def test_sessionization_handles_gaps_ties_and_window_boundaries(spark, worked_example):
    expected = [
        (employee, 1, *map(moment, shift.split("-")))
        for employee, (_, shifts) in SHIFT_CASES.items()
        for shift in shifts.split()
    ]
    assert_same_rows(shift_sessions(spark, worked_example), expected)


def test_sessionization_uses_one_shuffle_and_predicate_pushdown(spark, worked_example):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(shift_sessions(spark, worked_example))
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(dt," in plan.partition("PushedFilters")[2]


def test_long_open_shifts_keeps_new_employees_and_duplicate_entries(
    spark, worked_example
):
    existing_employees = [
        (1, 1, jan(14, "20:59"), 15, 100, 10, 1),
        (2, 1, jan(14, "13:00"), 22, 0, 0, 0),
    ]
    new_employee = (3, 1, jan(14, "18:00"), 17, 0, 0, 0)
    assert_same_rows(
        long_open_shifts(spark, worked_example),
        [*existing_employees, new_employee, new_employee],
    )


def test_snapshot_adds_recent_operations_and_average_shift_length(
    spark, worked_example
):
    assert_same_rows(
        long_shift_report(spark, worked_example),
        [
            (1, 1, jan(14, "20:59"), 1, 1004, 15, 8.0, 2, 2, AS_OF),
            (1, 1, jan(14, "20:59"), 1, 16021, 15, 8.0, 1, 1, AS_OF),
            (2, 1, jan(14, "13:00"), 0, 0, 22, 14.0, 0, 0, AS_OF),
        ],
    )


def test_prunes_day_partitions_before_lookback_window(spark, worked_example, tmp_path):
    log_df = Warehouse(spark, worked_example).turnstile.withColumn("day", utc_day("dt"))
    log_df.write.partitionBy("day").parquet(str(tmp_path / "log"))
    log_df.limit(0).drop("day").write.parquet(str(tmp_path / "log" / "day=2023-12-31"))
    # A deliberately corrupt file that fails any job that reads it.
    (tmp_path / "log" / "day=2023-12-31" / "unreadable.parquet").write_text("junk")

    source = Source(path=str(tmp_path / "log"), day_partition="day")
    partitioned_settings = replace(worked_example, sources={"turnstile": source})
    for task in (shift_sessions, long_shift_report):
        assert_same_rows(task(spark, partitioned_settings), task(spark, worked_example))


def test_thresholds_can_be_configured(spark, worked_example):
    settings = replace(
        worked_example, shift_rules=ShiftRules(long_from_h=23, long_to_h=30)
    )
    assert_same_rows(
        long_open_shifts(spark, settings).select("employee_id", "diff_h"), [(7, 23)]
    )
