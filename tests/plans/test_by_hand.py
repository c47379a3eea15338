"""Test reports on small inputs against hand-computed results, independently of any SQL."""

from datetime import UTC, date, datetime

import pytest

from eventmart.catalog import REPORTS
from tests.support import assert_same_rows, write_tables

HOUR, DAY = 3600, 86400


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def jan_date(day: int) -> date:
    return date(2024, 1, day)


# Position 1 advances to status 23. Position 2 changes items in a late-arriving row and closes,
# position 3 is assigned its second item, and position 4 is not a marketplace position.
ORDER_TABLES = {
    "order_details": [
        (1, 1, 7, 4, at(29, 8), jan_date(31), 1),
        *[(1, 2, 7, 18, at(29, 10), jan_date(31), 1)] * 2,
        (2, 3, 7, 18, at(29, 12), jan_date(30), 1),
        (2, 4, 8, 18, at(29, 9), None, 1),
        (1, 5, 7, 23, at(30, 10), jan_date(30), 1),
        (2, 6, None, 14, at(30, 12), jan_date(31), 1),
        (3, 7, 8, 18, at(30, 20), None, 1),
        (4, 8, 9, 18, at(30, 21), None, 0),
    ],
    "operations": [
        (7, 1, 1004, at(29, 10)),
        (7, 1, 1007, at(29, 13)),
        (8, 2, None, at(29, 9, 30)),
    ],
    "item_states": [(7, "ABC", at(29)), (9, "ABC", at(29))],
    "item_locations": [(7, 5, at(28), 0)],
}
ORDER_RESULTS = {
    "active_positions": [
        (7, 1, 23, at(30, 10), at(29, 10), jan_date(31)),
        (8, 3, 18, at(30, 20), at(30, 20), None),
    ],
    "located_positions": [
        (7, 1, 23, 5, at(30, 10), at(29, 10), jan_date(31)),
        (8, 3, 18, 0, at(30, 20), at(30, 20), None),
    ],
    "operation_position_asof": [
        (7, 1, 1007, at(29, 13), 2, at(29, 12), HOUR),
        (8, 2, None, at(29, 9, 30), 2, at(29, 9), 1800),
    ],
    "start_next_operation_asof": [
        (1, 7, at(29, 10), at(29, 13), 1007, 1, 3 * HOUR),
        (3, 8, at(30, 20), None, None, None, None),
    ],
    "state_first_position_match": [(7, "ABC", at(29), 1, 23, jan_date(31), 1)],
    "position_item_clusters": [(position, 1, 3, 2) for position in (1, 2, 3)],
    "position_status_history": [
        (1, 1, 4, 1, at(29, 8), at(29, 10), 2 * HOUR),
        (1, 2, 18, 1, at(29, 10), at(30, 10), DAY),
        (1, 3, 23, 1, at(30, 10), None, None),
        (2, 1, 18, 2, at(29, 12), at(30, 12), DAY),
        (2, 2, 14, 1, at(30, 12), None, None),
        (3, 1, 18, 1, at(30, 20), None, None),
    ],
    "status_transition_times": [
        (4, 18, 1, 1, 1.0, 0, 2 * HOUR, 2 * HOUR),
        (18, 14, 1, 1, 0.5, 0, DAY, DAY),
        (18, 23, 1, 1, 0.5, 0, DAY, DAY),
    ],
    "status_path_variants": [
        ("4>18>23", 3, False, False, 1, 1 / 3),
        ("18>14", 2, False, True, 1, 1 / 3),
        ("18", 1, False, False, 1, 1 / 3),
    ],
    "daily_status_backlog": [(at(30), 18, 2), (at(31), 18, 1), (at(31), 23, 1)],
    "order_log_lateness": [
        (jan_date(29), 4, 1, 1, 0, 3 * HOUR),
        (jan_date(30), 4, 0, 0, 0, 0),
    ],
    "delivery_date_slips": [
        (1, jan_date(31), jan_date(30), 0, 1, -1),
        (2, jan_date(30), jan_date(31), 1, 0, 1),
    ],
    "time_to_close_curve": [(4, 3, 0, 1, 1.0), (27, 2, 1, 0, 0.5), (38, 1, 0, 1, 0.5)],
}

# Item 1 is scanned at two places in the same second and then has a scan cancelled. Item 2 ends at
# a place missing from storage_places, and item 3 has been idle for three weeks.
ITEM_TABLES = {
    "storage_places": [(5, 10), (6, 1106)],
    "item_locations": [
        *((1, 5, time, 0) for time in (at(29, 8), at(29, 9), at(30, 8))),
        (1, 6, at(30, 8), 0),
        (1, 7, at(30, 10), 1),
        (2, 6, at(29, 8), 0),
        (2, 7, at(30, 12), 0),
        (3, 5, at(10), 0),
    ],
    "item_states": [(1, "ABC", at(29, 9))],
    "operations": [(1, 4, 1004, at(30, 8)), (0, 4, 1004, at(30, 8))],
}
ITEM_RESULTS = {
    "item_latest_snapshot": [
        (1, 6, 1106, at(30, 8), "ABC", at(29, 9), 1004, at(30, 8)),
        (2, 7, 0, at(30, 12), None, None, 0, None),
        (3, 5, 10, at(10), None, None, 0, None),
    ],
    "idle_stock": [(3, 5, 10, None, at(10), 21 * 24)],
    "operation_context_asof": [
        (1, 4, 1004, at(30, 8), 5, at(29, 9), "ABC", at(29, 9)),
        (0, 4, 1004, at(30, 8), None, None, None, None),
    ],
    "item_event_timeline": [
        (1, 1, at(29, 8), "location", "5", None),
        (1, 2, at(29, 9), "location", "5", HOUR),
        (1, 3, at(29, 9), "state", "ABC", 0),
        (1, 4, at(30, 8), "location", "5", 23 * HOUR),
        (1, 5, at(30, 8), "location", "6", 0),
        (1, 6, at(30, 8), "operation", "1004", 0),
        (2, 1, at(29, 8), "location", "6", None),
        (2, 2, at(30, 12), "location", "7", 28 * HOUR),
        (3, 1, at(10), "location", "5", None),
    ],
    "item_place_stays": [
        (1, 1, 5, 10, at(29, 8), at(30, 8), DAY),
        (1, 2, 6, 1106, at(30, 8), None, None),
        (2, 1, 6, 1106, at(29, 8), at(30, 12), 28 * HOUR),
        (2, 2, 7, 0, at(30, 12), None, None),
        (3, 1, 5, 10, at(10), None, None),
    ],
    "place_type_flows": [
        (jan_date(30), 10, 1106, 1, 1, DAY),
        (jan_date(30), 1106, 0, 1, 1, 28 * HOUR),
    ],
    "place_hops_to_stage8": [(5, 1, 6), (6, 0, 6), (7, None, None)],
    "daily_stock_by_place_type": [
        *((at(day), 10, 1, 1, 1) for day in range(10, 30)),
        (at(30), 10, 2, 1, 2),
        (at(30), 1106, 1, 1, 1),
        *((at(31), place_type, 1, 1, 1) for place_type in (0, 10, 1106)),
    ],
}

# Employee 1 works across midnight and exits at a different office. Employee 2 has a missing exit.
PRESENCE_TABLES = {
    "turnstile": [
        (1, 3, at(28, 6), 0),
        (1, 3, at(29, 23), 1),
        (1, 4, at(30, 1), 0),
        (2, 3, at(30), 1),
        (2, 3, at(30, 0, 30), 1),
        (2, 3, at(30, 0, 45), 0),
        (2, None, at(30, 22), 1),
    ],
    "operations": [
        (7, employee_id, 1004, at(30, hour))
        for employee_id, hour in [(1, 1), (1, 2), (1, 2), (9, 2)]
    ],
}
PRESENCE_RESULTS = {
    "presence_intervals": [
        (1, datetime(2023, 12, 20, tzinfo=UTC), at(28, 6), 3, "already_inside"),
        (1, at(29, 23), at(30, 1), 3, "complete"),
        (2, at(30), at(30, 0, 30), 3, "no_exit"),
        (2, at(30, 0, 30), at(30, 0, 45), 3, "complete"),
        (2, at(30, 22), at(31), 0, "still_inside"),
    ],
    "office_hourly_headcount": [
        (3, at(29, 23), 1, 1, HOUR),
        (3, at(30), 2, 2, HOUR + 900),
    ],
    "daily_timesheet": [
        (1, jan_date(29), HOUR, 1, HOUR, 1),
        (1, jan_date(30), HOUR, 1, 2 * HOUR, 2),
        (2, jan_date(30), 900, 1, 900, 1),
    ],
    "turnstile_sequence_faults": [
        (3, jan_date(28), 1, 0, 0, 0, 0),
        (3, jan_date(29), 1, 0, 0, 0, 0),
        (3, jan_date(30), 3, 1, 0, 0, 0),
        (4, jan_date(30), 1, 0, 0, 1, 0),
        (0, jan_date(30), 1, 0, 0, 0, 0),
    ],
    "operations_outside_presence": [
        (1, jan_date(30), 3, 2, 0),
        (9, jan_date(30), 1, 0, 1),
    ],
}

# Two items are handed off from employee 1 to employee 2, who is in the parent department.
WORKLOAD_TABLES = {
    "departments": [(10, 0), (11, 10), (12, 99)],
    "employees": [(1, 11), (2, 10)],
    "prod_types": [(1004, 2), (1007, 2)],
    "operations": [
        *[(7, 1, 1004, at(29, 8))] * 2,
        (7, 2, 1007, at(29, 9)),
        (8, 2, 1004, at(29, 10)),
        (8, 1, 1007, at(29, 10)),
        (0, 3, None, at(25)),
    ],
}
WORKLOAD_RESULTS = {
    "recent_operation_counts": [
        (1, 1004, 2, 2),
        (1, 1007, 2, 1),
        (2, 1004, 2, 1),
        (2, 1007, 2, 1),
    ],
    "top_operators_by_group": [
        (jan_date(22), 0, 1, 3, 0, 1, 1.0),
        (jan_date(29), 2, 1, 1, 11, 3, 0.6),
        (jan_date(29), 2, 2, 2, 10, 2, 0.4),
    ],
    "frequent_operation_sets": [
        ("1004", 1, 2, 1.0, 1.0),
        ("1007", 1, 2, 1.0, 1.0),
        ("1004,1007", 2, 2, 1.0, 1.0),
    ],
    "department_ancestors": [
        (10, 10, 0, True),
        (11, 11, 0, False),
        (11, 10, 1, True),
        (12, 12, 0, False),
        (12, 99, 1, False),
    ],
    "department_subtree_workload": [
        (10, 2, 2, 5, 2),
        (11, 1, 1, 3, 2),
        (12, 1, 0, 0, 0),
    ],
    "department_handoffs": [(11, 10, 2, 2, 1800.0)],
}

# In order: a true long shift, no events for days, an open shift, an exit a day late, and a break.
ALERT_TABLES = {
    "turnstile": [
        *[(1, 3, at(28, 6), 1), (1, 3, at(28, 23), 0)],
        (2, 3, at(27, 6), 1),
        (3, 3, at(30, 6), 1),
        *[(4, 3, at(26, 6), 1), (4, 3, at(27, 10), 0)],
        *[(5, 3, at(30, 5), 1), (5, 3, at(30, 12), 0), (5, 3, at(30, 13), 1)],
        (6, 3, at(30, 23), 0),
    ]
}
ALERT_RESULTS = {
    "long_shift_alert_outcomes": [(3, 4, 1, 2, 1)],
    "long_shifts_with_breaks": [(5, at(30, 5), at(30, 13), 18)],
}

CASES = {
    name: (tables, rows)
    for tables, results in (
        (ORDER_TABLES, ORDER_RESULTS),
        (ITEM_TABLES, ITEM_RESULTS),
        (PRESENCE_TABLES, PRESENCE_RESULTS),
        (WORKLOAD_TABLES, WORKLOAD_RESULTS),
        (ALERT_TABLES, ALERT_RESULTS),
    )
    for name, rows in results.items()
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(REPORTS[name](spark, write_tables(tmp_path, **tables)), expected)
