"""A small synthetic warehouse dataset in which edge cases are common.

Values are drawn from narrow ranges, so ties are frequent. Each log has a hot key with a third of
its rows, one heavily duplicated row, nulls, zeros, and timestamps at or beyond every boundary. The
malformed state codes are invented for the tests.
"""

import random
from datetime import date, timedelta

from eventmart.functions.times import EPOCH
from eventmart.settings import EXTRACT_AS_OF
from tests.support import jan

HOT_ITEM = 2**53 + 1
HOT_EMPLOYEE = 1
STATE_CODES = [
    *["FTC", "FIS", "ABC", "FTD", "XXX"] * 3,
    *[
        "ftc",
        " FTC",
        "FIS ",
        "",
        " ",
        "NULL",
        "\\N",
        'a,"b"\\',
        "FTC\nx",
        "a\r\nb",
        "ＦＩＳ",
        "😀",
    ],
    "FTC" + "x" * 4000,
]

_SECOND = timedelta(seconds=1)
_EDGE_TIMES = [
    None,
    EPOCH,
    EPOCH - _SECOND,
    EXTRACT_AS_OF + timedelta(days=300),
    *(
        EXTRACT_AS_OF - timedelta(days=days) + _SECOND * offset
        for days in (0, 5, 14, 42)
        for offset in (-1, 0, 1)
    ),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def sample_skewed(hot_key, values):
        return hot_key if rng.random() < 1 / 3 else sample_nullable(values)

    def sample_item_id():
        return sample_skewed(HOT_ITEM, range(-1, 150))

    def sample_employee_id():
        return sample_skewed(HOT_EMPLOYEE, range(0, 60))

    def sample_timestamp(days=20):
        if rng.random() < 0.04:
            return rng.choice(_EDGE_TIMES)
        seconds = rng.choice([0, 0, 0, 1, 300, 601, 3599])
        return EXTRACT_AS_OF - timedelta(
            hours=rng.randrange(1, days * 24), seconds=-seconds
        )

    def generate_log(make_row, num_rows, repeated_row):
        rows = [make_row() for _ in range(num_rows)]
        rows += rng.sample(rows, num_rows // 10) + [repeated_row] * (num_rows // 6)
        rng.shuffle(rows)
        return rows

    def make_order_change():
        return (
            rng.choice([1, rng.randrange(300), rng.randrange(300)]),
            rng.randrange(5000),
            sample_skewed(HOT_ITEM, range(-1, 100)) if rng.random() < 0.4 else None,
            sample_nullable([18, 18, 18, 18, 4, 23, 27, 36, 1, 8, 14, 99, 0]),
            sample_timestamp(),
            sample_nullable(
                [EPOCH.date(), *(date(2024, 1, day) for day in (12, 14, 20, 30, 31))]
            ),
            sample_nullable([1] * 9 + [0]),
        )

    changes = generate_log(
        make_order_change, 1500, (1, 5000, HOT_ITEM, 18, jan(20), date(2024, 1, 25), 1)
    )
    first_row_by_key = {}
    prodtype_ids = [16021, 30001, 1004, 1204, 1007, 0, 9, 77]
    overnight_entries = [
        (employee_id, 1, jan(30, f"0{employee_id % 10}:30"), 1)
        for employee_id in range(60, 80)
    ]
    return {
        "order_details": [first_row_by_key.setdefault(row[:2], row) for row in changes],
        "item_locations": generate_log(
            lambda: (
                sample_item_id(),
                sample_nullable(range(14)),
                sample_timestamp(),
                sample_nullable([0, 0, 0, 1]),
            ),
            700,
            (HOT_ITEM, 3, jan(21), 0),
        )
        + [(900 + place_id, place_id, jan(2), 0) for place_id in range(14)]
        + [(950, place_id, jan(place_id - 19), 0) for place_id in range(20, 26)],
        "item_states": generate_log(
            lambda: (
                sample_item_id(),
                sample_nullable(STATE_CODES),
                sample_timestamp(),
            ),
            400,
            (None, None, None),
        ),
        "operations": generate_log(
            lambda: (
                sample_item_id(),
                sample_employee_id(),
                sample_nullable(prodtype_ids),
                sample_timestamp(16),
            ),
            1200,
            (HOT_ITEM, HOT_EMPLOYEE, 1004, jan(28)),
        ),
        "turnstile": generate_log(
            lambda: (
                sample_employee_id(),
                sample_nullable([0, 1, 2]),
                sample_timestamp(16),
                sample_nullable([0, 1] * 8 + [2]),
            ),
            1500,
            (65, 1, jan(30, "05:30"), 1),
        )
        + overnight_entries
        + [
            (employee_id, None, timestamp, 1)
            for employee_id, _, timestamp, _ in overnight_entries[::3]
        ]
        + [(employee_id, 1, jan(25, "08:00"), 1) for employee_id in range(60, 75)]
        + [(employee_id, 1, jan(25, "17:00"), 0) for employee_id in range(60, 75)]
        + [(77, 1, jan(30, "12:00"), 0), (77, 2, jan(30, "12:30"), 1)],
        "storage_places": [
            (place_id, sample_nullable([1106, 1107, 5, 5, 6, 6]))
            for place_id in range(12)
        ],
        "employees": [
            (employee_id, sample_nullable(range(14)))
            for employee_id in range(0, 80)
            if employee_id % 9
        ],
        "departments": [
            (0, 2),
            (1, None),
            (2, 1),
            (3, 2),
            (4, 3),
            (5, 4),
            (6, 0),
            (7, 7),
            (8, 99),
        ]
        + [(9, 10), (10, 11), (11, 9), (12, 9)],
        "prod_types": [
            (0, 4),
            (16021, 1),
            (30001, 1),
            (1004, 2),
            (1204, None),
            (9, 0),
            (55, 3),
        ],
    }
