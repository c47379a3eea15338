from datetime import date, timedelta

import pytest

from eventmart.functions.times import (
    EPOCH,
    Ticks,
    hour_diff,
    instant,
    format_compact_timestamp,
    utc_day,
    week_start,
    within_lookback,
)
from tests.support import assert_same_rows, make_df, jan


def test_hours_and_days_use_utc_boundaries_regardless_of_session_timezone(
    spark, as_if_huge
):
    result_df = spark.range(1).select(
        hour_diff(jan(1, "10:59"), jan(1, "11:01")).alias("just_across"),
        hour_diff(jan(1, "10:00"), jan(1, "10:59")).alias("just_within"),
        hour_diff(EPOCH, EPOCH - timedelta(seconds=1)).alias("backwards"),
        utc_day(jan(7, "23:59")).alias("day"),
        week_start(jan(7, "23:59")).alias("monday"),
    )
    assert_same_rows(result_df, [(1, 0, -1, date(2024, 1, 7), date(2024, 1, 1))])


def test_lookback_window_bounds_are_inclusive(spark):
    timestamps = [jan(4, "23:59:59"), jan(5), jan(10), jan(10, "00:00:01"), None]
    events_df = make_df(spark, "dt timestamp", [(ts,) for ts in timestamps])
    assert_same_rows(
        events_df.filter(within_lookback(jan(10), 5)), [(jan(5),), (jan(10),)]
    )


def test_timestamp_parsing_defaults_to_utc_and_compact_format_round_trips():
    assert (
        instant("2024-01-05 03:00")
        == instant("2024-01-05T06:00+03:00")
        == jan(5, "03:00")
    )
    assert instant(format_compact_timestamp(jan(5, "03:04:05"))) == jan(5, "03:04:05")


def test_trailing_ticks_end_at_latest_tick_at_or_before_run_time():
    half_day = timedelta(hours=12)
    offset = timedelta(minutes=12)
    assert Ticks.trailing(jan(9), half_day, 2, offset).times == [
        jan(8, "00:12"),
        jan(8, "12:12"),
    ]
    assert Ticks.trailing(jan(9, "00:12"), half_day, 1, offset).times == [
        jan(9, "00:12")
    ]


def test_ticks_between_rejects_end_before_start():
    with pytest.raises(ValueError, match="positive"):
        Ticks.between(jan(9), jan(8), timedelta(hours=1))
