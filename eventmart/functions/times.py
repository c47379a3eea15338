"""Date and time arithmetic in UTC, independent of the session time zone.

The logs represent missing timestamps and dates as either null or the Unix epoch.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

Time = Column | str | datetime


def instant(value: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are treated as UTC."""
    ts = datetime.fromisoformat(value) if isinstance(value, str) else value
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def format_compact_timestamp(ts: datetime) -> str:
    """Format a timestamp as a compact ISO string that is sortable and safe in file names."""
    return f"{instant(ts):%Y%m%dT%H%M%SZ}"


def to_time_column(ts: Time) -> Column:
    """Convert a column, column name or datetime literal to a Column."""
    if isinstance(ts, datetime):
        return lit(instant(ts))
    return col(ts) if isinstance(ts, str) else ts


def add_duration(ts: Time, duration: timedelta) -> Column:
    """Add an exact duration. Interval arithmetic would be affected by session time zone DST."""
    return timestamp_micros(
        unix_micros(to_time_column(ts)) + duration // timedelta(microseconds=1)
    )


def epoch_period(ts: Time, period_seconds: int) -> Column:
    """Return the number of whole periods since the epoch."""
    return floor(unix_seconds(to_time_column(ts)) / period_seconds)


def epoch_hour(ts: Time) -> Column:
    """Return the number of whole hours since the epoch."""
    return epoch_period(ts, HOUR_SECONDS)


def hour_of_day(ts: Time) -> Column:
    """Return the UTC hour of day (0-23)."""
    return pmod(epoch_hour(ts), lit(24))


def utc_day(ts: Time) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_period(ts, DAY_SECONDS).cast("int"))


def week_start(ts: Time) -> Column:
    """Return the Monday on or before the UTC date."""
    return trunc(utc_day(ts), "week")


def hour_diff(start: Time, end: Time) -> Column:
    """Count hour boundaries crossed rather than hours elapsed: 10:59 to 11:01 is 1."""
    return epoch_hour(end) - epoch_hour(start)


def seconds_between(start: Time, end: Time) -> Column:
    """Return the number of seconds from `start` to `end`."""
    return unix_seconds(to_time_column(end)) - unix_seconds(to_time_column(start))


def periods_spanned(start: Time, end: Time, period_seconds: int) -> Column:
    """Return the start (epoch seconds) of each period overlapping a non-empty `[start, end)`."""
    first_start = epoch_period(start, period_seconds) * period_seconds
    return sequence(
        first_start, unix_seconds(to_time_column(end)) - 1, lit(period_seconds)
    )


def time_is_set(ts: Time) -> Column:
    """Return whether a timestamp is after the epoch, the sentinel for a missing value."""
    return to_time_column(ts) > lit(EPOCH)


def date_is_set(date_col: str) -> Column:
    """Return whether a date is after the epoch, the sentinel for a missing value."""
    return col(date_col) > lit(EPOCH.date())


def is_at_or_before(as_of: Time, time_col: str = "dt") -> Column:
    """Return whether the row's timestamp is set and no later than `as_of`."""
    return time_is_set(time_col) & (col(time_col) <= to_time_column(as_of))


def within_lookback(as_of: Time, days: int, time_col: str = "dt") -> Column:
    """Return whether the row is in the inclusive lookback window `[as_of - days, as_of]`."""
    return col(time_col).between(
        add_duration(as_of, timedelta(days=-days)), to_time_column(as_of)
    )


@dataclass(frozen=True)
class Ticks:
    """Evenly spaced snapshot times at which a log is evaluated, indexed from 0."""

    first: datetime
    step: timedelta = timedelta(hours=1)
    count: int = 1

    def __post_init__(self) -> None:
        if self.count < 1 or self.step <= timedelta(0):
            raise ValueError(f"ticks need a positive step and count: {self}")

    @classmethod
    def between(cls, start: datetime, end: datetime, step: timedelta) -> "Ticks":
        """Create ticks every `step` from `start` to `end`, inclusive."""
        return cls(instant(start), step, (instant(end) - instant(start)) // step + 1)

    @classmethod
    def trailing(
        cls,
        as_of: datetime,
        step: timedelta,
        count: int,
        offset: timedelta = timedelta(0),
    ) -> "Ticks":
        """Create the last `count` ticks up to `as_of`, at multiples of `step` plus `offset`."""
        last_tick = instant(as_of) - (instant(as_of) - EPOCH - offset) % step
        return cls(last_tick - step * (count - 1), step, count)

    @property
    def times(self) -> list[datetime]:
        """All tick timestamps in ascending order."""
        return [self.first + self.step * i for i in range(self.count)]

    @property
    def last(self) -> datetime:
        """The timestamp of the last tick."""
        return self.first + self.step * (self.count - 1)

    def any_within_lookback(self, days: int, time_col: str = "dt") -> Column:
        """Return whether the row is between `days` days before the first tick and the last tick."""
        return col(time_col).between(self.first - timedelta(days=days), self.last)

    def first_seeing(self, ts: Time) -> Column:
        """Return the index of the first tick at or after `ts`."""
        tick_index = ceil(seconds_between(self.first, ts) / self.step.total_seconds())
        return greatest(tick_index, lit(0)).cast("int")

    def time_of(self, index_col: str) -> Column:
        """Return the timestamp for the tick index in `index_col`."""
        elapsed_seconds = col(index_col).cast("long") * int(self.step.total_seconds())
        return timestamp_seconds(
            unix_seconds(to_time_column(self.first)) + elapsed_seconds
        )


def daily_ticks(as_of: datetime, days: int) -> Ticks:
    """Return ticks for the last `days` UTC midnights up to `as_of`."""
    return Ticks.trailing(as_of, timedelta(days=1), days)
