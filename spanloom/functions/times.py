"""Timestamps, time buckets and periods. All arithmetic uses epoch values, so it is independent of the session time zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
    unix_micros,
)

from spanloom.functions.fields import Field, field
from spanloom.functions.numbers import floor_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=UTC)) - _EPOCH
    return value // timedelta(microseconds=1)


def to_nanoseconds(value: datetime | timedelta) -> int:
    """Like `to_micros`, but return nanoseconds."""
    return to_micros(value) * 1000


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration) // 1000} milliseconds"


def from_nanos(epoch_ns: Field) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return timestamp_micros(floor_divide(field(epoch_ns), 1000))


def to_nanos(ts: Field) -> Column:
    """Convert a timestamp to epoch nanoseconds, or null on 64-bit overflow (outside the years 1677 to 2262)."""
    return try_multiply(unix_micros(field(ts)), lit(1000))


def to_nanos_string(ts: Field) -> Column:
    """Convert a timestamp to a string of epoch nanoseconds, without overflowing for any year."""
    return (unix_micros(field(ts)).cast("decimal(19,0)") * 1000).cast("string")


def bucket_start(width: timedelta, ts: Field = "ts") -> Column:
    """Return the start of the epoch-aligned, half-open bucket containing `ts`."""
    if width <= timedelta(0):
        raise ValueError(f"a bucket needs a positive width, not {width}")
    epoch_micros = unix_micros(field(ts))
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(width)))


def utc_date(ts: Field = "ts") -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor_divide(unix_micros(field(ts)), to_micros(DAY)).cast("int")
    )


def arrived_within(limit: timedelta) -> Column:
    """Check whether a row's event time is within `limit` of its arrival time, in either direction."""
    return F.abs(unix_micros("received_at") - unix_micros("ts")) <= to_micros(limit)


def is_behind(limit: timedelta, latest: Column) -> Column:
    """Check whether a row arrived at least `limit` before the timestamp `latest`."""
    return unix_micros("received_at") <= unix_micros(latest) - to_micros(limit)


@dataclass(frozen=True)
class Period:
    """A time range from `start` (inclusive) to `end` (exclusive). Omit either to leave that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of_day(cls, day: date) -> "Period":
        """Return the period covering one UTC day."""
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        return cls(midnight, midnight + DAY)

    def holds(self, ts: Field = "ts") -> Column:
        """Check whether a timestamp falls within the period."""
        return self._bounds(field(ts), lambda bound: bound)

    def holds_nanos(self, ts_ns: Field = "ts_ns") -> Column:
        """Check whether a time in epoch nanoseconds falls within the period."""
        start_filter = (
            lit(True)
            if self.start is None
            else field(ts_ns) >= to_nanoseconds(self.start)
        )
        return (
            start_filter
            if self.end is None
            else start_filter & (field(ts_ns) < to_nanoseconds(self.end))
        )

    def touches(self, day: Field) -> Column:
        """Check whether a UTC date overlaps the period. Used for date partition pruning."""
        return self._bounds(field(day), utc_date)

    def _bounds(self, value: Column, convert: Callable[[Column], Column]) -> Column:
        in_range = lit(True)
        if self.start is not None:
            in_range &= value >= convert(timestamp_micros(lit(to_micros(self.start))))
        if self.end is not None:
            in_range &= value <= convert(timestamp_micros(lit(to_micros(self.end) - 1)))
        return in_range


ALL_TIME = Period()
