"""Epoch-based time arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3600, 86400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer column. The result is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains a timestamp."""
    return floor_div(F.unix_micros(time), seconds * MICROS_PER_SECOND)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_index(time, seconds) * seconds)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of day (0-23) for an offset in seconds from any midnight."""
    return floor_div(F.pmod(seconds, F.lit(DAY)), HOUR).cast("int")


def epoch_micros(moment: datetime) -> int:
    """Convert a ``datetime`` to microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a ``datetime`` to a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def format_interval(seconds: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{seconds} seconds"


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. It has no upper bound if ``end`` is None."""

    start: datetime
    end: datetime | None = None

    @classmethod
    def of_dates(cls, start_date: date, end_date: date) -> "TimeRange":
        """Create a range covering the full UTC days from ``start_date`` through ``end_date``."""
        return cls(
            datetime.combine(start_date, datetime.min.time(), UTC),
            datetime.combine(end_date, datetime.max.time(), UTC),
        )

    def dates(self) -> list[date]:
        """Return the UTC dates that overlap the range. Requires ``end`` to be set."""
        first_day, last_day = (
            epoch_micros(bound) // (DAY * MICROS_PER_SECOND)
            for bound in (self.start, self.end)
        )
        return [
            EPOCH.date() + timedelta(days=day) for day in range(first_day, last_day + 1)
        ]

    def extended(self, seconds: int) -> "TimeRange":
        """Return the range with its end, if any, extended by ``seconds``."""
        return (
            self
            if self.end is None
            else TimeRange(self.start, self.end + timedelta(seconds=seconds))
        )

    def holds(self, time: str = "window_start") -> Column:
        """Return a predicate that checks whether the ``time`` column is within the range."""
        at_or_after_start = F.col(time) >= timestamp_literal(self.start)
        return (
            at_or_after_start
            if self.end is None
            else at_or_after_start & (F.col(time) <= timestamp_literal(self.end))
        )
