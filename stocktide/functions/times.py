"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(delta: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return delta // timedelta(microseconds=1)


def duration(delta: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{to_micros(delta)} microseconds"


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateFilter:
    """Filter for dates from ``first`` to ``last``, optionally restricted to ``listed``.

    Both bounds are inclusive. Omitting a bound leaves that side of the range unbounded.
    """

    first: date | None = None
    last: date | None = None
    listed: tuple[date, ...] | None = None

    @classmethod
    def only(cls, *days: date) -> DateFilter:
        """Create a filter that matches only the given dates."""
        return cls(min(days, default=None), max(days, default=None), days)

    @property
    def is_single(self) -> bool:
        """Whether the range is limited to a single date."""
        return self.first is not None and self.first == self.last

    def include(self, date_col: str) -> Column:
        """Return a predicate that applies this filter to ``date_col``."""
        condition = (
            F.lit(True)
            if self.listed is None
            else F.col(date_col).isin(list(self.listed))
        )
        if self.first:
            condition &= F.col(date_col) >= self.first
        if self.last:
            condition &= F.col(date_col) <= self.last
        return condition


@dataclass(frozen=True)
class MonthRange:
    """A range of ``count`` calendar months, ending with the month that contains ``last``."""

    last: date
    count: int

    @property
    def start(self) -> date:
        """The first day of the range (inclusive)."""
        return month_start(self.last, 1 - self.count)

    @property
    def end(self) -> date:
        """The first day after the range (exclusive upper bound)."""
        return month_start(self.last, 1)

    def with_year_before(self) -> MonthRange:
        """Return the range extended to include the preceding twelve months."""
        return MonthRange(self.last, self.count + 12)

    def include(self, month_col: str) -> Column:
        """Return whether the date in ``month_col`` is within the range."""
        return (F.col(month_col) >= self.start) & (F.col(month_col) < self.end)


def timestamp_literal(moment: date | datetime) -> Column:
    """Create a UTC timestamp literal."""
    return F.lit(as_utc(moment))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number, so that window frames can span calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def interval_start(timestamp: Column | str, window_size: timedelta) -> Column:
    """Return the start of the tumbling window containing a timestamp, aligned to UTC midnight."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_size)))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` measured in ``unit``, including fractions."""
    return micros_between(start, end) / to_micros(unit)
