"""Date and date range helpers. Dates are always in UTC, regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, month: int) -> Period:
        """Return the range covering a month given as YYYYMM."""
        first = date(*divmod(month, 100), 1)
        return cls(first, (first + timedelta(31)).replace(day=1) - timedelta(1))

    @classmethod
    def ending(cls, last: date, num_days: int) -> Period:
        """Return the range of `num_days` days up to and including `last`."""
        return cls(last - timedelta(num_days - 1), last)

    @classmethod
    def around(cls, day: date, before: int = 0, after: int = 0) -> Period:
        return cls(day - timedelta(before), day + timedelta(after))

    @property
    def days(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    @property
    def day_after(self) -> date:
        return self.last + timedelta(1)

    @property
    def months(self) -> list[int]:
        """The months that overlap this range, as YYYYMM."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return (
            [n // 12 * 100 + n % 12 + 1 for n in range(first, last + 1)]
            if self.days
            else []
        )

    def within(self, other: Period) -> Period:
        """Return the intersection of the two ranges."""
        return Period(max(self.first, other.first), min(self.last, other.last))

    def has_day(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)

    def has_instant(self, column: str) -> Column:
        """Build a range predicate on the raw timestamp column, so it can be pushed down to the Parquet scan."""
        timestamp = F.col(column)
        return (timestamp >= utc_midnight(self.first)) & (
            timestamp < utc_midnight(self.day_after)
        )

    def has_date_key(self, column: str) -> Column:
        return F.col(column).between(
            date_key(F.lit(self.first)), date_key(F.lit(self.last))
        )


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def utc_now() -> datetime:
    return datetime.now(UTC)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date. `to_date` would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hours_since(timestamp: Column | str, now: datetime) -> Column:
    return (F.unix_micros(F.lit(now)) - F.unix_micros(timestamp)) / MICROS_PER_HOUR


def date_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(column: str) -> Column:
    """Convert a YYYYMMDD integer key to a date; the inverse of `date_key`."""
    return F.expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )


def month_from_key(column: str) -> Column:
    """Extract the month of a `date_key` as a YYYYMM integer."""
    return F.expr(f"int({column} div 100)")


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def date_sequence(first: Column, last: Column) -> Column:
    """Return the array of dates from `first` to `last`, or null (no rows when exploded) if `first` > `last`."""
    return F.when(first <= last, F.sequence(first, last))
