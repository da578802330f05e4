"""Report periods: previous week, previous month, custom ranges, day counts.

The same rules exist twice: as plain Python for parameters chosen on the
driver, and as Column expressions for a table of requested runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    @property
    def days(self) -> int:
        """Calendar days in the period, both ends included."""
        return (self.end - self.start).days + 1

    @property
    def legacy_days(self) -> int | None:
        """Day-of-month difference plus one, as older reports divided by.

        It is wrong across a month boundary (it can be zero or negative); kept
        only to reconcile with reports produced that way.  Null when zero.
        """
        value = self.end.day - self.start.day + 1
        return value or None


def previous_week(as_of: date) -> Period:
    """The last complete Monday-to-Sunday week before ``as_of``'s week."""
    monday = as_of - timedelta(days=as_of.weekday())
    return Period(monday - timedelta(days=7), monday - timedelta(days=1))


def previous_month(as_of: date) -> Period:
    """The calendar month before ``as_of``'s month."""
    first = as_of.replace(day=1)
    last_prev = first - timedelta(days=1)
    return Period(last_prev.replace(day=1), last_prev)


def custom_period(date_from: str, date_to: str) -> Period:
    """Parse ``year-month-day`` bounds; month and day may have one or two digits."""
    return Period(_parse_ymd(date_from), _parse_ymd(date_to))


def _parse_ymd(text: str) -> date:
    parts = text.strip().split("-")
    if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4:
        raise ValueError(f"not a year-month-day date: {text!r}")
    if not (1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2):
        raise ValueError(f"not a year-month-day date: {text!r}")
    return date(int(parts[0]), int(parts[1]), int(parts[2]))


def resolve_period(mode: str | None, as_of: date, date_from: str | None = None, date_to: str | None = None) -> Period:
    """``W`` previous week, ``M`` previous month, anything else a custom range."""
    if mode == "W":
        return previous_week(as_of)
    if mode == "M":
        return previous_month(as_of)
    if date_from is None or date_to is None:
        raise ValueError("a custom period needs both bounds")
    return custom_period(date_from, date_to)


# Column forms ---------------------------------------------------------------

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def previous_week_start(as_of: Column) -> Column:
    return F.date_sub(F.trunc(as_of, "week"), 7)


def previous_month_start(as_of: Column) -> Column:
    return F.add_months(F.trunc(as_of, "month"), -1)


def previous_month_end(as_of: Column) -> Column:
    return F.date_sub(F.trunc(as_of, "month"), 1)


def parse_ymd(text: Column) -> Column:
    """A ``year-month-day`` string as a date, null when it does not parse."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_YMD), F.try_to_date(trimmed, "y-M-d"))


def day_count(start: Column, end: Column) -> Column:
    return F.datediff(end, start) + 1


def legacy_day_count(start: Column, end: Column) -> Column:
    value = F.dayofmonth(end) - F.dayofmonth(start) + 1
    return F.when(value != 0, value)
