"""Reporting periods and backfill slices."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    floor,
    inline,
    isnotnull,
    lit,
    month,
    struct,
    when,
    year,
)

from cliplake.functions.times import timestamp_lit

log = logging.getLogger(__name__)

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a range such as ``2026-04-01..2026-04-30``, or a single date."""
        start, _, end = text.strip().partition("..")
        period = cls(date.fromisoformat(start), date.fromisoformat(end or start))
        if period.end < period.start:
            raise ValueError(f"{text} ends before it starts")
        return period

    def holds(self, timestamp: Column) -> Column:
        """Check whether ``timestamp`` is in the period, using a plain range filter to allow predicate pushdown."""
        lower_bound, upper_bound = (
            timestamp_lit(datetime.combine(day, time()))
            for day in (self.start, self.end + _ONE_DAY)
        )
        return (timestamp >= lower_bound) & (timestamp < upper_bound)


def get_reporting_periods(
    today: date, overrides: Mapping[str, str] | None = None
) -> dict[str, Period]:
    """Return the ``yesterday``, ``last_week`` (Monday to Sunday) and ``last_month`` periods.

    An override replaces a period's dates, or omits the period if set to ``skip``. An unparseable override is logged
    and the default period is used.
    """
    week_start = today - timedelta(days=today.weekday())
    last_month_end = today.replace(day=1) - _ONE_DAY
    periods = {
        "yesterday": Period(today - _ONE_DAY, today - _ONE_DAY),
        "last_week": Period(week_start - timedelta(weeks=1), week_start - _ONE_DAY),
        "last_month": Period(last_month_end.replace(day=1), last_month_end),
    }
    for name, override in (overrides or {}).items():
        if name not in periods:
            raise ValueError(f"there is no period called {name}")
        if override.strip().lower() == "skip":
            del periods[name]
            continue
        try:
            periods[name] = Period.parse(override)
        except ValueError as error:
            log.warning("keeping the automatic period for %s: %s", name, error)
    return periods


def assign_periods(
    df: DataFrame, timestamp_col: str, periods: Mapping[str, Period]
) -> DataFrame:
    """Emit each row once per period containing its timestamp, adding ``period``, ``start_date`` and ``end_date``."""
    predicates = {
        name: period.holds(col(timestamp_col)) for name, period in periods.items()
    }
    labels = array(
        *(
            when(predicates[name], struct(*map(lit, (name, period.start, period.end))))
            for name, period in periods.items()
        )
    ).cast("array<struct<period string, start_date date, end_date date>>")
    filtered_df = df.filter(reduce(or_, predicates.values(), lit(False)))
    return filtered_df.select(inline(labels), "*").filter(isnotnull("period"))


@dataclass(frozen=True)
class DateSlicer:
    """Split a date range into slices of ``days`` days, or calendar months if ``None``. The last is clipped at ``end``."""

    start: date
    end: date
    days: int | None = None

    def slices(self) -> dict[int, Period]:
        """Return the slices keyed by their 1-based slice number."""
        periods, start = {}, self.start
        while start <= self.end:
            next_start = (
                start + timedelta(self.days)
                if self.days
                else (start.replace(day=1) + 32 * _ONE_DAY).replace(day=1)
            )
            periods[len(periods) + 1] = Period(
                start, min(next_start - _ONE_DAY, self.end)
            )
            start = next_start
        return periods

    def number(self, day: Column) -> Column:
        """Return the number of the slice containing ``day``, or null if it is out of range."""
        if self.days:
            index = floor(datediff(day, lit(self.start)) / self.days).cast("int")
        else:
            index = (year(day) - self.start.year) * 12 + month(day) - self.start.month
        return when(day.between(self.start, self.end), index + 1)
