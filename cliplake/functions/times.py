"""Timestamp helpers. All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    get,
    lit,
    regexp_extract,
    translate,
    when,
)

from cliplake.functions.text import empty_as_null

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DASHED_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}"
_SLASHED_DATE_PATTERN = _YEAR_PATTERN + "/[0-9]{1,2}/[0-9]{1,2}"
_TIME_PATTERN = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_FRACTIONAL_SECONDS_PATTERN = r"\.[0-9]{1,6}"
_FEED_TIMESTAMP_PATTERN = rf"(?U)^\s*+({_DASHED_DATE_PATTERN}(?: {_TIME_PATTERN}(?:{_FRACTIONAL_SECONDS_PATTERN})?)?|{_SLASHED_DATE_PATTERN}(?: {_TIME_PATTERN})?)\s*+\z"


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the client's local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_feed_timestamp(text: Column | str) -> Column:
    """Parse a dash- or slash-separated date with an optional time. Returns null for other formats and invalid dates."""
    return translate(
        empty_as_null(regexp_extract(text, _FEED_TIMESTAMP_PATTERN, 1)), "/", "-"
    ).try_cast("timestamp_ntz")


def parse_workbook_timestamp(text: Column) -> Column:
    """Parse a workbook timestamp (``yyyy-M-d H:m:s``, separated by ``T`` or a space). Returns null on invalid input."""
    return when(
        text.rlike(rf"^{_DASHED_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"), text
    ).try_cast("timestamp_ntz")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def day_name(day_index: Column | str) -> Column:
    return coalesce(get(lit(list(DAY_NAMES)), day_index), lit("Unknown"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed whole hours, truncated toward zero."""
    return (end - start).cast("interval hour").cast("bigint")


def run_id_column(column_name: str) -> Column:
    """Format a timestamp column as a run ID such as ``2026-05-24T120000``, which is path-safe and sorts by time."""
    return translate(col(column_name).cast("string"), " :", "T")


def format_run_id(run_at: datetime) -> str:
    """Format a Python datetime as a run ID, matching :func:`run_id_column`."""
    return (
        f"{run_at.isoformat(timespec='seconds').replace(':', '')}.{run_at:%f}".rstrip(
            "0"
        ).rstrip(".")
    )


def is_in_runs(run_at: Column, run_ids: list[str]) -> Column:
    """Return true where the timestamp matches one of the run IDs. Supports predicate pushdown."""
    return (
        run_at.isin(
            [timestamp_lit(datetime.fromisoformat(run_id)) for run_id in run_ids]
        )
        if run_ids
        else lit(False)
    )
