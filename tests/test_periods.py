"""Tests for reporting periods and the resumable backfill."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, raise_error, when

from cliplake.operators.periods import (
    Period,
    DateSlicer,
    assign_periods,
    get_reporting_periods,
)
from cliplake.plans.backfill import FailedSliceError, FeedHistory, backfill
from tests.support import table, values


def test_default_periods_across_year_boundary():
    assert {
        name: str(period)
        for name, period in get_reporting_periods(date(2027, 1, 4)).items()
    } == {
        "yesterday": "2027-01-03..2027-01-03",
        "last_week": "2026-12-28..2027-01-03",
        "last_month": "2026-12-01..2026-12-31",
    }


@pytest.mark.parametrize("invalid", ["soon", "2026-02-30", "2026-03-02..2026-03-01"])
def test_periods_can_be_overridden_or_skipped(invalid):
    overrides = {
        "yesterday": "SKIP",
        "last_week": "2026-01-01..2026-01-03",
        "last_month": invalid,
    }
    assert get_reporting_periods(date(2026, 5, 24), overrides) == {
        "last_week": Period(date(2026, 1, 1), date(2026, 1, 3)),
        "last_month": Period(date(2026, 4, 1), date(2026, 4, 30)),
    }


def test_rows_are_assigned_to_all_matching_periods_with_microsecond_precision(spark):
    timestamps = [
        datetime(2026, 5, 31, 23, 59, 59, 999_999),
        datetime(2026, 6, 1),
        None,
    ]
    df = table(spark, "at timestamp_ntz", *({"at": ts} for ts in timestamps))
    result_df = assign_periods(df, "at", get_reporting_periods(date(2026, 6, 1)))
    assert values(result_df, "period", "at") == [
        (name, timestamps[0]) for name in ("last_month", "last_week", "yesterday")
    ]
    assert assign_periods(df, "at", {}).isEmpty()


def test_monthly_slices_are_clipped_at_both_ends():
    slices = DateSlicer(date(2025, 12, 20), date(2026, 2, 3)).slices()
    assert list(map(str, slices.values())) == [
        "2025-12-20..2025-12-31",
        "2026-01-01..2026-01-31",
        "2026-02-01..2026-02-03",
    ]


@pytest.fixture
def history(spark):
    day_key_pairs = [
        (1, "a"),
        (2, "a"),
        (2, " "),
        (5, "b"),
        (7, "c"),
        (8, "d"),
        (None, "e"),
    ]
    rows = (
        {"day": day and date(2026, 1, day), "key": key} for day, key in day_key_pairs
    )
    slicer = DateSlicer(date(2026, 1, 1), date(2026, 1, 7), days=2)
    return FeedHistory(
        "library",
        table(spark, "day date, key string", *rows),
        col("day"),
        "key",
        slicer,
    )


def counts(slices_df):
    return values(slices_df, "slice_no", "records", "distinct_keys")


def test_dry_run_lists_slices_without_writing(store, history):
    assert values(backfill(store, [history], dry_run=True), "slice_no") == [1, 2, 3, 4]
    assert store.folder.names() == []


@pytest.mark.parametrize("slices_per_step", [1, 32])
def test_backfill_stops_and_resumes_at_failed_slice(store, history, slices_per_step):
    failing_key = when(dayofmonth("day") == 5, raise_error(lit("bad day"))).otherwise(
        col("key")
    )
    with store.change() as txn:
        txn.replace("source", history.rows)
    failing_history = replace(
        history, rows=store["source"].withColumn("key", failing_key)
    )
    with pytest.raises(FailedSliceError, match="library slice 3") as exc_info:
        backfill(store, [failing_history], slices_per_step=slices_per_step)
    assert "bad day" in str(exc_info.value.__cause__)
    assert counts(store["finished_slices"]) == [(1, 3, 1), (2, 0, 0)]
    folders_before_resume = store.current().folders("library")

    assert counts(backfill(store, [history])) == [
        (1, 3, 1),
        (2, 0, 0),
        (3, 1, 1),
        (4, 1, 1),
    ]
    assert store.current().folders("library", ["1"]) == folders_before_resume
    assert backfill(store, [history], dry_run=True).isEmpty()


def test_partial_slice_is_reprocessed_when_end_date_is_extended(store, history):
    backfill(store, [history])
    extended_history = replace(
        history, slicing=replace(history.slicing, end=date(2026, 1, 8))
    )
    assert counts(backfill(store, [extended_history]))[-2:] == [(3, 1, 1), (4, 2, 2)]
    assert store["library"].count() == 6
