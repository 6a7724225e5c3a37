"""Resumable backfill job that splits history into date slices and writes each slice once.

A backfill store contains one table per feed, partitioned by slice, and the ``finished_slices`` table.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from cliplake.functions.text import blank_as_null
from cliplake.functions.times import parse_feed_timestamp
from cliplake.operators.periods import Period, DateSlicer
from cliplake.sources.store import TableStore
from cliplake.sources.tables import Tables, create_local_table

log = logging.getLogger(__name__)

_SLICE_SCHEMA = "feed string, slice_no int, start_date date, end_date date"


class FailedSliceError(RuntimeError):
    """Raised when a slice cannot be written. All earlier slices have been committed."""


@dataclass(frozen=True)
class FeedHistory:
    """A feed's historical ``rows``, with their event date (``day``), entity ``key`` and slicing strategy."""

    feed: str
    rows: DataFrame
    day: Column
    key: str
    slicing: DateSlicer


def build_feed_histories(
    tables: Tables, slicers: Mapping[str, DateSlicer]
) -> list[FeedHistory]:
    """Build the history of each feed in ``slicers``. Videos use their publish date, hashtags their snapshot date."""
    publish_date = parse_feed_timestamp("publish_time").cast("date")
    sources = {
        "library": ("feed_videos", publish_date, "video_id"),
        "selling": ("feed_selling", publish_date, "video_id"),
        "hashtags": ("hashtag_trend_history", col("snapshot_date"), "tag_id"),
    }
    return [
        FeedHistory(feed, tables[table], date_col, key, slicers[feed])
        for feed, (table, date_col, key) in sources.items()
        if feed in slicers
    ]


def _slices_to_df(
    spark: SparkSession, slices: Mapping[str, Mapping[int, Period]]
) -> DataFrame:
    rows = [
        (feed, slice_no, period.start, period.end)
        for feed in slices
        for slice_no, period in slices[feed].items()
    ]
    return create_local_table(spark, rows, _SLICE_SCHEMA)


def _get_pending_slices(store: TableStore, history: FeedHistory) -> dict[int, Period]:
    finished = store.current().mark(f"slices of {history.feed}", {})
    slices = history.slicing.slices().items()
    return {
        slice_no: period
        for slice_no, period in slices
        if finished.get(str(slice_no)) != str(period)
    }


def backfill(
    store: TableStore,
    histories: Sequence[FeedHistory],
    *,
    slices_per_step: int = 32,
    dry_run: bool = False,
) -> DataFrame:
    """Write the pending slices in order, and return all finished slices with their counts.

    Each step scans a feed once, writes up to ``slices_per_step`` slices and marks them as finished in the same
    transaction. The job stops at the first failed slice and resumes from it on restart. A slice whose date range has
    changed, such as a truncated final slice, counts as pending. A dry run returns the pending slices without
    writing anything.
    """
    pending = {
        history.feed: _get_pending_slices(store, history) for history in histories
    }
    if dry_run:
        return _slices_to_df(store.spark, pending)
    for history in histories:
        slices = list(pending[history.feed].items())
        for offset in range(0, len(slices), slices_per_step):
            _write_with_bisection(
                store, history, slices[offset : offset + slices_per_step]
            )
    return store["finished_slices"]


def _write_with_bisection(
    store: TableStore, history: FeedHistory, slices: list[tuple[int, Period]]
) -> None:
    """Write slices in one step. On failure, retry each half so that slices before the failing one still commit."""
    try:
        _write_slices(store, history, dict(slices))
    except (PySparkException, Py4JJavaError) as error:
        if len(slices) == 1:
            raise FailedSliceError(
                f"{history.feed} slice {slices[0][0]} ({slices[0][1]}) failed"
            ) from error
        middle = len(slices) // 2
        _write_with_bisection(store, history, slices[:middle])
        _write_with_bisection(store, history, slices[middle:])


def _write_slices(
    store: TableStore, history: FeedHistory, slices: dict[int, Period]
) -> None:
    slice_col = col("slice_no")
    df = history.rows.withColumn(
        "slice_no", history.slicing.number(history.day)
    ).filter(slice_col.isin(*slices))
    partitions = [str(slice_no) for slice_no in slices]
    with store.change() as change:
        # Each task writes its own rows for every slice, which avoids a shuffle and stragglers on large slices.
        change.replace_partitions(history.feed, df, slice_col, clear=partitions)
        counts = (
            change.read(history.feed, partitions)
            .groupBy("slice_no")
            .agg(
                count("*").alias("records"),
                count_distinct(blank_as_null(history.key)).alias("distinct_keys"),
            )
        )
        slice_df = _slices_to_df(store.spark, {history.feed: slices})
        finished = (
            slice_df.join(counts, "slice_no", "left")
            .fillna(0)
            .select(*slice_df.columns, "records", "distinct_keys")
        )
        if "finished_slices" in change:
            is_rewritten = (col("feed") == history.feed) & slice_col.isin(*slices)
            finished = (
                change["finished_slices"].filter(~is_rewritten).unionByName(finished)
            )
        change.replace("finished_slices", finished)
        mark = f"slices of {history.feed}"
        change.set_mark(
            mark,
            change.mark(mark, {})
            | dict(zip(partitions, map(str, slices.values()), strict=True)),
        )
    log.info("backfilled %s slices %s", history.feed, ", ".join(partitions))
