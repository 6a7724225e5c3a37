"""Aggregations over the snapshot history. It is the largest table, so it is always aggregated before a join."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from cliplake.functions import scales
from cliplake.functions.numbers import coalesce_zero
from cliplake.functions.times import timestamp_lit

RECENCY_ORDER = ("snapshot_at", "snapshot_id")

SUMMARY_METRIC_ALIASES = {
    "views_num": "latest_views",
    "likes_num": "latest_likes",
    "sales_count": "latest_sales",
    "gmv_usd": "latest_gmv_usd",
    "gmv_local": "latest_gmv_local",
    "gmv_local_currency": "latest_gmv_currency",
}

DAILY_TOTAL_ALIASES = {
    "views_num": "total_views",
    "likes_num": "total_likes",
    "comments_num": "total_comments",
    "shares_num": "total_shares",
}


def latest_snapshots(
    history_df: DataFrame, metric_cols: Sequence[str], as_of: datetime | None = None
) -> DataFrame:
    """Return the timestamp, id and ``metric_cols`` of each video's latest snapshot, up to ``as_of`` if given.

    All values come from the same row: nulls are never filled from older snapshots. The result has the same layout as
    the history, so new snapshots can be merged in incrementally without rescanning the history.
    """
    if as_of is not None:
        history_df = history_df.filter(col("snapshot_at") <= timestamp_lit(as_of))
    latest_df = history_df.groupBy("video_id").agg(
        F.max(struct(*RECENCY_ORDER, *metric_cols)).alias("newest")
    )
    return latest_df.select(
        "video_id",
        *(f"newest.{name}" for name in ("snapshot_id", "snapshot_at", *metric_cols)),
    )


def video_summary(videos_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the latest audience and revenue metrics, plus a revenue tier, for each video with a row in ``latest_df``."""
    return (
        videos_df.select("video_id", "influencer_id")
        .join(
            latest_df.select("video_id", *RECENCY_ORDER, *SUMMARY_METRIC_ALIASES),
            "video_id",
        )
        .withColumnsRenamed(SUMMARY_METRIC_ALIASES)
        .withColumn(
            "revenue_tier", scales.SUMMARY_REVENUE_TIERS.label(col("latest_gmv_usd"))
        )
    )


def compute_creator_daily_totals(
    history_df: DataFrame, videos_df: DataFrame
) -> DataFrame:
    """Sum the four counters over all snapshots per creator and day, and add ``snapshot_count``.

    Counters are cumulative, so a video loaded twice in one day is counted twice in the totals. ``closing_views``
    includes only each video's last snapshot of the day.
    """
    video_daily_df = history_df.groupBy(
        "video_id", col("snapshot_at").cast("date").alias("snap_date")
    ).agg(
        *(
            F.sum(coalesce_zero(counter)).alias(alias)
            for counter, alias in DAILY_TOTAL_ALIASES.items()
        ),
        count("*").alias("snapshot_count"),
        coalesce_zero(max_by("views_num", struct(*RECENCY_ORDER))).alias(
            "closing_views"
        ),
    )
    return combine_daily_totals(
        video_daily_df.join(
            videos_df.select("video_id", "influencer_id"), "video_id"
        ).drop("video_id")
    )


def combine_daily_totals(partial_totals_df: DataFrame) -> DataFrame:
    """Sum partial daily totals into one row per creator and day."""
    keys = ("influencer_id", "snap_date")
    sums = (
        F.sum(name).alias(name)
        for name in partial_totals_df.columns
        if name not in keys
    )
    return partial_totals_df.groupBy(*keys).agg(*sums)
