"""Warehouse load queries: individual merges, end-to-end ingestion, summary tables and backfill."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cliplake.operators import (
    lexicon,
    merges,
    normalize,
    periods,
    products,
    quality,
    snapshots,
    staging,
)
from cliplake.plans import backfill, changes, collection, ingestion, views, warehouse
from cliplake.plans.staging import Retention
from cliplake.queries.common import (
    DEFAULT_AS_OF_DATE,
    open_tables,
    select_columns,
    create_scratch_store,
    create_scratch_warehouse,
)
from cliplake.queries.feeds import build_staged_videos
from cliplake.session import run_concurrently
from cliplake.sources.tables import Tables

_VIDEO_FEEDS = ("feed_videos", "feed_selling")

BACKFILL_SLICINGS = {
    "library": periods.DateSlicer(date(2026, 1, 1), date(2026, 5, 23), days=5),
    "selling": periods.DateSlicer(date(2025, 12, 1), date(2026, 5, 23)),
    "hashtags": periods.DateSlicer(date(2026, 2, 23), date(2026, 5, 24), days=7),
}


@contextmanager
def _open_scratch_load(
    spark: SparkSession, data_dir: str, *feeds: str
) -> Iterator[tuple[Tables, warehouse.WarehouseLoader]]:
    """Yield the input tables and a scratch warehouse loader covering all runs in the given feed tables."""
    tables = open_tables(spark, data_dir)
    with create_scratch_warehouse(spark, data_dir).change() as transaction:
        yield tables, warehouse.WarehouseLoader(
            transaction, collection.list_runs(*(tables[feed] for feed in feeds))
        )


def _load_gated_hashtags(tables: Tables) -> DataFrame:
    return quality.validate_staged_hashtags(
        normalize.normalize_hashtags(tables["feed_hashtags"])
    )


def merge_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs and return the region table, keeping the earliest record for each region."""
    with _open_scratch_load(spark, data_dir, "feed_hashtags") as (tables, loader):
        loader.regions(_load_gated_hashtags(tables))
    return select_columns(
        loader.change["regions"], "region_key region_code region_name first_run_at"
    )


def merge_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the creator table with each creator's follower tier and change type."""
    with _open_scratch_load(spark, data_dir, *_VIDEO_FEEDS, "feed_hashtags") as (
        tables,
        loader,
    ):
        loader.regions(_load_gated_hashtags(tables))
        loader.creators(quality.validate_staged_videos(build_staged_videos(tables)))
    return select_columns(
        loader.merged("creators"),
        "influencer_id unique_id display_name avatar_url follower_count_num follower_tier sales_flag region_id change",
    )


def merge_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the video table with each video's change type."""
    with _open_scratch_load(spark, data_dir, *_VIDEO_FEEDS) as (tables, loader):
        loader.videos(quality.validate_staged_videos(build_staged_videos(tables)))
    return select_columns(
        loader.merged("videos"),
        """video_id data_source title_full title_brief cover_url video_url influencer_id duration_seconds is_ai_video
        is_promote is_latest is_delete published_at change""",
    )


def merge_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the hashtag table with each hashtag's change type."""
    with _open_scratch_load(spark, data_dir, "feed_hashtags") as (tables, loader):
        loader.hashtags(_load_gated_hashtags(tables))
    return select_columns(
        loader.merged("hashtags"),
        """tag_id tag_title tag_title_brief region_id video_count_num views_count_num likes_count_num
        comments_count_num shares_count_num favorites_count_num avg_views_per_video competition_level change""",
    )


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the product catalogue."""
    with _open_scratch_load(spark, data_dir, "feed_selling") as (tables, loader):
        loader.products(tables["feed_selling"])
    return select_columns(
        loader.change["products"],
        """product_id product_name category_name real_price_num avg_price_local avg_price_currency avg_price_usd
        total_sale_cnt_num total_gmv_amt_local total_gmv_amt_usd last_fetched_at""",
    )


def merge_video_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the video-product links with each link's change type."""
    with _open_scratch_load(spark, data_dir, *_VIDEO_FEEDS) as (tables, loader):
        loader.videos(quality.validate_staged_videos(build_staged_videos(tables)))
        loader.video_products(tables["feed_selling"])
    return select_columns(
        loader.merged("video_products"),
        "video_id product_id position_in_video video_sale_cnt_num video_gmv_amt_usd video_gmv_amt_local change",
    )


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the videos from all runs with the lexicon and return the merged category table."""
    with _open_scratch_load(spark, data_dir, *_VIDEO_FEEDS) as (tables, loader):
        validated_df = quality.validate_staged_videos(
            build_staged_videos(tables, lexicon.Lexicon(tables["category_lexicon"]))
        )
        loader.videos(validated_df)
        loader.categories(validated_df)
    return loader.merged("video_categories").drop("last_run_at")


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one snapshot per run and known video to the history, and return the appended rows."""
    with _open_scratch_load(spark, data_dir, *_VIDEO_FEEDS) as (tables, loader):
        staged_df = build_staged_videos(tables)
        loader.videos(quality.validate_staged_videos(staged_df))
        appended_df = loader.snapshots(staging.build_snapshot_rows(staged_df))
    return select_columns(
        appended_df,
        """video_id snapshot_at views_num likes_num comments_num shares_num engagement_rate_num likes_per_views_num
        interact_ratio_num sales_count gmv_usd gmv_local gmv_local_currency""",
    )


def link_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing video-hashtag links extracted from captions, and return the new links."""
    return select_columns(
        warehouse.link_hashtags(create_scratch_warehouse(spark, data_dir)),
        "video_id tag_id tag_name",
    )


def latest_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 5, 10)
) -> DataFrame:
    """Return the latest snapshot for each video at or before ``as_of``."""
    metric_columns = "views_num likes_num comments_num shares_num engagement_rate_num sales_count gmv_usd".split()
    return snapshots.latest_snapshots(
        views.history_until(open_tables(spark, data_dir), as_of.date()),
        metric_columns,
        as_of,
    )


def video_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the video revenue summary table."""
    with create_scratch_warehouse(spark, data_dir).change() as transaction:
        warehouse.refresh_video_summary(transaction)
    return transaction["video_summary"].drop(*snapshots.RECENCY_ORDER)


def hashtag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the hashtag summary table."""
    with create_scratch_warehouse(spark, data_dir).change() as transaction:
        warehouse.refresh_hashtag_summary(transaction)
    return transaction["hashtag_summary"]


def ingest_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs and return the audit log."""
    store = create_scratch_warehouse(spark, data_dir)
    ingestion.ingest(store, collection.get_raw_feeds(open_tables(spark, data_dir)))
    return store["audit_log"].drop("duration_seconds", "files_read")


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs with the change log enabled and return the log, which excludes no-op updates."""
    store = changes.enable_change_log(create_scratch_warehouse(spark, data_dir))
    ingestion.ingest(store, collection.get_raw_feeds(open_tables(spark, data_dir)))
    return store[changes.CHANGE_LOG_TABLE]


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and rank products by video revenue within each category, with each product's top creator."""
    with _open_scratch_load(spark, data_dir, *_VIDEO_FEEDS) as (tables, loader):
        selling_df = tables["feed_selling"]
        videos_df = quality.validate_staged_videos(build_staged_videos(tables))
        run_concurrently(
            spark,
            partial(loader.videos, videos_df),
            partial(loader.products, selling_df),
        )
        loader.video_products(selling_df)
    return products.build_product_leaderboard(
        *(loader.change[name] for name in ("products", "video_products", "videos"))
    )


def collect_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feeds end to end and return the loaded videos with their category and summary metrics."""
    store = create_scratch_warehouse(spark, data_dir)
    raw_feeds = collection.get_raw_feeds(open_tables(spark, data_dir))
    ingestion.collect_and_load(
        create_scratch_store(spark, "batches"),
        store,
        raw_feeds,
        retention=Retention.KEEP_FOREVER,
    )
    run_counts_df = (
        merges.filter_loadable_videos(store["staged_videos"])
        .groupBy("video_id")
        .agg(count("*").alias("runs_loaded"))
    )
    return select_columns(
        run_counts_df.join(store["video_categories"], "video_id").join(
            store["video_summary"], "video_id"
        ),
        "video_id runs_loaded core_category latest_views latest_likes latest_sales latest_gmv_usd revenue_tier",
    )


def backfill_periods(
    spark: SparkSession,
    data_dir: str,
    slicers: Mapping[str, periods.DateSlicer] = BACKFILL_SLICINGS,
) -> DataFrame:
    """Run the backfill job and return the row count and distinct key count for each date slice."""
    histories = backfill.build_feed_histories(open_tables(spark, data_dir), slicers)
    return backfill.backfill(create_scratch_store(spark, "backfill"), histories)


def recent_period_videos(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = DEFAULT_AS_OF_DATE,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return videos published yesterday, last week and last month. Each period can be overridden or skipped."""
    reporting_periods = periods.get_reporting_periods(as_of_date, overrides)
    videos_df = periods.assign_periods(
        open_tables(spark, data_dir)["videos"], "published_at", reporting_periods
    )
    return select_columns(
        videos_df, "period video_id start_date end_date influencer_id published_at"
    )
