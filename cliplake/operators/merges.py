"""Upsert definitions for loading validated feed rows into each warehouse table.

Each ``merge_*`` function accepts rows from any number of runs. ``first_run_at`` records the run that inserted a row,
so downstream steps can tell which rows existed as of a given run. ``last_run_at`` records the latest run merged, so
backfilling a missed run cannot restore stale values. With ``sparse`` (e.g. for spreadsheets with missing columns),
nulls do not overwrite stored values.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    substring,
    when,
)

from cliplake.functions import scales
from cliplake.functions.text import (
    blank_as_null,
    empty_as_null,
    is_not_blank,
    null_as_empty,
)
from cliplake.operators.normalize import hashtag_reach_columns
from cliplake.operators.skew import skew_aware_join
from cliplake.operators.staging import VIDEO_ARRIVAL_KEYS, VIDEO_FLAGS, VIDEO_ORDER
from cliplake.operators.upsert import Merge, MergePolicy

VIDEO_BRIEF_LENGTH = 255
HASHTAG_BRIEF_LENGTH = 100

_VIDEO_ORDER = ("run_at", *VIDEO_ORDER)
_HASHTAG_ORDER = ("run_at", "arrival_id")
_ITEM_ORDER = ("run_at", "arrival_id", "position")
_run_merge_policy = partial(MergePolicy, stamp="last_run_at")

REGIONS_POLICY = _run_merge_policy(
    ("region_key",), _HASHTAG_ORDER, keep=("region_code", "region_name", "first_run_at")
)
CREATORS_POLICY = _run_merge_policy(
    ("influencer_id",),
    _VIDEO_ORDER,
    overwrite=("display_name", "follower_count_num", "sales_flag"),
    overwrite_if_present=("avatar_url",),
    keep=("unique_id", "region_id", "first_run_at"),
)
VIDEOS_POLICY = _run_merge_policy(
    ("video_id",),
    _VIDEO_ORDER,
    overwrite=(
        "data_source",
        "title_full",
        "title_brief",
        "cover_url",
        "video_url",
        "duration_seconds",
        "is_ai_video",
        "is_promote",
        "is_latest",
    ),
    keep=("influencer_id", "published_at", "is_delete", "first_run_at"),
)
HASHTAGS_POLICY = _run_merge_policy(
    ("tag_id",),
    _HASHTAG_ORDER,
    overwrite=(
        "tag_title",
        "tag_title_brief",
        "video_count_num",
        "views_count_num",
        "likes_count_num",
    ),
    keep=(
        "comments_count_num",
        "shares_count_num",
        "favorites_count_num",
        "region_id",
        "first_run_at",
    ),
)
PRODUCTS_POLICY = _run_merge_policy(
    ("product_id",),
    _ITEM_ORDER,
    overwrite=(
        "product_name",
        "avg_price_usd",
        "total_sale_cnt_num",
        "total_gmv_amt_local",
        "total_gmv_amt_usd",
        "last_fetched_at",
    ),
    keep=(
        "category_name",
        "cover_url",
        "real_price_num",
        "avg_price_local",
        "avg_price_currency",
    ),
)
VIDEO_PRODUCTS_POLICY = _run_merge_policy(
    ("video_id", "product_id"),
    _ITEM_ORDER,
    overwrite=("video_sale_cnt_num", "video_gmv_amt_usd"),
    keep=("position_in_video", "video_gmv_amt_local"),
)
CATEGORIES_POLICY = _run_merge_policy(
    ("video_id",),
    ("run_at",),
    overwrite=("core_category", "confidence_score", "tagging_method", "model_version"),
)


def _truncate_title(column: str, max_length: int) -> Column:
    """Truncate a title to the target column's width. Null or empty titles return null."""
    return substring(empty_as_null(column), 1, max_length)


def filter_loadable_videos(validated_videos: DataFrame) -> DataFrame:
    """Keep the rows that passed validation and have a creator id. Only these upsert a video and its creator."""
    return validated_videos.filter(col("is_valid") & (col("influencer_id") > 0))


def merge_regions(hashtags: DataFrame) -> Merge:
    """Insert new regions from valid hashtag rows. Codes are case-insensitive, and existing regions never change."""
    source = hashtags.filter(col("is_valid") & is_not_blank("region_code")).withColumns(
        {
            "region_key": lower("region_code"),
            "region_name": coalesce(blank_as_null("region_name"), "region_code"),
            "first_run_at": col("run_at"),
        }
    )
    return Merge(source, REGIONS_POLICY)


def merge_creators(
    videos: DataFrame, known_regions: DataFrame, sparse: bool = False
) -> Merge:
    """Upsert creator names, follower counts and avatars from valid video rows. Handle and region are insert-only.

    ``known_regions`` has ``region_key`` and ``known_from``, which is null for a pre-existing region.
    """
    loadable_videos = filter_loadable_videos(videos).withColumn(
        "region_key", lower("region_code")
    )
    regions = known_regions.withColumn("region_id", col("region_key"))
    source = skew_aware_join(
        loadable_videos, regions, "region_key", "left", spread_by=VIDEO_ARRIVAL_KEYS
    ).withColumns(
        {
            "display_name": blank_as_null("influencer_name"),
            "unique_id": coalesce(
                blank_as_null("unique_id"), concat(lit("unknown_"), "influencer_id")
            ),
            "avatar_url": blank_as_null("avatar_url"),
            "region_id": when(_is_known_by("run_at"), col("region_id")),
            "first_run_at": col("run_at"),
        }
    )
    fallbacks = {"display_name": lit("Unknown"), "sales_flag": lit(0)}
    derived_columns = {
        "follower_tier": scales.FOLLOWER_TIERS.label(col("follower_count_num"))
    }
    return Merge(source, CREATORS_POLICY.for_source(sparse), fallbacks, derived_columns)


def merge_videos(videos: DataFrame, sparse: bool = False) -> Merge:
    """Upsert video titles, URLs, duration and flags. Creator, publication time and ``is_delete`` are insert-only."""
    source = filter_loadable_videos(videos).withColumns(
        {
            "title_brief": _truncate_title("title_brief", VIDEO_BRIEF_LENGTH),
            "first_run_at": col("run_at"),
        }
    )
    fallbacks = {
        "title_brief": null_as_empty(_truncate_title("title_full", VIDEO_BRIEF_LENGTH))
    }
    return Merge(
        source,
        VIDEOS_POLICY.for_source(sparse),
        fallbacks | dict.fromkeys(VIDEO_FLAGS, lit(0)),
    )


def merge_hashtags(hashtags: DataFrame, sparse: bool = False) -> Merge:
    """Upsert hashtag titles and video, view and like counts. The other counts and the region are insert-only."""
    source = hashtags.filter("is_valid").withColumns(
        {
            "tag_title_brief": _truncate_title("tag_title_brief", HASHTAG_BRIEF_LENGTH),
            "region_id": lower(blank_as_null("region_code")),
            "first_run_at": col("run_at"),
        }
    )
    fallbacks = {"tag_title_brief": _truncate_title("tag_title", HASHTAG_BRIEF_LENGTH)}
    return Merge(
        source, HASHTAGS_POLICY.for_source(sparse), fallbacks, hashtag_reach_columns()
    )


def merge_products(items: DataFrame) -> Merge:
    """Upsert the product catalogue from product items, whether or not their videos were loaded."""
    return Merge(items.withColumn("last_fetched_at", col("run_at")), PRODUCTS_POLICY)


def _is_known_by(time_column: str) -> Column:
    return isnull("known_from") | (col("known_from") <= col(time_column))


def filter_to_known_videos(
    df: DataFrame, known_videos: DataFrame, time_column: str = "run_at"
) -> DataFrame:
    """Keep the rows whose video existed as of ``time_column``. Expects at most one row per video and run.

    ``known_videos`` has ``video_id`` and ``known_from``, which is null for a pre-existing video.
    """
    return (
        df.join(known_videos, "video_id")
        .filter(_is_known_by(time_column))
        .select(*df.columns)
    )


def merge_video_products(items: DataFrame, known_videos: DataFrame) -> Merge:
    """Upsert links between known videos and the products they sell. Links are never deleted."""
    known_video_items = skew_aware_join(
        items, known_videos, "video_id", spread_by=["arrival_id"]
    ).filter(_is_known_by("run_at"))
    return Merge(
        known_video_items.withColumn("position_in_video", col("position")),
        VIDEO_PRODUCTS_POLICY,
    )


def merge_categories(tags: DataFrame, known_videos: DataFrame) -> Merge:
    """Upsert each known video's category from its latest tagged row."""
    return Merge(filter_to_known_videos(tags, known_videos), CATEGORIES_POLICY)


def extract_product_links(videos: DataFrame) -> DataFrame:
    """Explode ``videos.product_ids`` into distinct video-product links, keeping each product's first position."""
    exploded = videos.select(
        "video_id", posexplode("product_ids").alias("index", "product_id")
    ).dropna()
    return exploded.groupBy("video_id", "product_id").agg(
        (F.min("index") + 1).alias("position_in_video")
    )


def extract_categories(videos: DataFrame) -> DataFrame:
    """Project videos with a non-null ``core_category`` onto the category table's schema."""
    return videos.filter(isnotnull("core_category")).select(
        "video_id",
        "core_category",
        lit(None).cast("double").alias("confidence_score"),
        "tagging_method",
        lit(None).cast("string").alias("model_version"),
    )
