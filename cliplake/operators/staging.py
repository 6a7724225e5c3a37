"""Staging table schemas and the transformations that conform parsed records to them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from cliplake import schemas
from cliplake.functions.numbers import MONEY_TYPE, RATE_TYPE, coalesce_decimal_zero
from cliplake.functions.text import is_not_blank

# Unique key of a video row. "library" sorts before "shop", which matches the feed precedence within a run.
VIDEO_ARRIVAL_KEYS = ("data_source", "arrival_id")

# A workbook contains both feeds, so sort by workbook first. workbook_no is null for rows from other sources.
VIDEO_ORDER = ("workbook_no", *VIDEO_ARRIVAL_KEYS)

# Lineage columns for rows ingested from a landed file.
SOURCE_COLUMNS = {"source_file": "string", "source_row": "int"}

VIDEO_FLAGS = ("sales_flag", "is_ai_video", "is_promote", "is_latest", "is_delete")

VIDEO_COLUMNS = {
    "run_at": "timestamp_ntz",
    "data_source": "string",
    "arrival_id": "bigint",
    "workbook_no": "bigint",
    **SOURCE_COLUMNS,
    "video_id": "string",
    "category_name": "string",
    "title_full": "string",
    "title_brief": "string",
    "cover_url": "string",
    "video_url": "string",
    "duration_seconds": "bigint",
    "published_at": "timestamp_ntz",
    "influencer_id": "bigint",
    "influencer_name": "string",
    "unique_id": "string",
    "avatar_url": "string",
    "region_code": "string",
    "follower_count_num": "bigint",
    **dict.fromkeys(VIDEO_FLAGS, "int"),
    "views_num": "bigint",
    "likes_num": "bigint",
    "comments_num": "bigint",
    "shares_num": "bigint",
    "engagement_rate_num": RATE_TYPE,
    "likes_per_views_num": RATE_TYPE,
    "interact_ratio_num": RATE_TYPE,
    "sales_count": "bigint",
    "total_sale_cnt_num": "bigint",
    "gmv_usd": MONEY_TYPE,
    "total_gmv_amt_usd": MONEY_TYPE,
    "total_gmv_amt_local": MONEY_TYPE,
    "total_gmv_amt_currency": "string",
    "video_products": schemas.PRODUCT_LIST,
    "category": "string",
    "confidence_score": "double",
    "tagging_method": "string",
}

HASHTAG_COLUMNS = {
    "run_at": "timestamp_ntz",
    "arrival_id": "bigint",
    **SOURCE_COLUMNS,
    "tag_id": "string",
    "tag_title": "string",
    "tag_title_brief": "string",
    "region_code": "string",
    "region_name": "string",
    "video_count_num": "bigint",
    "views_count_num": "bigint",
    "likes_count_num": "bigint",
    "comments_count_num": "bigint",
    "shares_count_num": "bigint",
    "favorites_count_num": "bigint",
}

# Loaded snapshot ids start at this offset to avoid colliding with any history the warehouse was seeded with.
FIRST_LOADED_SNAPSHOT_ID = 2**62


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with null and dropping extra ones."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def stage_videos(library_df: DataFrame, selling_df: DataFrame) -> DataFrame:
    """Union the normalized records of both video feeds. Columns missing from a feed are null."""
    return conform_to_schema(library_df, VIDEO_COLUMNS).unionByName(
        conform_to_schema(selling_df, VIDEO_COLUMNS)
    )


def stage_hashtags(hashtags_df: DataFrame) -> DataFrame:
    return conform_to_schema(hashtags_df, HASHTAG_COLUMNS)


def build_snapshot_rows(videos_df: DataFrame) -> DataFrame:
    """Build one metric snapshot per run and video id from staged rows, including invalid ones.

    Audience metrics come from the video's first row in the run. Sales metrics come from its first shop row, if any,
    because only the selling feed reports local revenue. The snapshot id is derived from the first row's arrival keys,
    so it is stable across reloads and does not depend on which runs are loaded together.
    """
    is_shop = col("data_source") == "shop"
    audience_cols = (
        "views_num",
        "likes_num",
        "comments_num",
        "shares_num",
        "likes_per_views_num",
        "engagement_rate_num",
    )
    sales_cols = (
        "interact_ratio_num",
        "total_sale_cnt_num",
        "total_gmv_amt_usd",
        "total_gmv_amt_local",
        "total_gmv_amt_currency",
    )
    snapshot_id = col("arrival_id") * 2 + is_shop.cast("int") + FIRST_LOADED_SNAPSHOT_ID
    snapshot_struct = struct(
        snapshot_id.alias("snapshot_id"), *audience_cols, "sales_count", "gmv_usd"
    )
    return (
        videos_df.filter(is_not_blank("video_id"))
        .groupBy("run_at", "video_id")
        .agg(
            min_by(snapshot_struct, struct(*VIDEO_ORDER)).alias("first"),
            min_by(struct(*sales_cols), when(is_shop, col("arrival_id"))).alias("shop"),
        )
        .select(
            "first.snapshot_id",
            "video_id",
            col("run_at").alias("snapshot_at"),
            *(f"first.{name}" for name in audience_cols),
            "shop.interact_ratio_num",
            coalesce("shop.total_sale_cnt_num", "first.sales_count").alias(
                "sales_count"
            ),
            coalesce("shop.total_gmv_amt_usd", "first.gmv_usd").alias("gmv_usd"),
            coalesce_decimal_zero("shop.total_gmv_amt_local").alias("gmv_local"),
            col("shop.total_gmv_amt_currency").alias("gmv_local_currency"),
        )
    )
