"""Normalize raw feed records into flat, typed rows.

Each normalizer is a single projection with no filtering or shuffle, so Spark can prune the parsing of any
column that is unused downstream. Missing strings default to empty and unparseable numbers default to 0.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, size, transform

from cliplake.functions import scales, text
from cliplake.functions.figures import (
    detect_currency,
    parse_count,
    parse_duration,
    parse_integer,
    parse_local_money,
    parse_rate,
    parse_usd,
)
from cliplake.functions.numbers import coalesce_zero, safe_divide
from cliplake.functions.text import is_not_blank, null_as_empty, trim_whitespace
from cliplake.functions.times import parse_feed_timestamp
from cliplake.operators.staging import SOURCE_COLUMNS


def _parse_fields(
    parser: Callable[[Column], Column], **fields: str
) -> dict[str, Column]:
    """Apply ``parser`` to each raw field and return the expressions keyed by output column name."""
    return {name: parser(col(field)) for name, field in fields.items()}


def _parse_flag(value: Column) -> Column:
    return coalesce_zero(value.cast("int"))


def _texts(values: Column) -> Column:
    return transform(coalesce(values, array()), null_as_empty)


def _project(df: DataFrame, columns: Callable[[], dict[str, Column]]) -> DataFrame:
    source_cols = (name for name in SOURCE_COLUMNS if name in df.columns)
    return df.select(
        "arrival_id",
        "run_at",
        *source_cols,
        *_get_cached_columns(columns, df.sparkSession.sparkContext)
    )


@lru_cache(maxsize=8)
def _get_cached_columns(
    columns: Callable[[], dict[str, Column]], _context: SparkContext
) -> list[Column]:
    """Cache the column expressions across micro-batches, since building them takes thousands of JVM calls."""
    return [column.alias(name) for name, column in columns().items()]


def _video_columns(data_source: str) -> dict[str, Column]:
    """Return the video and creator columns shared by the library and selling feeds."""
    return {
        "data_source": lit(data_source),
        **_parse_fields(
            null_as_empty,
            video_id="video_id",
            title_full="video_title",
            title_brief="video_title_brief",
            cover_url="cover_url",
            video_url="video_url",
            influencer_name="influencer_name",
            unique_id="influencer.unique_id",
            avatar_url="influencer.avatar_url",
            region_code="influencer.region.id",
        ),
        **_parse_fields(
            parse_count,
            follower_count_num="influencer.follower_count",
            likes_num="digg_count",
            comments_num="comment_count",
            shares_num="share_count",
        ),
        "influencer_id": parse_integer("influencer_id"),
        "duration_seconds": parse_duration("duration"),
        "published_at": parse_feed_timestamp("publish_time"),
    }


def _library_columns() -> dict[str, Column]:
    return {
        **_video_columns("library"),
        "views_num": parse_count(coalesce("views_count", "play_count")),
        "sales_count": parse_count("sales"),
        "gmv_usd": parse_usd("gmv"),
        **_parse_fields(
            parse_rate,
            engagement_rate_num="engagement_rate",
            likes_per_views_num="likes_per_views",
        ),
        **_parse_fields(
            _parse_flag,
            sales_flag="influencer.sales_flag",
            is_ai_video="is_ai_video",
            is_promote="is_promote",
            is_latest="is_latest",
            is_delete="is_delete",
        ),
        "updated_at": parse_feed_timestamp("update_time"),
        "extracted_hashtags": text.hashtags("video_title"),
        "extracted_mentions": text.extract_mentions("video_title"),
        **text.compute_caption_counts("video_title"),
    }


def normalize_library(feed: DataFrame) -> DataFrame:
    """Parse library metrics, flags and timestamps, and add caption features, a viral score and tiers."""
    return _project(feed, _library_columns).withColumns(
        {
            "duration_bucket": scales.FEED_DURATION_TIERS.label(
                col("duration_seconds")
            ),
            "viral_score": scales.compute_viral_score().cast("double"),
            "engagement_tier": scales.FEED_ENGAGEMENT_TIERS.label(
                col("engagement_rate_num")
            ),
        }
    )


def _selling_columns() -> dict[str, Column]:
    return {
        **_video_columns("shop"),
        "nick_name": null_as_empty("influencer.nick_name"),
        **_parse_fields(
            parse_count,
            views_num="views_count",
            total_sale_cnt_num="total_sale_cnt",
            total_views_count_num="total_views_count",
            total_likes_count_num="total_digg_count",
            total_comments_count_num="total_comment_count",
            total_shares_count_num="total_share_count",
        ),
        "interact_ratio_num": parse_rate("interact_ratio"),
        "total_gmv_amt_usd": parse_usd("total_gmv_amt_fz"),
        **_parse_fields(parse_local_money, total_gmv_amt_local="total_gmv_amt"),
        **_parse_fields(detect_currency, total_gmv_amt_currency="total_gmv_amt"),
        **_parse_fields(
            _texts,
            product_ids="video_products.product_id",
            product_names="video_products.product_name",
        ),
        "video_products": coalesce("video_products", array()),
    }


def normalize_selling(feed: DataFrame) -> DataFrame:
    """Parse units sold, local and USD revenue and the product list of selling records, and add a revenue tier."""
    return _project(feed, _selling_columns).withColumns(
        {
            "products_count": size("product_ids"),
            "revenue_tier": scales.FEED_REVENUE_TIERS.label(col("total_gmv_amt_usd")),
        }
    )


def hashtag_reach_columns() -> dict[str, Column]:
    """Derive average views per video and competition level from the hashtag counters, treating nulls as 0."""
    video_count = coalesce_zero("video_count_num")
    return {
        "avg_views_per_video": safe_divide(
            coalesce_zero("views_count_num"), video_count
        ),
        "competition_level": scales.COMPETITION_TIERS.label(video_count),
    }


def _hashtag_columns() -> dict[str, Column]:
    return {
        **_parse_fields(
            null_as_empty,
            tag_id="tag_id",
            tag_title="tag_title",
            tag_title_brief="tag_title_brief",
            region_code="region.id",
            region_name="region.name",
        ),
        **_parse_fields(
            parse_count,
            video_count_num="video_count",
            views_count_num="views_count",
            likes_count_num="digg_count",
            comments_count_num="comment_count",
            shares_count_num="share_count",
            favorites_count_num="favorite_count",
        ),
    }


def normalize_hashtags(feed: DataFrame) -> DataFrame:
    """Parse the six hashtag counters, and add average views and a competition level."""
    return _project(feed, _hashtag_columns).withColumns(hashtag_reach_columns())


def _product_columns() -> dict[str, Column]:
    return {
        "position": col("index") + 1,
        "video_id": col("video_id"),
        "product_id": trim_whitespace("product_id"),
        **_parse_fields(
            null_as_empty,
            product_name="product_name",
            category_name="category_name",
            cover_url="cover_url",
        ),
        **_parse_fields(
            parse_count,
            real_price_num="real_price",
            total_sale_cnt_num="total_sale_cnt",
            video_sale_cnt_num="video_sale_cnt",
        ),
        **_parse_fields(
            parse_usd,
            avg_price_usd="avg_price_fz",
            total_gmv_amt_usd="total_gmv_amt_fz",
            video_gmv_amt_usd="video_gmv_amt_fz",
        ),
        **_parse_fields(
            parse_local_money,
            avg_price_local="avg_price",
            total_gmv_amt_local="total_gmv_amt",
            video_gmv_amt_local="video_gmv_amt",
        ),
        **_parse_fields(detect_currency, avg_price_currency="avg_price"),
    }


def explode_product_items(selling_df: DataFrame) -> DataFrame:
    """Explode raw, normalized or staged selling records into one typed row per product.

    ``position`` is the 1-based index in the unfiltered list. Products and videos with a blank id are dropped.
    """
    exploded_df = (
        selling_df.filter(is_not_blank("video_id"))
        .select(
            "arrival_id",
            "run_at",
            "video_id",
            posexplode("video_products").alias("index", "item"),
        )
        .select("arrival_id", "run_at", "video_id", "index", "item.*")
        .filter(is_not_blank("product_id"))
    )
    return _project(exploded_df, _product_columns)
