"""Hashtags and their links to videos: summaries, per-video statistics, revenue and reach."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    transform,
    when,
)

from cliplake.functions import scales, text
from cliplake.functions.numbers import coalesce_zero, safe_divide
from cliplake.operators.normalize import hashtag_reach_columns
from cliplake.operators.skew import many_to_many_join, skew_aware_join

MAX_ENGAGEMENT_RATE = 99.9999
UNKNOWN_COMPETITION_SCORE = 0.5

# 2^12 HyperLogLog registers: about 1.6% standard error in at most 4 KB, and exact for a few hundred values.
SKETCH_BITS = 12


def with_summary_metrics(hashtags: DataFrame) -> DataFrame:
    """Add totals, average views, the engagement rate and the competition level. Null counts are treated as 0."""
    count_columns = ("likes_count_num", "comments_count_num", "shares_count_num")
    engagements = sum(coalesce_zero(column).cast("double") for column in count_columns)
    return hashtags.withColumns(
        {
            "total_videos": coalesce_zero("video_count_num"),
            "total_views": coalesce_zero("views_count_num"),
            "total_likes": coalesce_zero("likes_count_num"),
            "avg_engagement_rate": least(
                safe_divide(engagements, col("views_count_num")),
                lit(MAX_ENGAGEMENT_RATE),
            ),
            **hashtag_reach_columns(),
        }
    )


def hashtag_summary(hashtags: DataFrame) -> DataFrame:
    """Build the dashboard table, with one row of summary metrics per hashtag."""
    return with_summary_metrics(hashtags).select(
        "tag_id",
        "total_videos",
        "total_views",
        "total_likes",
        "avg_views_per_video",
        "avg_engagement_rate",
        "competition_level",
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate links. Do this before joining, since salting cannot spread identical rows across partitions."""
    return links.select("video_id", "tag_id").distinct()


def join_links_to_tags(links: DataFrame, tags: DataFrame) -> DataFrame:
    """Inner join the deduplicated links to ``tags`` on ``tag_id``."""
    return skew_aware_join(
        _deduplicate_links(links),
        tags,
        "tag_id",
        spread_by=["video_id"],
        skewed_like=links,
    )


def join_links_to_videos(links: DataFrame, videos: DataFrame) -> DataFrame:
    """Inner join the deduplicated links to ``videos`` on ``video_id``."""
    return skew_aware_join(
        _deduplicate_links(links),
        videos,
        "video_id",
        spread_by=["tag_id"],
        skewed_like=links,
    )


def get_valid_links(
    links: DataFrame, hashtags: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the distinct links whose tag and video both exist, with the columns of ``videos``."""
    known_tag_links = join_links_to_tags(links, hashtags.select("tag_id"))
    return skew_aware_join(
        known_tag_links, videos, "video_id", spread_by=["tag_id"], skewed_like=links
    )


def compute_video_hashtag_stats(links: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Aggregate each linked video's known tags into a count, their titles (most viewed first) and average metrics."""
    competition = when(isnull("video_count_num"), UNKNOWN_COMPETITION_SCORE).otherwise(
        (scales.COMPETITION_TIERS.code(col("total_videos")) + 1) / 4
    )
    tags = with_summary_metrics(hashtags).select(
        "tag_id",
        "tag_title",
        "total_views",
        "total_videos",
        least("avg_engagement_rate", lit(1.0)).alias("rate"),
        competition.alias("competition"),
    )
    titles = expr(
        "listagg(tag_title, ' ') WITHIN GROUP (ORDER BY total_views DESC, tag_id)"
    )
    return (
        join_links_to_tags(links, tags)
        .groupBy("video_id")
        .agg(
            count("*").alias("linked_hashtag_count"),
            text.null_as_empty(titles).alias("hashtag_text"),
            avg("total_views").alias("avg_hashtag_views"),
            avg("total_videos").alias("avg_hashtag_video_count"),
            avg("rate").alias("avg_hashtag_engagement_rate"),
            avg("competition").alias("avg_hashtag_competition_score"),
        )
    )


def find_missing_links(
    videos: DataFrame, hashtags: DataFrame, links: DataFrame
) -> DataFrame:
    """Return links found in captions but missing from ``links``.

    Matching is case-insensitive, and one name can match several tags.
    """
    tag_names = array_distinct(
        transform(text.hashtags("title_full"), lambda tag: lower(tag))
    )
    caption_tags = videos.select("video_id", explode(tag_names).alias("tag_name"))
    normalized_tags = hashtags.select(
        "tag_id", text.tag_name("tag_title").alias("tag_name")
    )
    matched = many_to_many_join(
        caption_tags, normalized_tags, "tag_name", left_id="video_id", right_id="tag_id"
    )
    return matched.join(_deduplicate_links(links), ["video_id", "tag_id"], "anti")


def compute_hashtag_revenue(
    hashtags: DataFrame, links: DataFrame, video_summary: DataFrame
) -> DataFrame:
    """Sum the latest video views, units sold and revenue per hashtag. A video counts in full for each of its tags."""
    totals = (
        join_links_to_videos(links, video_summary)
        .groupBy("tag_id")
        .agg(
            count("*").alias("linked_videos"),
            count_if(col("latest_gmv_usd") > 0).alias("selling_videos"),
            F.sum("latest_views").alias("total_views"),
            F.sum("latest_sales").alias("total_sales"),
            F.sum("latest_gmv_usd").alias("total_gmv_usd"),
        )
    )
    gmv_per_thousand_views = safe_divide(
        col("total_gmv_usd").cast("double") * 1000, col("total_views")
    )
    all_tag_totals = hashtags.select("tag_id").join(totals, "tag_id", "left").fillna(0)
    return all_tag_totals.withColumn("gmv_per_thousand_views", gmv_per_thousand_views)


def _estimate_cardinality(sketch_column: str) -> Column:
    # The self-union makes the estimate depend only on the sketch's registers, not on insertion order.
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))


def estimate_creator_reach(valid_links: DataFrame) -> DataFrame:
    """Compute the exact video count and approximate distinct creator count per tag and ``period``.

    ``valid_links`` holds links between known tags and videos. A period is either a publication month, such as
    ``2026-05``, or ``all``.
    """
    month = date_format(col("published_at").cast("date"), "yyyy-MM")
    return (
        valid_links.withColumn("period", explode(array(lit("all"), month)))
        .filter(isnotnull("period"))
        .groupBy("tag_id", "period")
        .agg(
            count("*").alias("video_count"),
            hll_sketch_agg("influencer_id", SKETCH_BITS).alias("creators"),
        )
        .select(
            "tag_id",
            "period",
            "video_count",
            _estimate_cardinality("creators").alias("approx_creators"),
        )
    )
