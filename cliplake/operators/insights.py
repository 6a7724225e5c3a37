"""Insights per content category, and crossover suggestions for category pairs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    format_string,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from cliplake.functions import scales
from cliplake.operators.hashtags import join_links_to_videos
from cliplake.operators.keywords import extract_top_keywords
from cliplake.operators.ranking import (
    collect_in_rank_order,
    top_per_key,
    with_prefix_sum,
)
from cliplake.operators.skew import materialize_if_large
from cliplake.session import materialize

LIST_LENGTH = 5
TERMS_PER_CATEGORY = 3

# Content angles that tend to perform well in each category, used to build the advice text.
CATEGORY_ANGLES = {
    "education": "one lesson that viewers can use right away",
    "comedy": "a joke that lands in the first seconds",
    "food": "close-ups of the finished dish before the recipe",
    "technology": "a hands-on test with a clear verdict",
    "lifestyle": "a routine that viewers can copy",
}
DEFAULT_ANGLE = "a strong opening and a single clear idea"

ENGAGEMENT_ADVICE = {
    "high": "The audience responds well, so post more often.",
    "medium": "End on a question to draw more comments.",
    "low": "Few viewers react, so try shorter cuts and new openings.",
}


def _lookup(key: Column | str, mapping: Mapping[str, str], default: str = "") -> Column:
    return coalesce(
        *(when(equal_null(key, lit(name)), value) for name, value in mapping.items()),
        lit(default),
    )


def _get_top_hashtags(
    videos: DataFrame, links: DataFrame, hashtags: DataFrame
) -> DataFrame:
    tag_counts = (
        join_links_to_videos(links, videos).groupBy("category", "tag_id").count()
    )
    titled_tags = tag_counts.join(hashtags.filter(isnotnull("tag_title")), "tag_id")
    top_tags = top_per_key(
        titled_tags, ["category"], [desc("count"), "tag_id"], LIST_LENGTH
    )
    return top_tags.groupBy("category").agg(
        collect_in_rank_order("tag_title").alias("top_hashtags")
    )


def build_category_insights(
    videos: DataFrame,
    links: DataFrame,
    hashtags: DataFrame,
    angles: Mapping[str, str] = CATEGORY_ANGLES,
) -> DataFrame:
    """Summarise each ``core_category``.

    Includes totals, mean engagement rate and viral score with their bands, top hashtags and keywords, and advice.
    """
    categorized = videos.filter(isnotnull("core_category")).withColumnRenamed(
        "core_category", "category"
    )
    metric_columns = (
        "views_num",
        "likes_num",
        "comments_num",
        "shares_num",
        "engagement_rate_num",
    )
    categorized = materialize_if_large(
        categorized.select("video_id", "category", "title_brief", *metric_columns)
    )
    totals = categorized.groupBy("category").agg(
        count("*").alias("total_videos"),
        F.sum("views_num").alias("total_views"),
        F.sum("engagement_rate_num").alias("rates"),
        F.sum(scales.compute_viral_score().cast("decimal(22,4)")).alias("scores"),
    )
    keywords = extract_top_keywords(categorized, "category", LIST_LENGTH)
    video_count = col("total_videos")
    engagement_band = scales.CATEGORY_ENGAGEMENT_TIERS.label(col("rates") / video_count)
    advice = format_string(
        "Lead with %s. %s",
        _lookup("category", angles, DEFAULT_ANGLE),
        _lookup(engagement_band, ENGAGEMENT_ADVICE),
    )
    return (
        totals.join(_get_top_hashtags(categorized, links, hashtags), "category", "left")
        .join(
            keywords.groupBy("category").agg(
                collect_in_rank_order("keyword").alias("top_keywords")
            ),
            "category",
            "left",
        )
        .select(
            "category",
            "total_videos",
            "total_views",
            (col("rates").cast("double") / video_count).alias("avg_engagement_rate"),
            (col("scores").cast("double") / video_count).alias("viral_score"),
            engagement_band.alias("engagement_band"),
            scales.CATEGORY_VIRALITY_TIERS.label(col("scores") / video_count).alias(
                "viral_band"
            ),
            coalesce("top_hashtags", array()).alias("top_hashtags"),
            coalesce("top_keywords", array()).alias("top_keywords"),
            advice.alias("advice"),
        )
    )


def build_category_pair_insights(
    insights: DataFrame, angles: Mapping[str, str] = CATEGORY_ANGLES
) -> DataFrame:
    """Return unweighted mean metrics, combined top terms and advice for each unordered pair of categories.

    Each category is indexed and equi-joined to all lower indices, so no single task has to hold every category.
    """

    def pair_mean(column: str) -> Column:
        return ((col(f"a.{column}") + col(f"b.{column}")) / 2).alias(column)

    def union_top_terms(column: str) -> Column:
        return array_sort(
            array_union(
                *(F.slice(f"{side}.{column}", 1, TERMS_PER_CATEGORY) for side in "ab")
            )
        )

    angle_a, angle_b = (
        _lookup(f"{side}.category", angles, DEFAULT_ANGLE) for side in "ab"
    )
    indexed = with_prefix_sum(
        materialize(insights, "insights"), [], ["category"], lit(1), "place"
    )
    indexed = materialize(indexed, "numbered")
    lower_indices = explode(sequence(lit(0), col("place") - 1)).alias("place")
    return (
        indexed.filter(col("place") > 0)
        .select(lower_indices, struct(*insights.columns).alias("b"))
        .join(indexed.select("place", struct(*insights.columns).alias("a")), "place")
        .select(
            col("a.category").alias("category_a"),
            col("b.category").alias("category_b"),
            pair_mean("avg_engagement_rate"),
            pair_mean("viral_score"),
            union_top_terms("top_keywords").alias("keywords"),
            union_top_terms("top_hashtags").alias("hashtags"),
            format_string(
                "Reach both audiences by pairing %s with %s.", angle_a, angle_b
            ).alias("advice"),
        )
    )
