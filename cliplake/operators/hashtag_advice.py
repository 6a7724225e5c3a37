"""Hashtag recommendations: scoring, trending candidates, per-creator rankings and fallbacks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    format_string,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log10,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
)

from cliplake.functions import text
from cliplake.functions.numbers import RATE_TYPE, clamp, round_half_up, integer_divide
from cliplake.operators.hashtags import join_links_to_videos, with_summary_metrics
from cliplake.operators.keywords import extract_top_keywords
from cliplake.operators.ranking import (
    collect_in_rank_order,
    last_per_key,
    top_overall,
    top_per_key,
)
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize

# Lower competition gets a larger bonus because a video is more visible under that tag.
COMPETITION_BONUS = {"low": 0.18, "medium": 0.12, "high": 0.06, "extreme": 0.02}

MAX_LIST_LENGTH = 50
DEFAULT_TAGS = ("daily", "howto", "ideas", "story", "tips")


def _clamp_list_length(length: int) -> int:
    return min(max(length, 1), MAX_LIST_LENGTH)


def score_hashtags(hashtags: DataFrame, trend_history: DataFrame) -> DataFrame:
    """Return titled hashtags with summary metrics, latest trend values, a 0..1 score and a recommendation type."""
    trend_columns = ["trending_score", "is_rising"]
    latest_trends = last_per_key(
        trend_history, ["tag_id"], ["snapshot_date", "history_id"], trend_columns
    )
    tags = with_summary_metrics(hashtags.filter(isnotnull("tag_title"))).join(
        latest_trends, "tag_id", "left"
    )

    def capped_ratio(value: Column, max_value: int) -> Column:
        return least(value.cast("double") / max_value, lit(1.0))

    trend = col("trending_score")
    efficiency = col("revenue_efficiency")
    level = col("competition_level")
    score = (
        col("avg_engagement_rate") * 4
        + capped_ratio(log10(greatest("total_views", lit(0)) + 1.0), 12) * 0.25
        + capped_ratio(trend, 100) * 0.25
        + capped_ratio(efficiency, 100) * 0.15
        + coalesce(
            *(when(level == name, bonus) for name, bonus in COMPETITION_BONUS.items())
        )
    )
    is_trending = (col("is_rising") == 1) | (trend > 0)
    reason = (
        when(efficiency > 0, "high_roi")
        .when(is_trending, "trending")
        .otherwise("niche_match")
    )
    return tags.fillna(0, [*trend_columns, "revenue_efficiency"]).withColumns(
        {"recommendation_score": clamp(score), "recommendation_type": reason}
    )


def select_trending_candidates(scored_tags: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top ``limit`` tags by trending score, with their ``rank_position``."""
    order = [
        desc("trending_score"),
        desc("avg_engagement_rate"),
        desc("total_views"),
        "tag_id",
    ]
    return top_overall(scored_tags, order, limit)


def _expected_reach() -> Column:
    return integer_divide(col("total_views"), greatest("total_videos", lit(1))).alias(
        "expected_reach"
    )


def recommend_trending(
    accounts: DataFrame, candidates: DataFrame, limit: int = 10
) -> DataFrame:
    """Recommend the same top-scoring candidates to every account, using a small scalar subquery to avoid a join."""
    score = col("recommendation_score")
    ranked = candidates.withColumnRenamed("rank_position", "candidate_rank")
    top_candidates = top_overall(
        ranked, [F.round(score, 9).desc(), "candidate_rank"], _clamp_list_length(limit)
    )
    recommendation = struct(
        "rank_position",
        "tag_id",
        round_half_up(score, RATE_TYPE).alias("recommendation_score"),
        _expected_reach(),
        round_half_up(col("avg_engagement_rate"), RATE_TYPE).alias(
            "expected_engagement_rate"
        ),
        "competition_level",
        "recommendation_type",
    )
    with_recommendations = accounts.withColumn(
        "advice", top_candidates.agg(collect_list(recommendation)).scalar()
    )
    return with_recommendations.select("user_id", "influencer_id", inline("advice"))


def with_reasoning(recommendations: DataFrame) -> DataFrame:
    """Add a user-facing ``reasoning`` sentence that explains a trending tag's score."""
    sentence = format_string(
        "Videos under this tag average %d views at an engagement rate of %s, against %s competition.",
        "expected_reach",
        col("expected_engagement_rate").cast("string"),
        "competition_level",
    )
    return recommendations.withColumn("reasoning", sentence)


def rank_creator_hashtags(
    videos: DataFrame, links: DataFrame, scored_tags: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top-scoring tags used in each creator's videos. ``limit`` is clamped to 1..50."""
    tags = scored_tags.select(
        "tag_id",
        concat(lit("#"), regexp_replace("tag_title", "^#+", "")).alias("hashtag"),
        round_half_up(col("recommendation_score"), "decimal(7,6)").alias(
            "recommendation_score"
        ),
        _expected_reach(),
    )
    candidates = _get_creator_hashtags(videos, links, tags)
    top_tags = top_per_key(
        candidates,
        ["influencer_id"],
        [desc("recommendation_score"), "tag_id"],
        _clamp_list_length(limit),
    )
    return top_tags.select("influencer_id", "rank_position", *tags.columns)


def _get_creator_hashtags(
    videos: DataFrame, links: DataFrame, tags: DataFrame
) -> DataFrame:
    """Join the distinct (creator, tag) pairs from each creator's videos to ``tags``."""
    creator_tags = (
        join_links_to_videos(links, videos).select("influencer_id", "tag_id").distinct()
    )
    return skew_aware_join(
        creator_tags, tags, "tag_id", spread_by=["influencer_id"], skewed_like=links
    )


def recommend_fallback_hashtags(
    creators: DataFrame,
    videos: DataFrame,
    links: DataFrame,
    hashtags: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Recommend top keywords, then the latest caption's hashtags, to creators whose videos link to no titled tag.

    A creator with neither gets ``DEFAULT_TAGS``. Scores decrease by 0.07 per rank, to a minimum of 0.3.
    """
    titled_tags = hashtags.filter(isnotnull("tag_title")).select("tag_id")
    tagged_creators = (
        _get_creator_hashtags(videos, links, titled_tags)
        .select("influencer_id")
        .distinct()
    )
    untagged_creators = materialize(
        creators.select("influencer_id").join(tagged_creators, "influencer_id", "anti"),
        "creators",
    )
    creator_videos = skew_aware_join(
        videos, untagged_creators, "influencer_id", spread_by=["video_id"]
    )
    keywords = (
        extract_top_keywords(creator_videos, "influencer_id")
        .groupBy("influencer_id")
        .agg(collect_in_rank_order("keyword").alias("words"))
    )
    latest_videos = top_per_key(
        creator_videos,
        ["influencer_id"],
        [desc_nulls_last("published_at"), "video_id"],
        1,
    )
    caption_tags = latest_videos.select(
        "influencer_id", text.hashtags("title_full").alias("tags")
    )
    creator_terms = array_union(coalesce("words", array()), coalesce("tags", array()))
    recommended_tags = F.slice(
        when(size(creator_terms) > 0, creator_terms).otherwise(lit(list(DEFAULT_TAGS))),
        1,
        _clamp_list_length(limit),
    )
    rank = col("index") + 1
    return (
        untagged_creators.join(keywords, "influencer_id", "left")
        .join(caption_tags, "influencer_id", "left")
        .select("influencer_id", posexplode(recommended_tags).alias("index", "item"))
        .select(
            "influencer_id",
            rank.alias("rank_position"),
            concat(lit("#"), "item").alias("hashtag"),
            greatest((100 - rank * 7) / 100, lit(0.3)).alias("recommendation_score"),
        )
    )
