"""Content recommendations: one topic and one format per creator, based on the creator's top-ranked video."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    format_number,
    format_string,
    greatest,
    hour,
    inline,
    least,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from cliplake.functions import text, times
from cliplake.functions.numbers import RATE_TYPE, clamp, decimal_lit, coalesce_zero
from cliplake.operators import keywords
from cliplake.operators.durations import compute_best_duration
from cliplake.operators.predictions import cluster_label
from cliplake.operators.ranking import collect_in_rank_order

NUM_TOPIC_SUGGESTIONS = 8
NUM_FORMAT_SUGGESTIONS = 5
FORMAT_CONFIDENCE_DISCOUNT = 0.05

# Expected engagement for a topic is this fraction of the top video's rate, or the creator's mean rate if higher.
REPEAT_SHARE = 0.75


def _aggregate_creator_stats(
    videos: DataFrame,
    score_cols: Sequence[str],
    leading_sort_keys: Sequence[Column],
    stop_words: Sequence[str],
) -> DataFrame:
    """Return each creator's ``top`` video, ``video_count``, ``mean_rate``, ``keywords`` and ``suggested_duration``."""
    sort_key = struct(
        *leading_sort_keys,
        -col("engagement_rate_num"),
        bitwise_not("views_num"),
        "video_id",
    )
    video_struct = struct(
        "video_id",
        "views_num",
        "engagement_rate_num",
        "hashtag_text",
        "published_at",
        *score_cols,
    )
    video_count = count("*").cast("decimal(13,0)")
    creator_stats = videos.groupBy("influencer_id").agg(
        min_by(video_struct, sort_key).alias("top"),
        video_count.alias("video_count"),
        (F.sum("engagement_rate_num") / video_count).alias("mean_rate"),
    )
    top_keywords = keywords.extract_top_keywords(
        videos, "influencer_id", NUM_TOPIC_SUGGESTIONS, stop_words
    )
    keyword_lists = top_keywords.groupBy("influencer_id").agg(
        collect_in_rank_order("keyword").alias("keywords")
    )
    durations = compute_best_duration(videos).select(
        "influencer_id", "suggested_duration"
    )
    return creator_stats.join(durations, "influencer_id").join(
        keyword_lists, "influencer_id", "left"
    )


def _build_recommendations(
    creator_stats: DataFrame,
    confidence: Column,
    is_high_priority: Column,
    explanation_cols: Sequence[str] = (),
) -> DataFrame:
    def build_recommendation(
        content_type: str,
        limit: int,
        score: Column,
        expected_engagement: Column,
        priority: Column,
    ) -> Column:
        return struct(
            lit(content_type).alias("content_type"),
            F.slice("keywords", 1, limit).alias("suggested_keywords"),
            F.slice("hashtags", 1, limit).alias("suggested_hashtags"),
            clamp(score).cast(RATE_TYPE).alias("confidence_score"),
            expected_engagement.cast(RATE_TYPE).alias("expected_engagement"),
            priority.alias("priority_level"),
        )

    mean_rate = col("mean_rate")
    topic_confidence = clamp(confidence)
    topic_recommendation = build_recommendation(
        "topic",
        NUM_TOPIC_SUGGESTIONS,
        topic_confidence,
        greatest(mean_rate, col("top.engagement_rate_num") * decimal_lit(REPEAT_SHARE)),
        when(is_high_priority, "high").otherwise("medium"),
    )
    format_recommendation = build_recommendation(
        "format",
        NUM_FORMAT_SUGGESTIONS,
        topic_confidence - decimal_lit(FORMAT_CONFIDENCE_DISCOUNT),
        mean_rate,
        lit("medium"),
    )
    tags = array_distinct(text.words("top.hashtag_text"))
    suggestion_cols = {
        "keywords": coalesce("keywords", array()),
        "hashtags": transform(tags, lambda tag: concat(lit("#"), tag)),
    }
    return creator_stats.withColumns(suggestion_cols).select(
        "influencer_id",
        col("top.video_id").alias("top_video_id"),
        col("video_count").cast("bigint"),
        *(
            f"top.{name}"
            for name in ("views_num", "engagement_rate_num", *explanation_cols)
        ),
        "suggested_duration",
        coalesce_zero(times.day_of_week("top.published_at")).alias("best_day"),
        coalesce_zero(hour("top.published_at")).alias("best_hour"),
        inline(array(topic_recommendation, format_recommendation)),
    )


def recommend_from_scores(scored: DataFrame) -> DataFrame:
    """Return two recommendations per creator, ranking videos by viral probability, then engagement rate, then views."""
    explanation_cols = ["viral_probability", "cluster_label"]
    labelled_videos = scored.withColumn("cluster_label", cluster_label())
    creator_stats = _aggregate_creator_stats(
        labelled_videos,
        [*explanation_cols, "engagement_tier"],
        [-col("viral_probability")],
        keywords.STOP_WORDS,
    )
    probability = col("top.viral_probability").cast("decimal(7,6)")
    rate = col("top.engagement_rate_num")
    confidence = (
        decimal_lit(0.5)
        + least(col("video_count") * decimal_lit(0.01), decimal_lit(0.2))
        + least(probability * decimal_lit(0.25), decimal_lit(0.25))
        + least(rate * 2, decimal_lit(0.2))
    )
    is_high_priority = (probability >= decimal_lit(0.7)) | col(
        "top.engagement_tier"
    ).isin("high", "viral")
    return _build_recommendations(
        creator_stats, confidence, is_high_priority, explanation_cols
    )


def recommend_by_rules(videos: DataFrame) -> DataFrame:
    """Return two rule-based recommendations per creator, ranking videos by engagement rate, then views."""
    rate = col("top.engagement_rate_num")
    confidence = decimal_lit(0.55) + col("video_count") * decimal_lit(0.01) + rate * 2
    return _build_recommendations(
        _aggregate_creator_stats(videos, [], [], keywords.RULE_STOP_WORDS),
        confidence,
        rate >= decimal_lit(0.05),
    )


def with_description(recommendations: DataFrame) -> DataFrame:
    """Add a user-facing ``description``. Model-based topic recommendations name the top video's content cluster."""
    topic_description = format_string(
        "Build on the subject of video %s, the most promising of this account.",
        "top_video_id",
    )
    if "cluster_label" in recommendations.columns:
        topic_description = format_string(
            "Focus on %s. Its video %s has %s views, an engagement rate of %s and a viral probability of %s.",
            "cluster_label",
            "top_video_id",
            format_number("views_num", 0),
            format_number("engagement_rate_num", 4),
            format_number("viral_probability", 4),
        )
    format_description = format_string(
        "Aim for about %d seconds, and post on a %s at %02d:00.",
        "suggested_duration",
        times.day_name("best_day"),
        "best_hour",
    )
    return recommendations.withColumn(
        "description",
        when(col("content_type") == "topic", topic_description).otherwise(
            format_description
        ),
    )
