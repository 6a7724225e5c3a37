"""Video feature engineering. Each ``with_*`` step adds a group of columns and keeps exactly one row per video."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    make_dt_interval,
    nvl2,
    sequence,
    struct,
    when,
)

from cliplake.functions import scales, text, times
from cliplake.functions.numbers import decimal_lit, coalesce_zero, safe_divide
from cliplake.operators.ranking import last_per_key
from cliplake.operators.skew import skew_aware_join
from cliplake.operators.snapshots import RECENCY_ORDER, latest_snapshots

HEADLINE_METRICS = ("views_num", "engagement_rate_num")
AUDIENCE_METRICS = (
    "views_num",
    "likes_num",
    "comments_num",
    "shares_num",
    "likes_per_views_num",
    "engagement_rate_num",
    "interact_ratio_num",
)
SALES_METRICS = ("sales_count", "gmv_usd", "gmv_local")
HASHTAG_STAT_COLUMNS = (
    "linked_hashtag_count",
    "avg_hashtag_views",
    "avg_hashtag_video_count",
    "avg_hashtag_engagement_rate",
    "avg_hashtag_competition_score",
)

# Viral probabilities used when scoring without a model, keyed by the viral label.
FALLBACK_PROBABILITY = {1: 0.75, 0: 0.35}
FALLBACK_TIER_CONFIDENCE = 0.5


def get_live_videos(
    videos: DataFrame, creators: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return non-deleted videos that have a known creator, enriched with the creator's features.

    Apply this after the joins on ``video_id``: it leaves each creator's videos co-located, so a later groupBy on
    the creator benefits from partial aggregation before the shuffle.
    """
    follower_count = coalesce_zero("follower_count_num")
    creator_features = creators.select(
        "influencer_id",
        col("unique_id").alias("influencer_unique_id"),
        col("display_name").alias("influencer_display_name"),
        follower_count.alias("follower_count_num"),
        scales.FOLLOWER_TIERS.code(follower_count).alias("follower_tier_encoded"),
    )
    active_videos = videos.filter(col("is_delete") == 0)
    return skew_aware_join(
        active_videos,
        creator_features,
        "influencer_id",
        spread_by=["video_id"],
        skewed_like=skewed_like,
    )


def with_publishing_slot(videos: DataFrame) -> DataFrame:
    """Add the day of week (0 = Sunday) and hour of publication."""
    return videos.withColumns(
        {
            "published_day_of_week": times.day_of_week("published_at"),
            "published_hour": hour("published_at"),
        }
    )


def with_content_features(videos: DataFrame) -> DataFrame:
    """Add caption counts, the publishing slot and the encoded duration bucket. Null durations use the longest bucket."""
    duration = col("duration_seconds")
    longest_bucket = len(scales.MODEL_DURATION_TIERS.floors)
    return with_publishing_slot(videos).withColumns(
        {
            **text.compute_caption_counts("title_full"),
            "duration_bucket_encoded": nvl2(
                duration,
                scales.MODEL_DURATION_TIERS.code(duration),
                lit(longest_bucket),
            ),
            "published_day_name": times.day_name("published_day_of_week"),
        }
    )


def with_latest_metrics(
    videos: DataFrame, snapshots: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Add ``snapshot_at`` and ``metric_cols`` from the latest snapshot. Null or missing metrics default to 0."""
    return videos.join(
        latest_snapshots(snapshots, metric_cols), "video_id", "left"
    ).fillna(0, list(metric_cols))


def with_labels(videos: DataFrame) -> DataFrame:
    """Add the two training labels, derived from views and engagement rate."""
    is_viral = col("views_num") >= scales.VIRAL_VIEWS_THRESHOLD
    tier = when(is_viral, "viral").otherwise(
        scales.LABEL_ENGAGEMENT_TIERS.label(col("engagement_rate_num"))
    )
    return videos.withColumns(
        {"label_is_viral": is_viral.cast("int"), "label_engagement_tier": tier}
    )


def with_velocity(videos: DataFrame, as_of: Column) -> DataFrame:
    """Add the whole hours between publication and ``as_of``, and the views per hour."""
    hours = col("hours_since_published")
    velocity = safe_divide(col("views_num").cast("decimal(19,0)"), hours).cast(
        "decimal(23,4)"
    )
    videos_with_age = videos.withColumn(
        "hours_since_published", times.hours_between(col("published_at"), as_of)
    )
    return videos_with_age.withColumn("view_velocity", velocity)


def with_product_count(
    videos: DataFrame, product_links: DataFrame | None = None
) -> DataFrame:
    """Add ``total_products_linked``, counted from ``product_links`` if provided, otherwise from ``product_ids``."""
    if product_links is None:
        product_count = array_size(array_distinct(array_compact("product_ids")))
        return videos.withColumn("total_products_linked", coalesce_zero(product_count))
    link_counts = product_links.groupBy("video_id").agg(
        count("*").cast("int").alias("total_products_linked")
    )
    return videos.join(link_counts, "video_id", "left").fillna(
        0, "total_products_linked"
    )


def with_commerce_features(videos: DataFrame) -> DataFrame:
    """Add revenue per view, conversion rate, average order value, a monetisation score and the encoded revenue tier."""
    views = col("views_num")
    units_sold = col("sales_count")
    revenue = col("gmv_usd")
    monetization_score = (
        decimal_lit(0.5) * revenue / 10_000
        + decimal_lit(0.3) * least("total_products_linked", lit(5)) / 5
        + decimal_lit(0.2) * col("is_promote")
    )
    return videos.withColumns(
        {
            "gmv_per_view": safe_divide(revenue, views).cast("decimal(21,8)"),
            "sales_conversion_rate": least(safe_divide(units_sold, views), lit(1.0)),
            "avg_order_value_usd": safe_divide(revenue, units_sold).cast(
                "decimal(17,4)"
            ),
            "monetization_score": least(monetization_score.cast("double"), lit(1.0)),
            "revenue_tier_encoded": scales.SUMMARY_REVENUE_TIERS.code(revenue),
        }
    )


def with_hashtag_stats(videos: DataFrame, hashtag_stats: DataFrame) -> DataFrame:
    """Add linked-hashtag statistics, defaulting to zeros and empty text for videos without hashtags."""
    return videos.join(hashtag_stats, "video_id", "left").fillna(
        {**dict.fromkeys(HASHTAG_STAT_COLUMNS, 0), "hashtag_text": ""}
    )


def with_fallback_scores(videos: DataFrame) -> DataFrame:
    """Fill the model output columns from the labels, for scoring without models.

    These values leak the labels, so they must never be used for evaluation.
    """
    is_viral = col("label_is_viral") == 1
    return videos.withColumns(
        {
            "viral_prediction": col("label_is_viral"),
            "viral_probability": when(is_viral, FALLBACK_PROBABILITY[1]).otherwise(
                FALLBACK_PROBABILITY[0]
            ),
            "engagement_tier": col("label_engagement_tier"),
            "engagement_confidence": lit(FALLBACK_TIER_CONFIDENCE),
            "cluster_id": lit(0),
        }
    )


def with_combined_text(videos: DataFrame) -> DataFrame:
    """Add ``combined_text``, the category classifier's input: title, hashtag text and brief, joined with spaces."""
    text_cols = map(text.null_as_empty, ("title_full", "hashtag_text", "title_brief"))
    return videos.withColumn(
        "combined_text", text.trim_whitespace(concat_ws(" ", *text_cols))
    )


def build_weekly_features(
    videos: DataFrame, snapshots: DataFrame, first_cutoff_date: date, num_weeks: int
) -> DataFrame:
    """Build point-in-time performance features and labels at weekly cutoffs, from midnight on ``first_cutoff_date``.

    Each video gets one row per cutoff since its publication, and no row uses a later snapshot. Snapshots are scanned
    once and deduplicated to the latest per video and week; each cutoff then takes the latest one at or before it.
    """
    first_cutoff = datetime.combine(first_cutoff_date, time())

    def next_cutoff_index(timestamp_col: str) -> Column:
        adjusted_date = (col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")).cast(
            "date"
        )
        return greatest(
            floor(datediff(adjusted_date, lit(first_cutoff_date)) / 7).cast("int") + 1,
            lit(0),
        )

    last_cutoff = times.timestamp_lit(first_cutoff + timedelta(weeks=num_weeks - 1))
    eligible_snapshots = snapshots.filter(col("snapshot_at") <= last_cutoff).withColumn(
        "week", next_cutoff_index("snapshot_at")
    )
    weekly_snapshots = (
        last_per_key(
            eligible_snapshots,
            ["video_id", "week"],
            RECENCY_ORDER,
            ["snapshot_at", *HEADLINE_METRICS],
        )
        .groupBy("video_id")
        .agg(
            collect_list(struct("week", "snapshot_at", *HEADLINE_METRICS)).alias(
                "readings"
            )
        )
    )
    cutoff_index = col("cut_off")
    point_in_time_df = (
        videos.filter(col("published_at") <= last_cutoff)
        .join(weekly_snapshots, "video_id", "left")
        .withColumn(
            "cut_off",
            explode(sequence(next_cutoff_index("published_at"), lit(num_weeks - 1))),
        )
        .withColumn(
            "reading",
            array_max(
                F.filter("readings", lambda snapshot: snapshot["week"] <= cutoff_index)
            ),
        )
        .select(
            (
                times.timestamp_lit(first_cutoff) + make_dt_interval(cutoff_index * 7)
            ).alias("as_of"),
            *videos.columns,
            "reading.*",
        )
        .drop("week")
        .fillna(0, list(HEADLINE_METRICS))
    )
    return with_labels(with_velocity(point_in_time_df, col("as_of")))
