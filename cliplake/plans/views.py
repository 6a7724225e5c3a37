"""Derived views shared by jobs and reports, defined as lazy plans over named tables.

They work on both a folder of exported tables and a stored warehouse. Every join to a per-video aggregate is a left
join on its unique key, so Spark eliminates the join when none of its columns are used.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from cliplake.functions.times import timestamp_lit
from cliplake.operators import features, hashtag_advice, hashtags, merges, snapshots
from cliplake.operators.accounts import (
    get_active_accounts,
    filter_accounts_by_users,
    get_eligible_users,
)
from cliplake.operators.skew import materialize_if_large, skew_aware_join
from cliplake.sources.store import PARTITION_COLUMN, StoreVersion
from cliplake.sources.tables import Tables

FEATURE_COLUMNS = """
    video_id data_source influencer_id influencer_unique_id influencer_display_name title_full title_brief nlp_text
    follower_count_num duration_seconds title_length hashtag_count mention_count emoji_count has_question
    published_day_of_week published_hour is_ai_video is_promote is_latest duration_bucket_encoded
    follower_tier_encoded linked_hashtag_count avg_hashtag_views avg_hashtag_video_count avg_hashtag_engagement_rate
    avg_hashtag_competition_score hashtag_text views_num likes_num comments_num shares_num likes_per_views_num
    engagement_rate_num interact_ratio_num sales_count total_sale_cnt_num gmv_usd gmv_local total_gmv_amt_usd
    gmv_per_view sales_conversion_rate avg_order_value_usd hours_since_published view_velocity total_products_linked
    monetization_score revenue_tier_encoded label_is_viral label_engagement_tier published_at snapshot_at
""".split()

# Store metadata key that lists the history folders already compacted into ``latest_snapshots``.
COMPACTED_HISTORY_MARKER = "history folders in latest_snapshots"

STREAMED_TAGS_TABLE = "streamed_video_tags"


def accounts(tables: Tables) -> DataFrame:
    return get_active_accounts(tables["tracked_accounts"], tables["creators"])


def tracked_creators(tables: Tables) -> DataFrame:
    """Return the actively tracked rows of ``creators``. Recommendations are computed only for these."""
    tracked_ids = (
        tables["tracked_accounts"]
        .filter(col("is_active") == 1)
        .select("influencer_id")
        .distinct()
    )
    return tables["creators"].join(tracked_ids, "influencer_id", "semi")


def eligible_accounts(tables: Tables) -> DataFrame:
    """Return all accounts of users who track at least one live video, including accounts without videos."""
    active_accounts = materialize_if_large(accounts(tables))
    return filter_accounts_by_users(
        active_accounts,
        get_eligible_users(
            active_accounts, tables["videos"].filter(col("is_delete") == 0)
        ),
    )


def categories(tables: Tables) -> DataFrame:
    """Return each video's category, read from ``videos`` until a job has written the category table.

    The tagging stream appends to a separate table to avoid write conflicts with load and scoring jobs. Streamed tags
    apply only to videos that have no other tag.
    """
    batch_tags = (
        tables["video_categories"]
        if "video_categories" in tables
        else merges.extract_categories(tables["videos"])
    )
    if STREAMED_TAGS_TABLE not in tables:
        return batch_tags
    method = lit("rule_based").alias("tagging_method")
    streamed_tags = tables[STREAMED_TAGS_TABLE].select(
        "video_id", "core_category", "confidence_score", method
    )
    return batch_tags.unionByName(
        streamed_tags.join(batch_tags, "video_id", "anti"), allowMissingColumns=True
    )


def categorized_videos(tables: Tables) -> DataFrame:
    """Return ``videos`` with their current ``core_category`` and ``tagging_method``."""
    if "video_categories" not in tables and STREAMED_TAGS_TABLE not in tables:
        return tables["videos"]
    current_tags = categories(tables).select(
        "video_id", "core_category", "tagging_method"
    )
    return (
        tables["videos"]
        .drop("core_category", "tagging_method")
        .join(current_tags, "video_id", "left")
    )


def history_until(tables: Tables, day: date) -> DataFrame:
    """Return the snapshot history. For a stored warehouse, partitions dated after ``day`` are pruned."""
    if not isinstance(tables, StoreVersion):
        return tables["metric_snapshots"]
    return (
        tables.partitioned("metric_snapshots")
        .filter(isnull(PARTITION_COLUMN) | (col(PARTITION_COLUMN) <= day.isoformat()))
        .drop(PARTITION_COLUMN)
    )


def uncompacted_history(tables: Tables) -> DataFrame | None:
    """Return snapshots appended since ``latest_snapshots`` was written, or ``None`` if it is missing or invalidated."""
    if isinstance(tables, StoreVersion):
        history_folders = tables.folders("metric_snapshots")
        compacted_folders = tables.mark(COMPACTED_HISTORY_MARKER)
        if (
            compacted_folders
            and history_folders[: len(compacted_folders)] == compacted_folders
        ):
            return tables.read_folders(
                "metric_snapshots", history_folders[len(compacted_folders) :]
            )
    return None


def latest_snapshot_candidates(tables: Tables) -> DataFrame:
    """Return the smallest subset of the history guaranteed to contain each video's latest snapshot.

    The history is append-only, so ``latest_snapshots`` plus the rows appended since is sufficient when available.
    """
    new_snapshots = uncompacted_history(tables)
    return (
        tables["metric_snapshots"]
        if new_snapshots is None
        else tables["latest_snapshots"].unionByName(new_snapshots)
    )


def video_summary(tables: Tables) -> DataFrame:
    latest = snapshots.latest_snapshots(
        latest_snapshot_candidates(tables), list(snapshots.SUMMARY_METRIC_ALIASES)
    )
    return snapshots.video_summary(tables["videos"], latest)


def live_videos(
    tables: Tables,
    metric_cols: Sequence[str] = (),
    *,
    hashtag_stats: bool = False,
    tracked_only: bool = False,
    videos: DataFrame | None = None,
) -> DataFrame:
    """Return the live rows of ``videos`` (default: all videos) with their creator and latest ``metric_cols``.

    With ``tracked_only``, snapshots and links are filtered to tracked creators' videos before any aggregation.
    """
    df = tables["videos"] if videos is None else videos
    creators = tracked_creators(tables) if tracked_only else tables["creators"]
    tracked_ids = None
    if tracked_only and (metric_cols or hashtag_stats):
        tracked_ids = materialize_if_large(
            features.get_live_videos(tables["videos"], creators).select("video_id")
        )
        df = df.join(tracked_ids, "video_id", "semi")

    def filter_to_tracked(facts: DataFrame, salt_col: str) -> DataFrame:
        return (
            facts
            if tracked_ids is None
            else skew_aware_join(
                facts, tracked_ids, "video_id", "semi", spread_by=[salt_col]
            )
        )

    if metric_cols:
        df = features.with_latest_metrics(
            df,
            filter_to_tracked(latest_snapshot_candidates(tables), "snapshot_id"),
            metric_cols,
        )
    if hashtag_stats:
        stats = hashtags.compute_video_hashtag_stats(
            filter_to_tracked(tables["video_hashtags"], "tag_id"), tables["hashtags"]
        )
        df = features.with_hashtag_stats(df, stats)
    return features.get_live_videos(df, creators, skewed_like=tables["videos"])


def scored_without_models(
    tables: Tables, *, hashtag_stats: bool = False, tracked_only: bool = False
) -> DataFrame:
    """Return live videos with views, engagement rate, labels and fallback scores in place of model scores."""
    live_df = live_videos(
        tables,
        features.HEADLINE_METRICS,
        hashtag_stats=hashtag_stats,
        tracked_only=tracked_only,
    )
    return features.with_fallback_scores(features.with_labels(live_df))


def videos_with_products(tables: Tables) -> DataFrame:
    links = tables["video_products"] if "video_products" in tables else None
    return features.with_product_count(tables["videos"], links)


def feature_view(
    tables: Tables, as_of: datetime, *, tracked_only: bool = False
) -> DataFrame:
    """Return all features, one row per live video. Video ages are computed relative to ``as_of``."""
    live_df = live_videos(
        tables,
        (*features.AUDIENCE_METRICS, *features.SALES_METRICS),
        hashtag_stats=True,
        tracked_only=tracked_only,
        videos=features.with_content_features(videos_with_products(tables)),
    )
    features_df = features.with_commerce_features(
        features.with_labels(features.with_velocity(live_df, timestamp_lit(as_of)))
    )
    aliases = {
        "nlp_text": "title_brief",
        "total_sale_cnt_num": "sales_count",
        "total_gmv_amt_usd": "gmv_usd",
    }
    return features_df.withColumns(
        {name: col(source) for name, source in aliases.items()}
    ).select(*FEATURE_COLUMNS)


def untagged_videos(tables: Tables) -> DataFrame:
    """Return uncategorized live videos with their hashtag text."""
    return live_videos(
        tables,
        hashtag_stats=True,
        videos=categorized_videos(tables).filter(isnull("core_category")),
    )


def rule_tagged_videos(tables: Tables) -> DataFrame:
    """Return videos categorized by rules. Using only these avoids training the classifier on its own predictions."""
    return categorized_videos(tables).filter(
        (col("tagging_method") == "rule_based") & isnotnull("core_category")
    )


def category_dataset(tables: Tables) -> DataFrame:
    """Return the category classifier's training set: ``video_id``, ``combined_text`` and ``core_category``."""
    live_df = live_videos(tables, hashtag_stats=True, videos=rule_tagged_videos(tables))
    return features.with_combined_text(live_df).select(
        "video_id", "combined_text", "core_category"
    )


def daily_totals(tables: Tables, creators: DataFrame | None = None) -> DataFrame:
    """Return daily totals per creator. If distinct ``creators`` are given, filter the history to them first."""
    history = tables["metric_snapshots"]
    videos = tables["videos"].select("video_id", "influencer_id")
    if creators is not None:
        videos = materialize_if_large(
            skew_aware_join(
                videos, creators, "influencer_id", "semi", spread_by=["video_id"]
            )
        )
        history = skew_aware_join(
            history,
            videos.select("video_id"),
            "video_id",
            "semi",
            spread_by=["snapshot_id"],
        )
    return snapshots.compute_creator_daily_totals(history, videos)


def scored_hashtags(tables: Tables) -> DataFrame:
    return hashtag_advice.score_hashtags(
        tables["hashtags"], tables["hashtag_trend_history"]
    )


def hashtag_links(tables: Tables, *video_columns: str) -> DataFrame:
    """Return the distinct links between known hashtags and known videos, including deleted videos."""
    videos = tables["videos"].select("video_id", *video_columns)
    return hashtags.get_valid_links(
        tables["video_hashtags"], tables["hashtags"], videos
    )
