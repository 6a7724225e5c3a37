"""Recommendations for tracked accounts, and the daily jobs that store them."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cliplake.operators import content, hashtag_advice, predictions, slots
from cliplake.operators.accounts import join_to_accounts
from cliplake.plans import (
    collection,
    cycle,
    outputs,
    readiness,
    scoring,
    training,
    views,
)
from cliplake.plans.outputs import ScoringRun
from cliplake.plans.warehouse import DEFAULT_VERSION
from cliplake.queries.common import (
    DEFAULT_AS_OF_TIME,
    DEFAULT_AS_OF_DATE,
    open_tables,
    select_columns,
    create_scratch_model_store,
    create_scratch_store,
    create_scratch_warehouse,
)
from cliplake.session import materialize, run_concurrently


def score_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hashtag that has a title by engagement, reach, trend, revenue efficiency and competition."""
    scored = views.scored_hashtags(open_tables(spark, data_dir))
    return select_columns(
        scored,
        "tag_id trending_score is_rising recommendation_score recommendation_type",
    )


def hashtag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hashtags by latest trending score."""
    return select_columns(
        hashtag_advice.select_trending_candidates(
            views.scored_hashtags(open_tables(spark, data_dir))
        ),
        "tag_id rank_position tag_title trending_score is_rising avg_engagement_rate total_views competition_level",
    )


def recommend_hashtags(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Recommend the top 10 trending hashtags for every account of each user who tracks a live video."""
    tables = open_tables(spark, data_dir)
    candidates = hashtag_advice.select_trending_candidates(
        views.scored_hashtags(tables)
    )
    recommendations = hashtag_advice.recommend_trending(
        views.eligible_accounts(tables), candidates
    )
    return recommendations.withColumn(
        "valid_until", ScoringRun(run_date).stamp()["valid_until"]
    )


def rank_account_hashtags(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top-scoring hashtags that each tracked account already uses. ``limit`` is clamped to 1..50."""
    tables = open_tables(spark, data_dir)
    live_videos = views.live_videos(tables, tracked_only=True)
    scored_hashtags = views.scored_hashtags(tables)
    ranked = hashtag_advice.rank_creator_hashtags(
        live_videos, tables["video_hashtags"], scored_hashtags, limit
    )
    return join_to_accounts(views.accounts(tables), ranked)


def fallback_hashtags(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Recommend hashtags from keywords and the latest caption for accounts that have no hashtags to rank."""
    tables = open_tables(spark, data_dir)
    creators = views.tracked_creators(tables)
    non_deleted_videos = tables["videos"].filter(col("is_delete") == 0)
    recommendations = hashtag_advice.recommend_fallback_hashtags(
        creators,
        non_deleted_videos,
        tables["video_hashtags"],
        tables["hashtags"],
        limit,
    )
    return join_to_accounts(views.accounts(tables), recommendations)


def _recommend_account_slots(
    spark: SparkSession, data_dir: str, formula: slots.SlotFormula
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    top_slots = slots.rank_best_slots(
        views.scored_without_models(tables, tracked_only=True), formula
    )
    return join_to_accounts(views.accounts(tables), top_slots)


def recommend_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked account's top 5 posting slots, ranked by views, engagement and viral probability."""
    return _recommend_account_slots(spark, data_dir, slots.MODEL_FORMULA)


def recommend_slots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked account's top 5 posting slots, ranked by views and engagement without viral probability."""
    return _recommend_account_slots(spark, data_dir, slots.RULE_FORMULA)


def _recommend_account_content(
    spark: SparkSession, data_dir: str, recommend_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    scored = views.scored_without_models(tables, hashtag_stats=True, tracked_only=True)
    videos = materialize(
        scored.select(
            *scoring.RECOMMENDATION_INPUT_COLUMNS, *predictions.SCORE_COLUMNS
        ),
        "videos",
    )
    return select_columns(
        join_to_accounts(views.accounts(tables), recommend_fn(videos)),
        """user_id influencer_id content_type top_video_id suggested_keywords suggested_hashtags suggested_duration
        best_day best_hour confidence_score expected_engagement priority_level""",
    )


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a topic and format for each tracked account, based on its video with the highest viral probability."""
    return _recommend_account_content(spark, data_dir, content.recommend_from_scores)


def recommend_content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a topic and format for each tracked account, based on its video with the highest engagement rate."""
    return _recommend_account_content(spark, data_dir, content.recommend_by_rules)


def daily_scoring_rules(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Run the rule-based daily scoring job, and return one row per stored recommendation."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    scoring.score_by_rules(warehouse, ScoringRun(run_date))

    def select_output(
        output_name: str, kind: str, rank: str, item: str, score: str
    ) -> DataFrame:
        exprs = (
            f"{kind} AS kind",
            f"{rank} AS rank_position",
            f"{item} AS item",
            f"{score} AS score",
        )
        return warehouse[outputs.get_table_name(output_name)].selectExpr(
            "user_id", "influencer_id", *exprs, "valid_until"
        )

    return (
        select_output(
            "content", "content_type", "1", "top_video_id", "confidence_score"
        )
        .union(
            select_output(
                "schedule",
                "'slot'",
                "rank_position",
                "day_of_week || '-' || hour_of_day",
                "confidence_score",
            )
        )
        .union(
            select_output(
                "hashtag",
                "'hashtag'",
                "rank_position",
                "tag_id",
                "recommendation_score",
            )
        )
    )


def scoring_readiness(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Run the rule-based daily scoring job, and check that it had input rows and wrote current recommendations."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    scoring.score_by_rules(warehouse, ScoringRun(run_date))
    return readiness.run_checks(warehouse, ScoringRun(run_date))


def daily_scoring(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Train all models, run the daily scoring job with them, and return the stored row counts per user."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    model_store = create_scratch_model_store(spark)
    run = ScoringRun(run_date)
    training.train_all(warehouse.current(), model_store, run.midnight, run.version)
    scoring.score_with_models(warehouse, model_store, run)
    return outputs.count_rows_per_user(warehouse.current(), run)


def topic_advice(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Recommend to each tracked account the content cluster of its video with the highest viral probability."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    model_store = create_scratch_model_store(spark)
    run = ScoringRun(run_date)
    inputs = training.materialize_training_inputs(warehouse.current(), run.midnight)
    run_concurrently(
        spark,
        *(
            partial(train_fn, inputs, model_store)
            for train_fn in (training.train_viral, training.train_clusters)
        ),
    )
    return select_columns(
        scoring.refresh_content_recommendations(warehouse, model_store, run),
        """user_id influencer_id video_count top_video_id views_num engagement_rate_num viral_probability cluster_label
        description""",
    )


def load_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all models, load and score every run, and return a summary of the stored output per account."""
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    model_store = create_scratch_model_store(spark)
    training.train_all(warehouse.current(), model_store, DEFAULT_AS_OF_TIME)
    cycle.load_and_score(
        create_scratch_store(spark, "batches"),
        warehouse,
        model_store,
        collection.get_raw_feeds(tables),
    )
    snapshot = warehouse.current()
    return select_columns(
        outputs.count_rows_per_account(
            snapshot,
            views.eligible_accounts(snapshot),
            tables["videos"],
            DEFAULT_VERSION,
        ),
        """user_id influencer_id prediction_rows new_video_rows content_rows schedule_rows hashtag_rows forecast_rows
        expected_engagement top_tag_id first_forecast_date mean_viral_probability""",
    )
