"""Maintain the predictions table, which has one row per user, video and model version."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from cliplake.operators.upsert import MergePolicy, upsert

SCORE_COLUMNS = (
    "viral_prediction",
    "viral_probability",
    "engagement_tier",
    "engagement_confidence",
    "cluster_id",
)

PREDICTIONS_POLICY = MergePolicy(
    keys=("user_id", "video_id", "model_version"),
    order=("predicted_on",),
    overwrite=("influencer_id", *SCORE_COLUMNS, "predicted_on", "raw_response"),
    keep=("first_predicted_on",),
)


def cluster_label() -> Column:
    return concat(lit("cluster_"), "cluster_id").alias("cluster_label")


def merge_predictions(
    target_df: DataFrame | None,
    scored_df: DataFrame,
    prediction_date: date,
    model_version: str,
) -> DataFrame:
    """Upsert the scores of users' videos. ``raw_response`` exposes the scores to apps as JSON, grouped by model."""
    response = struct(
        struct("viral_prediction", "viral_probability").alias("viral"),
        struct(
            "engagement_tier", col("engagement_confidence").alias("confidence")
        ).alias("engagement"),
        struct("cluster_id", cluster_label()).alias("cluster"),
    )
    source_df = scored_df.withColumns(
        {
            "model_version": lit(model_version),
            "predicted_on": lit(prediction_date),
            "first_predicted_on": lit(prediction_date),
            "raw_response": to_json(response),
        }
    )
    return upsert(target_df, source_df, PREDICTIONS_POLICY).drop("change")
