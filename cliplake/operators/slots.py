"""Recommend posting slots (weekday and hour) for each creator, based on the performance of their past videos."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log10,
)

from cliplake.functions import times
from cliplake.functions.numbers import (
    RATE_TYPE,
    clamp,
    decimal_lit,
    sum_as_decimal,
    integer_divide,
)
from cliplake.operators.ranking import top_per_key


@dataclass(frozen=True)
class SlotFormula:
    """Slot score weights, and the maximum that each signal can add to the base confidence of 0.5."""

    log_views: float
    rate: float
    probability: float
    videos: float
    max_from_videos: float
    max_from_rate: float
    max_from_probability: float


MODEL_FORMULA = SlotFormula(
    0.30,
    45,
    0.20,
    0.05,
    max_from_videos=0.25,
    max_from_rate=0.15,
    max_from_probability=0.15,
)
RULE_FORMULA = SlotFormula(
    0.35, 55, 0, 0.10, max_from_videos=0.30, max_from_rate=1, max_from_probability=0
)

CONFIDENCE_PER_VIDEO = 0.05


def rank_best_slots(
    videos_df: DataFrame, formula: SlotFormula, limit: int = 5
) -> DataFrame:
    """Return each creator's top slots with ``rank_position`` and expected metrics. Undated videos are excluded."""
    probability = col("viral_probability") if formula.probability else lit(0)
    slots_df = (
        videos_df.filter(isnotnull("published_at"))
        .groupBy(
            "influencer_id",
            times.day_of_week("published_at").alias("day_of_week"),
            hour("published_at").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("sample_size"),
            sum_as_decimal("views_num").alias("views"),
            F.sum("engagement_rate_num").alias("rates"),
            F.sum(probability.cast("decimal(7,6)")).alias("probabilities"),
        )
    )
    views_sum = col("views")
    rate_sum = col("rates")
    probability_sum = col("probabilities")
    count = col("sample_size")
    score = (
        log10(greatest(views_sum.cast("double") / count, lit(0)) + 1)
        * formula.log_views
        + rate_sum.cast("double") / count * formula.rate
        + probability_sum.cast("double") / count * formula.probability
        + count * formula.videos
    )
    order_by = [F.round("slot_score", 9).desc(), "day_of_week", "hour_of_day"]
    top_slots_df = top_per_key(
        slots_df.withColumn("slot_score", score), ["influencer_id"], order_by, limit
    )

    # Cap the two sums rather than their means and divide once, so a confidence exactly at a midpoint rounds half up.
    decimal_count = count.cast("decimal(13,0)")
    rate_term = least(rate_sum, decimal_count * decimal_lit(formula.max_from_rate))
    probability_term = least(probability_sum, decimal_count) * decimal_lit(
        formula.max_from_probability
    )
    sample_size_term = least(
        decimal_count * decimal_lit(CONFIDENCE_PER_VIDEO),
        decimal_lit(formula.max_from_videos),
    )
    confidence = (
        decimal_lit(0.5)
        + sample_size_term
        + (rate_term + probability_term) / decimal_count
    )
    return top_slots_df.select(
        "influencer_id",
        "rank_position",
        "day_of_week",
        "hour_of_day",
        "sample_size",
        "slot_score",
        integer_divide(views_sum, count).alias("expected_views"),
        (rate_sum / decimal_count).cast(RATE_TYPE).alias("expected_engagement_rate"),
        clamp(confidence).cast(RATE_TYPE).alias("confidence_score"),
    )


def with_reasoning(slots_df: DataFrame) -> DataFrame:
    """Add a user-facing ``reasoning`` column that explains each slot recommendation."""
    reasoning = format_string(
        "%d earlier video(s) posted on a %s at %02d:00 averaged %d views and an engagement rate of %s.",
        "sample_size",
        times.day_name("day_of_week"),
        "hour_of_day",
        "expected_views",
        col("expected_engagement_rate").cast("string"),
    )
    return slots_df.withColumn("reasoning", reasoning)
