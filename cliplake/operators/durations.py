"""Suggested video duration per creator: the median duration of the top quartile of videos by engagement rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from cliplake.functions.numbers import decimal_lit, coalesce_zero
from cliplake.operators.skew import materialize_if_large, skew_aware_join
from cliplake.session import materialize

TOP_QUANTILE = 0.75


def _rate_and_duration_columns() -> list[Column]:
    return [
        col("engagement_rate_num").alias("rate"),
        coalesce_zero("duration_seconds").alias("duration"),
    ]


def _compute_exact_quantile(
    value_counts: DataFrame, keys: list[str], value_col: str, quantile: float
) -> DataFrame:
    """Return the number of ``videos`` and the exact, linearly interpolated ``quantile`` of ``value_col`` per key.

    The window runs over a histogram with one row per distinct value, so it does not scale with a creator's video count.
    """
    key_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, value_col)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "reached": F.sum("count").over(key_window.orderBy(value_col)),
                "videos": F.sum("count").over(key_window),
            }
        )
    )
    position = (col("videos") - 1) * decimal_lit(quantile)

    def value_at(index: Column) -> Column:
        return F.min(when(col("reached") > index, col(value_col)))

    weight = (position - floor(position)).cast("decimal(4,4)")
    return (
        histogram.groupBy(*keys, "videos")
        .agg(
            value_at(floor(position)).alias("below"),
            value_at(ceil(position)).alias("above"),
        )
        .select(
            *keys,
            "videos",
            (col("below") * (1 - weight) + col("above") * weight).alias("quantile")
        )
    )


def compute_best_duration(videos: DataFrame) -> DataFrame:
    """Return each creator's ``video_count``, ``rate_cut``, and the count and median duration of videos meeting it."""
    value_counts = materialize_if_large(
        videos.groupBy("influencer_id", *_rate_and_duration_columns()).count()
    )
    thresholds = _compute_exact_quantile(
        value_counts, ["influencer_id"], "rate", TOP_QUANTILE
    ).toDF("influencer_id", "video_count", "rate_cut")
    with_thresholds = skew_aware_join(
        value_counts, thresholds, "influencer_id", spread_by=["rate", "duration"]
    )
    top_quartile = with_thresholds.filter(col("rate") >= col("rate_cut"))
    return _compute_exact_quantile(
        top_quartile, thresholds.columns, "duration", 0.5
    ).select(
        "influencer_id",
        "video_count",
        col("rate_cut").cast("double"),
        col("videos").alias("top_video_count"),
        col("quantile").cast("bigint").alias("suggested_duration"),
    )


def estimate_best_duration(videos: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate :func:`compute_best_duration` using mergeable sketches with relative rank error ``1 / accuracy``."""
    video_metrics = materialize(
        videos.select("influencer_id", "video_id", *_rate_and_duration_columns()),
        "rated-videos",
    )
    approx_thresholds = video_metrics.groupBy("influencer_id").agg(
        count("*").alias("video_count"),
        percentile_approx("rate", TOP_QUANTILE, accuracy).alias("rate_cut"),
    )
    # Sketch results depend on merge order, so materialise the thresholds to keep them stable across task retries.
    thresholds = materialize(approx_thresholds, "rate-cuts")
    return (
        skew_aware_join(
            video_metrics, thresholds, "influencer_id", spread_by=["video_id"]
        )
        .filter(col("rate") >= col("rate_cut"))
        .groupBy(*thresholds.columns)
        .agg(
            count("*").alias("top_video_count"),
            percentile_approx("duration", 0.5, accuracy).alias("suggested_duration"),
        )
    )
