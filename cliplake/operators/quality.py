"""Data quality checks. Feed validation reports every failed rule; staging validation decides which rows can load.

Both add ``is_valid`` instead of dropping rows, so invalid records can be counted and inspected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from cliplake.functions.text import is_not_blank, null_as_empty
from cliplake.operators.skew import materialize_if_large, skew_aware_join
from cliplake.operators.staging import VIDEO_ARRIVAL_KEYS, VIDEO_ORDER


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    arrival_keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_repeat``, true for all but the first row per key by ``order_by`` (default: the unique ``arrival_keys``).

    A window would send all duplicates of a key, or all blank keys, to one task. Instead, an aggregation finds the
    first row of each duplicated key and only those keys are joined back. If there are few, the wide rows are not shuffled.
    """
    sort_key = struct(*(order_by or arrival_keys))
    keyed_df = df.withColumn("_key", struct(*keys))
    key_stats_df = keyed_df.groupBy("_key").agg(
        F.min(sort_key).alias("_first"), count("*").alias("rows")
    )
    duplicate_keys_df = materialize_if_large(
        key_stats_df.filter("rows > 1").drop("rows")
    )
    joined_df = skew_aware_join(
        keyed_df, duplicate_keys_df, "_key", "left", spread_by=arrival_keys
    )
    return joined_df.withColumn(
        "is_repeat", coalesce(sort_key != col("_first"), lit(False))
    ).drop("_key", "_first")


def _with_all_errors(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    errors = array_compact(
        array(*(when(is_violated, error) for error, is_violated in rules.items()))
    )
    return (
        df.withColumn("errors", errors)
        .withColumn("is_valid", size("errors") == 0)
        .drop("is_repeat")
    )


def _with_first_error(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    first_error = coalesce(
        *(when(is_violated, error) for error, is_violated in rules.items())
    )
    validated_df = df.withColumn("validation_error", first_error).withColumn(
        "is_valid", isnull("validation_error")
    )
    return validated_df.drop("is_repeat")


def validate_videos(videos_df: DataFrame, run_col: str = "run_at") -> DataFrame:
    """Add ``errors`` and ``is_valid`` to normalized or staged videos. Duplicates are detected per feed and run."""
    has_id = null_as_empty("video_id") != ""
    return _with_all_errors(
        flag_duplicates(
            videos_df, [run_col, "data_source", "video_id"], VIDEO_ARRIVAL_KEYS
        ),
        {
            "missing_video_id": ~has_id,
            "missing_title": null_as_empty("title_full") == "",
            "missing_published_at": isnull("published_at"),
            "negative_views": col("views_num") < 0,
            "negative_likes": col("likes_num") < 0,
            "negative_gmv": (
                col("gmv_usd") < 0 if "gmv_usd" in videos_df.columns else lit(False)
            ),
            "negative_duration": col("duration_seconds") < 0,
            "duplicate": has_id & col("is_repeat"),
        },
    )


def validate_hashtags(hashtags_df: DataFrame, run_col: str = "run_at") -> DataFrame:
    """Add ``errors`` and ``is_valid`` to normalized hashtag records. Duplicates are detected per run."""
    has_id = null_as_empty("tag_id") != ""
    return _with_all_errors(
        flag_duplicates(hashtags_df, [run_col, "tag_id"], ["arrival_id"]),
        {
            "missing_tag_id": ~has_id,
            "missing_tag_title": null_as_empty("tag_title") == "",
            "negative_video_count": col("video_count_num") < 0,
            "negative_views_count": col("views_count_num") < 0,
            "duplicate": has_id & col("is_repeat"),
        },
    )


def validate_staged_videos(staged_df: DataFrame) -> DataFrame:
    """Add the first ``validation_error`` and ``is_valid``. At most one row per run and video is valid across both feeds."""
    return _with_first_error(
        flag_duplicates(
            staged_df, ["run_at", "video_id"], VIDEO_ARRIVAL_KEYS, VIDEO_ORDER
        ),
        {
            "missing_video_id": ~is_not_blank("video_id"),
            "duplicate_in_batch": col("is_repeat"),
            "missing_published_at": isnull("published_at"),
            "negative_views": col("views_num") < 0,
            "negative_gmv": least("gmv_usd", "total_gmv_amt_usd") < 0,
        },
    )


def validate_staged_hashtags(staged_df: DataFrame) -> DataFrame:
    """Add the first ``validation_error`` and ``is_valid``. At most one row per run and hashtag is valid."""
    return _with_first_error(
        flag_duplicates(staged_df, ["run_at", "tag_id"], ["arrival_id"]),
        {
            "missing_tag_id": ~is_not_blank("tag_id"),
            "duplicate_in_batch": col("is_repeat"),
            "missing_tag_title": ~is_not_blank("tag_title"),
        },
    )


def validation_report(*validated_dfs: DataFrame) -> DataFrame:
    """Aggregate feed or staging validation results into one ``value`` per run and ``metric``, across all inputs.

    ``total``, ``valid`` and ``invalid`` are always reported, plus ``error:<name>`` for each error that occurs.
    """
    combined_df = None
    for df in validated_dfs:
        errors = (
            col("errors")
            if "errors" in df.columns
            else array_compact(array("validation_error"))
        )
        errors_df = df.select("run_at", errors.alias("errors"))
        combined_df = (
            errors_df if combined_df is None else combined_df.unionByName(errors_df)
        )

    record_count = col("count")
    is_valid = size("errors") == 0

    def build_metric(name: Column, value: Column) -> Column:
        return struct(name.alias("metric"), value.alias("value"))

    metrics = concat(
        array(
            build_metric(lit("total"), record_count),
            build_metric(lit("valid"), when(is_valid, record_count).otherwise(0)),
            build_metric(lit("invalid"), when(is_valid, 0).otherwise(record_count)),
        ),
        transform(
            "errors",
            lambda error: build_metric(concat(lit("error:"), error), record_count),
        ),
    )
    metrics_df = (
        combined_df.groupBy("run_at", "errors")
        .count()
        .select("run_at", inline(metrics))
    )
    return metrics_df.groupBy("run_at", "metric").agg(F.sum("value").alias("value"))
