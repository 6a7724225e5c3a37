"""Text summaries of each creator's videos: a digest of the top videos, and weekly and monthly reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    min_by,
    split,
    struct,
    transform,
    trunc,
)

from cliplake.functions.text import empty_as_null, null_as_empty, trim_whitespace
from cliplake.operators.ranking import collect_in_rank_order, top_per_key

REPORT_KEYS = ("influencer_id", "period", "period_start")
NUM_SUMMARY_SENTENCES = 3


def _concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, treating nulls as empty strings."""
    return concat_ws("", *(lit(part) for part in parts))


def build_creator_digest(scored_videos: DataFrame, limit: int = 5) -> DataFrame:
    """Return each creator's top-ranked ``video_ids`` and a ``digest`` with one passage per video."""
    order_by = [
        desc("viral_probability"),
        desc("engagement_rate_num"),
        desc("views_num"),
        "video_id",
    ]
    passage = format_string(
        "%s [%s] %d views, rate %s, %s.",
        null_as_empty(coalesce(empty_as_null("title_full"), "title_brief")),
        "hashtag_text",
        "views_num",
        col("engagement_rate_num").cast("string"),
        "engagement_tier",
    )
    return (
        top_per_key(scored_videos, ["influencer_id"], order_by, limit)
        .groupBy("influencer_id")
        .agg(
            collect_in_rank_order("video_id").alias("video_ids"),
            array_join(collect_in_rank_order(passage), " ").alias("digest"),
        )
    )


def build_report_passages(videos: DataFrame) -> DataFrame:
    """Return a weekly and a monthly row per video with a publish date, each with a ``header`` and a ``passage``.

    A report's full text is its header followed by its passages sorted by ``place``, joined with spaces.
    """
    published_date = col("published_at").cast("date")
    period_starts = create_map(
        lit("weekly"),
        trunc(published_date, "week"),
        lit("monthly"),
        trunc(published_date, "month"),
    )
    fields = {
        "Title": "title_full",
        "Caption": "title_brief",
        "Tags": "hashtag_text",
        "Views": "views_num",
        "Rate": "engagement_rate_num",
    }
    passage = concat_ws(
        " ",
        *(_concat_text(f"{label}: ", col(name), ".") for label, name in fields.items()),
    )
    return (
        videos.filter(isnotnull("published_at"))
        .withColumn("passage", passage)
        .select("*", explode(period_starts).alias("period", "period_start"))
        .select(
            *REPORT_KEYS,
            _concat_text(
                col("period"), " report for ", col("influencer_display_name"), "."
            ).alias("header"),
            struct("published_at", "video_id").alias("place"),
            "passage",
        )
    )


def build_period_summaries(videos: DataFrame) -> DataFrame:
    """Return ``video_count``, ``source_length`` and the first three sentences of each weekly and monthly report.

    The header and first passage always contain at least three sentences, so the summary matches that of the full
    report without collecting all of a prolific creator's passages into one row.
    """
    opening_text = concat_ws(" ", "header", min_by("passage", "place"))
    reports = (
        build_report_passages(videos)
        .groupBy(*REPORT_KEYS, "header")
        .agg(
            count("*").alias("video_count"),
            (length("header") + F.sum(length("passage") + 1)).alias("source_length"),
            opening_text.alias("opening"),
        )
    )
    sentences = array_remove(
        transform(split("opening", r"\."), lambda sentence: trim_whitespace(sentence)),
        "",
    )
    summary = concat(
        array_join(F.slice(sentences, 1, NUM_SUMMARY_SENTENCES), ". "), lit(".")
    )
    return reports.select(
        *REPORT_KEYS, "video_count", "source_length", summary.alias("summary")
    )
