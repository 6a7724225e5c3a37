"""Assign categories to feed records and hashtags using the lexicon or a trained model."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    lower,
    try_divide,
    when,
)

from cliplake.functions import text
from cliplake.functions.numbers import coalesce_zero
from cliplake.operators.ranking import first_per_key
from cliplake.operators.skew import skew_aware_join


class Tagger(Protocol):
    """Interface shared by the lexicon and the category model."""

    def tag(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``category``, ``confidence_score`` and ``tagging_method``.

        ``df`` must be unique on ``key`` and contain ``title_full``, ``title_brief`` and ``hashtag_text``.
        """


def tag_records(records: DataFrame, tagger: Tagger) -> DataFrame:
    """Tag the parsed records of one video feed. For library records, caption hashtags are also used as input."""
    if "hashtag_text" in records.columns:
        return tagger.tag(records, "arrival_id")
    hashtag_text = (
        array_join("extracted_hashtags", " ")
        if "extracted_hashtags" in records.columns
        else lit("")
    )
    return tagger.tag(
        records.withColumn("hashtag_text", hashtag_text), "arrival_id"
    ).drop("hashtag_text")


def to_category_rows(
    tagged_videos: DataFrame, version: str, *passthrough_cols: str
) -> DataFrame:
    """Project tagged videos to the category table schema."""
    category = col("category").alias("core_category")
    model_version = lit(version).alias("model_version")
    return tagged_videos.select(
        "video_id",
        *passthrough_cols,
        category,
        "confidence_score",
        "tagging_method",
        model_version,
    )


def tag_hashtags(
    hashtags: DataFrame, tagged_library: DataFrame, tagger: Tagger
) -> DataFrame:
    """Add ``tag_name``, ``category``, ``votes`` and ``method`` to hashtag records.

    Each use of a tag in a caption from the same run counts as a vote for that video's category, with ties broken by
    the earliest vote. A tag that appears in no caption falls back to running the tagger on its name.
    """
    tag_usages = tagged_library.select(
        "run_at",
        "arrival_id",
        "category",
        explode_outer("extracted_hashtags").alias("tag"),
    )
    vote_counts = tag_usages.groupBy(
        lower("tag").alias("tag_name"), "run_at", col("category").alias("elected")
    ).agg(count("*").alias("votes"), F.min("arrival_id").alias("first_vote"))
    top_categories = first_per_key(
        vote_counts,
        ["tag_name", "run_at"],
        [-col("votes"), "first_vote"],
        ["elected", "votes"],
    )

    normalized_hashtags = hashtags.withColumn(
        "tag_name", text.tag_name(text.null_as_empty("tag_title"))
    )
    tagger_inputs = {
        "title_full": col("tag_name"),
        "title_brief": col("tag_name"),
        "hashtag_text": lit(""),
    }
    tagged_by_name = tagger.tag(
        normalized_hashtags.withColumns(tagger_inputs), "arrival_id"
    )
    method = when(isnotnull("elected"), "votes").when(
        col("tagging_method") == "rule_based", "lexicon"
    )
    return skew_aware_join(
        tagged_by_name,
        top_categories,
        ["tag_name", "run_at"],
        "left",
        spread_by=["arrival_id"],
    ).select(
        *normalized_hashtags.columns,
        coalesce("elected", "category").alias("category"),
        coalesce_zero("votes").alias("votes"),
        method.otherwise("model").alias("method"),
    )


def compute_category_distribution(
    video_categories: DataFrame, lexicon_table: DataFrame
) -> DataFrame:
    """Return the ``video_count`` and ``percentage`` of each lexicon category, including categories with no videos."""
    counts = video_categories.groupBy(col("core_category").alias("category")).agg(
        count("*").alias("video_count")
    )
    percentage = try_divide(
        col("video_count") * 100, counts.agg(F.sum("video_count")).scalar()
    )
    distribution = counts.withColumn("percentage", percentage)
    return (
        lexicon_table.select("category")
        .distinct()
        .join(distribution, "category", "left")
        .fillna(0)
    )
