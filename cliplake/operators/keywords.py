"""Frequency-based keyword extraction from video captions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from cliplake.operators.ranking import top_per_key

# A keyword is a sequence of four or more digits or basic or accented Latin letters.
KEYWORD_PATTERN = "[a-z0-9À-ÿ]{4,}"

# Indonesian and English stop words. Words under four characters are omitted, since they never match the pattern.
STOP_WORDS = tuple(
    "yang dengan untuk dari pada dalam atau akan bisa agar lebih kamu kita with from this that into".split()
)
# Stop words for rule-based recommendations.
RULE_STOP_WORDS = tuple(
    "yang dari untuk dengan atau pada were akan bisa kamu kita mereka dong".split()
)


def extract_top_keywords(
    videos: DataFrame, key: str, limit: int = 8, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the most frequent ``title_brief`` keywords per ``key``. Ties are broken by code point order."""
    keyword = explode(regexp_extract_all(lower("title_brief"), lit(KEYWORD_PATTERN), 0))
    counts = (
        videos.select(key, keyword.alias("keyword"))
        .filter(~col("keyword").isin(*stop_words))
        .groupBy(key, "keyword")
        .agg(count("*").alias("occurrences"))
    )
    ranked = top_per_key(counts, [key], [desc("occurrences"), "keyword"], limit)
    return ranked.select(key, "rank_position", "keyword", "occurrences")
