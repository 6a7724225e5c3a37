"""Rule-based content classification using weighted keyword matches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    md5,
    struct,
    substring,
)

from cliplake.functions import text
from cliplake.operators.skew import materialize_if_large, skew_aware_join

BASE_CONFIDENCE = 0.70
CONFIDENCE_PER_POINT = 0.05
MAX_CONFIDENCE = 0.999999


@dataclass(frozen=True)
class TaggingRules:
    """Match weights per text column, and the fallback category for rows with no match.

    Without a ``fallback``, a hash of the full and brief titles picks the category, so unmatched videos are
    distributed evenly.
    """

    weights: dict[str, float]
    fallback: str | None = None


STANDARD_RULES = TaggingRules(
    {"title_full": 1.5, "title_brief": 1.0, "hashtag_text": 2.0}
)
CAPTION_ONLY_RULES = TaggingRules(
    {"title_full": 1.5, "title_brief": 1.0}, fallback="lifestyle"
)
BRIEF_FIRST_RULES = TaggingRules({"title_full": 1.5, "title_brief": 3.0})


class Lexicon:
    """A classifier backed by a table of ``keyword``, ``category`` and ``priority``. Only single words can match.

    The keywords stay in a DataFrame, used as an inverted index that tokens are hash-joined to, so lexicon size has
    little effect on performance. Only the names of the ``categories`` are collected to the driver.
    """

    def __init__(
        self, keywords: DataFrame, rules: TaggingRules = STANDARD_RULES
    ) -> None:
        self._rules = rules
        priorities = (
            keywords.groupBy("category")
            .agg(F.min("priority").alias("priority"))
            .select("priority", "category")
        )
        self.categories = [category for _, category in sorted(priorities.collect())]
        if not self.categories:
            raise ValueError("a lexicon needs at least one category")
        category_index = (
            array_position(lit(self.categories), col("category")).cast("int") - 1
        )
        self._index = keywords.select(
            "keyword", category_index.alias("place")
        ).distinct()

    def tag(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``category``, ``score``, ``confidence_score`` and ``tagging_method``. ``key`` must be unique in ``df``.

        Every occurrence of a keyword adds its column's weight to each category that lists it. Ties go to the
        category with the lower priority value.
        """
        fallback = self._rules.fallback
        category_names = lit(self.categories)
        score = coalesce(-col("_winner.cost"), lit(0.0))
        default_category = (
            lit(fallback) if fallback else get(category_names, self._bucket())
        )
        output_columns = {
            "score": score,
            "category": coalesce(
                get(category_names, col("_winner.place")), default_category
            ),
            "confidence_score": least(
                score * CONFIDENCE_PER_POINT + BASE_CONFIDENCE, lit(MAX_CONFIDENCE)
            ),
            "tagging_method": lit("rule_based"),
        }
        scored = df.join(
            materialize_if_large(self._winners(df, key)), key, "left"
        ).select(*df.columns, "_winner")
        return scored.withColumns(output_columns).drop("_winner")

    def _bucket(self) -> Column:
        digest = md5(
            concat(
                text.null_as_empty("title_full"),
                lit("_"),
                text.null_as_empty("title_brief"),
            )
        )
        return (
            conv(substring(digest, 1, 8), 16, 10).cast("bigint") % len(self.categories)
        ).cast("int")

    def _winners(self, df: DataFrame, key: str) -> DataFrame:
        """Return the top-scoring category for each row with a match. Only the matches are shuffled, and only once."""
        text_structs = (
            struct(lit(weight), lower(column))
            for column, weight in self._rules.weights.items()
        )
        weighted_texts = df.select(
            key, inline(array(*text_structs)).alias("weight", "text")
        )
        tokens = weighted_texts.select(
            key, "weight", explode(text.words("text")).alias("keyword")
        )
        matches = skew_aware_join(
            tokens, self._index, "keyword", spread_by=[key]
        ).repartition(key)
        totals = matches.groupBy(key, "place").agg((-F.sum("weight")).alias("cost"))
        return totals.groupBy(key).agg(F.min(struct("cost", "place")).alias("_winner"))
