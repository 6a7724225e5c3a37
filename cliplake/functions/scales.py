"""Thresholds for bucketing metrics into named tiers and ordinal codes."""

from collections.abc import Iterable
from dataclasses import dataclass
from operator import ge, gt

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from cliplake.functions.numbers import decimal_lit

VIRAL_VIEWS_THRESHOLD = 1_000_000

# The viral score is the weighted sum of these columns divided by 100.
VIRAL_SCORE_WEIGHTS = {
    "views_num": 0.3,
    "likes_num": 0.25,
    "shares_num": 0.25,
    "comments_num": 0.2,
}


@dataclass(frozen=True)
class TierScale:
    """Tiers defined by lower bounds, in descending order. Nulls and values below the last bound map to ``lowest``."""

    floors: dict[str, float]
    lowest: str | None
    floor_included: bool = True

    def label(self, value: Column) -> Column:
        return self._pick(value, self.floors, self.lowest)

    def code(self, value: Column) -> Column:
        """Return the ordinal code of the value's tier, starting at 0 for the lowest."""
        return self._pick(value, range(len(self.floors), 0, -1), 0)

    def _pick(
        self, value: Column, results: Iterable[str | int], default: str | int | None
    ) -> Column:
        compare = ge if self.floor_included else gt
        tiers = zip(self.floors.values(), results, strict=True)
        return coalesce(
            *(
                when(compare(value, decimal_lit(threshold)), result)
                for threshold, result in tiers
            ),
            lit(default),
        )


FOLLOWER_TIERS = TierScale(
    {"mega": 1_000_000, "macro": 100_000, "mid": 10_000, "micro": 1_000, "nano": 1},
    None,
)
COMPETITION_TIERS = TierScale(
    {"extreme": 10_000_000, "high": 1_000_000, "medium": 100_000}, "low"
)

# The feeds and the warehouse use different thresholds for revenue, engagement and duration.
FEED_REVENUE_TIERS = TierScale(
    {"top": 100_000, "high": 10_000, "medium": 1_000, "low": 0.01}, "no_sales"
)
SUMMARY_REVENUE_TIERS = TierScale(
    {"top": 10_000, "high": 1_000, "medium": 100, "low": 0.01}, "no_sales"
)
FEED_ENGAGEMENT_TIERS = TierScale({"viral": 0.15, "high": 0.10, "medium": 0.05}, "low")
LABEL_ENGAGEMENT_TIERS = TierScale({"high": 0.05, "medium": 0.02}, "low")
FEED_DURATION_TIERS = TierScale({"long": 60, "medium": 30, "short": 15}, "very_short")
MODEL_DURATION_TIERS = TierScale(
    {"very_long": 120, "long": 60, "medium": 30, "short": 15}, "very_short"
)

CATEGORY_ENGAGEMENT_TIERS = TierScale(
    {"high": 0.05, "medium": 0.02}, "low", floor_included=False
)
CATEGORY_VIRALITY_TIERS = TierScale(
    {"high": 70, "medium": 40}, "low", floor_included=False
)


def compute_viral_score() -> Column:
    """Compute the viral score from the four count columns as an exact decimal. The score has no upper bound."""
    return sum(
        col(name) * decimal_lit(weight) for name, weight in VIRAL_SCORE_WEIGHTS.items()
    ) * decimal_lit(0.01)
