"""Tracked accounts: the user-to-creator mapping, and benchmarks of a user's own accounts against competitors.

Recommendations depend only on the creator, so they are computed once per creator and then joined to the accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    when,
)

from cliplake.functions.numbers import sum_as_decimal, coalesce_zero, integer_divide
from cliplake.operators.ranking import first_per_key
from cliplake.operators.skew import (
    materialize_if_large,
    many_to_many_join,
    skew_aware_join,
)

ACCOUNT_KEYS = ("user_id", "influencer_id")

# Precedence order for deduplication when a user tracks a creator more than once. Unlisted types rank last.
TRACKING_TYPES = ("own", "competitor", "inspiration")

_RATE_LEVEL_KEYS = ("user_id", "step", "remainder")


def get_active_accounts(tracked_accounts: DataFrame, creators: DataFrame) -> DataFrame:
    """Return one row per user and actively tracked creator, with its ``tracking_type``. Unknown creators are dropped."""
    precedence = coalesce_zero(
        array_position(lit(list(TRACKING_TYPES)), col("tracking_type"))
    )
    active_accounts = tracked_accounts.filter(col("is_active") == 1)
    accounts = first_per_key(
        active_accounts,
        ACCOUNT_KEYS,
        [precedence == 0, precedence, "tracking_id"],
        ["tracking_type"],
    )
    creator_ids = creators.select("influencer_id")
    return skew_aware_join(
        accounts,
        creator_ids,
        "influencer_id",
        spread_by=["user_id"],
        skewed_like=active_accounts,
    )


def join_to_accounts(accounts: DataFrame, per_creator_df: DataFrame) -> DataFrame:
    """Join each creator's rows to every account that tracks the creator. Expects few rows per creator."""
    joined = skew_aware_join(
        accounts.select(*ACCOUNT_KEYS),
        per_creator_df,
        "influencer_id",
        spread_by=["user_id"],
    )
    return joined.select(
        *ACCOUNT_KEYS,
        *(name for name in per_creator_df.columns if name != "influencer_id"),
    )


def join_account_videos(accounts: DataFrame, videos: DataFrame) -> DataFrame:
    """Join each account to its creator's videos, returning one row per account and video."""
    return many_to_many_join(
        videos, accounts, "influencer_id", left_id="video_id", right_id="user_id"
    )


def get_eligible_users(accounts: DataFrame, live_videos: DataFrame) -> DataFrame:
    """Return the users who track at least one live video. Scoring produces output only for these users."""
    return (
        join_to_accounts(accounts, live_videos.select("influencer_id").distinct())
        .select("user_id")
        .distinct()
    )


def filter_accounts_by_users(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the accounts that belong to ``users``, which must already be deduplicated."""
    return skew_aware_join(accounts, users, "user_id", spread_by=["influencer_id"])


def _aggregate_creator_totals(videos: DataFrame) -> DataFrame:
    """Aggregate per-creator totals, encoding the mean rate as two integers: ``step`` (0.0001 units) and ``remainder``."""
    video_count = count("*")
    total_basis_points = (F.sum("engagement_rate_num") * 10_000).cast("bigint")
    remainder = pmod(total_basis_points, video_count)
    return videos.groupBy("influencer_id").agg(
        video_count.alias("video_count"),
        sum_as_decimal("views_num").alias("views"),
        F.sum("engagement_rate_num").alias("rates"),
        integer_divide(total_basis_points - remainder, video_count).alias("step"),
        integer_divide(remainder.cast("decimal(19,0)") * 10**18, video_count).alias(
            "remainder"
        ),
    )


def _rank_against_competitors(account_totals: DataFrame) -> DataFrame:
    """Rank each distinct mean rate of a user's accounts against the user's competitors, and add their pooled means.

    The competitors above a rate are those in higher steps, counted from a per-user histogram, plus those with a
    higher remainder in the same step. This avoids putting all of a user's accounts in one window partition.
    """

    def count_competitors_above(partition_cols: list[str], order_col: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce_zero(F.sum("rivals").over(preceding_window))

    def pooled_mean(total_col: str) -> Column:
        return F.sum(total_col).over(user_window).cast("double") / F.sum(
            "video_count"
        ).over(user_window)

    user_window = Window.partitionBy("user_id")
    is_competitor = col("tracking_type") == "competitor"
    total_cols = ("video_count", "views", "rates")
    rate_levels = account_totals.groupBy(*_RATE_LEVEL_KEYS).agg(
        count_if(is_competitor).alias("rivals"),
        *(F.sum(when(is_competitor, col(name))).alias(name) for name in total_cols),
    )
    histogram = rate_levels.groupBy("user_id", "step").agg(
        *(F.sum(name).alias(name) for name in ("rivals", *total_cols))
    )
    step_stats = histogram.select(
        "user_id",
        "step",
        count_competitors_above(["user_id"], "step").alias("in_higher_steps"),
        F.sum("rivals").over(user_window).alias("competitor_count"),
        pooled_mean("views").alias("competitor_avg_views"),
        pooled_mean("rates").alias("competitor_avg_engagement_rate"),
    )
    rank = (
        col("in_higher_steps")
        + count_competitors_above(["user_id", "step"], "remainder")
        + 1
    )
    return (
        rate_levels.drop(*total_cols)
        .join(step_stats, ["user_id", "step"])
        .withColumn("engagement_rank", rank)
    )


def build_competitor_benchmark(accounts: DataFrame, videos: DataFrame) -> DataFrame:
    """Compare each own account's mean views and engagement rate with the user's competitors, and rank it among them.

    An agency can have many own accounts and competitors, so the two are never joined pairwise. Ties are exact.
    """
    benchmark_accounts = accounts.filter(col("tracking_type").isin("own", "competitor"))
    account_totals = materialize_if_large(
        skew_aware_join(
            benchmark_accounts,
            _aggregate_creator_totals(videos),
            "influencer_id",
            spread_by=["user_id"],
        )
    )
    own_accounts = account_totals.filter(col("tracking_type") == "own")
    return skew_aware_join(
        own_accounts,
        _rank_against_competitors(account_totals),
        _RATE_LEVEL_KEYS,
        spread_by=["influencer_id"],
    ).select(
        *ACCOUNT_KEYS,
        "video_count",
        (col("views").cast("double") / col("video_count")).alias("avg_views"),
        (col("rates").cast("double") / col("video_count")).alias("avg_engagement_rate"),
        "competitor_count",
        "competitor_avg_views",
        "competitor_avg_engagement_rate",
        "engagement_rank",
    )
