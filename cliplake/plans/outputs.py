"""Scoring output tables, and the rules for which rows a new run overwrites."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from cliplake.operators.accounts import ACCOUNT_KEYS
from cliplake.operators.predictions import merge_predictions
from cliplake.operators.skew import skew_aware_join
from cliplake.plans.warehouse import DEFAULT_VERSION
from cliplake.session import run_concurrently
from cliplake.sources.store import Transaction, StoreVersion

VALID_DAYS = 14

# Identifies rows written by the scoring job, since people and other systems also add content recommendations.
CREATED_BY = "daily_scoring"

# The date partition column of each recommendation table. It also determines whether a row is current.
RECOMMENDATION_PARTITION_COLUMNS = {
    "content": "valid_until",
    "schedule": "valid_from",
    "hashtag": "valid_until",
}


@dataclass(frozen=True)
class ScoringRun:
    """A scoring run for one day and one model version."""

    day: date
    version: str = DEFAULT_VERSION

    @property
    def midnight(self) -> datetime:
        return datetime.combine(self.day, time())

    def stamp(self) -> dict[str, Column]:
        """Return the validity and audit columns added to this run's recommendations."""
        return {
            "valid_from": lit(self.day),
            "valid_until": lit(self.day + timedelta(days=VALID_DAYS)),
            "model_version": lit(self.version),
            "made_by": lit(CREATED_BY),
        }

    def owns(self, output: str) -> Column:
        """Return a predicate for the current rows this run owns. The rest are historical or belong to other writers."""
        is_unexpired = col("valid_until") >= self.day
        predicates = {
            "content": is_unexpired & (col("made_by") == CREATED_BY),
            "schedule": col("valid_from") == self.day,
            "hashtag": is_unexpired & (col("model_version") == self.version),
        }
        return coalesce(predicates[output], lit(False))


def get_table_name(output: str) -> str:
    return f"{output}_recommendations"


def _list_unexpired_partitions(
    snapshot: StoreVersion, output: str, day: date
) -> list[str]:
    table = get_table_name(output)
    return (
        [name for name in snapshot.partitions(table) if name >= day.isoformat()]
        if table in snapshot
        else []
    )


def _exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return skew_aware_join(df, users, "user_id", "anti", spread_by=["influencer_id"])


def replace_recommendations(
    change: Transaction,
    new_rows: Mapping[str, DataFrame],
    users: DataFrame,
    run: ScoringRun,
) -> None:
    """For each output, replace the rows that the run owns for ``users`` (which must be distinct) with ``new_rows``.

    Expired partitions are neither read nor rewritten, so the cost does not grow with the retained history.
    """

    def replace_output(output: str) -> None:
        df = new_rows[output].withColumns(run.stamp())
        partitions = _list_unexpired_partitions(change, output, run.day)
        if get_table_name(output) in change:
            existing = change.read(get_table_name(output), partitions)
            is_owned = run.owns(output)
            retained = existing.filter(~is_owned).unionByName(
                _exclude_users(existing.filter(is_owned), users)
            )
            df = df.unionByName(retained, allowMissingColumns=True)
        change.replace_partitions(
            get_table_name(output),
            df,
            col(RECOMMENDATION_PARTITION_COLUMNS[output]),
            clear=partitions,
        )

    run_concurrently(
        change.spark, *(partial(replace_output, output) for output in new_rows)
    )


def current_recommendations(snapshot: StoreVersion, run: ScoringRun) -> DataFrame:
    """Return the ``output`` and ``user_id`` of every stored recommendation that the run owns."""
    current = (
        snapshot.read(
            get_table_name(output),
            _list_unexpired_partitions(snapshot, output, run.day),
        )
        .filter(run.owns(output))
        .select(lit(output).alias("output"), "user_id")
        for output in RECOMMENDATION_PARTITION_COLUMNS
    )
    return reduce(DataFrame.union, current)


def replace_forecasts(
    change: Transaction, new_forecasts: DataFrame, users: DataFrame, run: ScoringRun
) -> None:
    """Replace all existing forecasts for ``users`` (which must be distinct) with ``new_forecasts``."""
    df = new_forecasts.withColumn("model_version", lit(run.version))
    if "forecasts" in change:
        df = df.unionByName(_exclude_users(change["forecasts"], users))
    change.replace("forecasts", df)


def upsert_predictions(change: Transaction, scored: DataFrame, run: ScoringRun) -> None:
    """Merge the scores of users' videos. The table is partitioned by version, so other versions are not touched."""
    existing = (
        change.read("predictions", [run.version]) if "predictions" in change else None
    )
    merged = merge_predictions(existing, scored, run.day, run.version)
    change.replace_partitions("predictions", merged, col("model_version"))


def count_rows_per_user(snapshot: StoreVersion, run: ScoringRun) -> DataFrame:
    """Return each user's current row count in every output table, and their mean predicted viral probability."""
    predictions = snapshot.read("predictions", [run.version]).withColumn(
        "output", lit("prediction")
    )
    forecasts = snapshot["forecasts"].select(lit("forecast").alias("output"), "user_id")
    df = predictions.unionByName(
        current_recommendations(snapshot, run).union(forecasts),
        allowMissingColumns=True,
    )
    outputs = ("prediction", *RECOMMENDATION_PARTITION_COLUMNS, "forecast")
    return df.groupBy("user_id").agg(
        *(
            count_if(col("output") == output).alias(f"{output}_rows")
            for output in outputs
        ),
        avg("viral_probability").alias("mean_viral_probability"),
    )


def count_rows_per_account(
    snapshot: StoreVersion, accounts: DataFrame, known_videos: DataFrame, version: str
) -> DataFrame:
    """Return each account's row count per output table across all dates, and a summary of its latest recommendations.

    ``new_video_rows`` counts the account's predictions for videos that are not in ``known_videos``.
    """
    known = known_videos.select("video_id", lit(True).alias("was_known"))
    predictions = skew_aware_join(
        snapshot.read("predictions", [version]),
        known,
        "video_id",
        "left",
        spread_by=["user_id"],
    )
    tables = {
        "prediction": predictions,
        **{
            name: snapshot[get_table_name(name)]
            for name in RECOMMENDATION_PARTITION_COLUMNS
        },
    }
    tables["forecast"] = snapshot["forecasts"]
    labelled = (df.withColumn("output", lit(output)) for output, df in tables.items())

    def latest_value(column: str, condition: str) -> Column:
        return max_by(column, when(expr(condition), col("valid_from")))

    totals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).groupBy(*ACCOUNT_KEYS)
    totals = totals.agg(
        *(
            count_if(col("output") == output).alias(f"{output}_rows")
            for output in tables
        ),
        count_if((col("output") == "prediction") & isnull("was_known")).alias(
            "new_video_rows"
        ),
        latest_value("expected_engagement", "content_type = 'format'").alias(
            "expected_engagement"
        ),
        latest_value("tag_id", "output = 'hashtag' AND rank_position = 1").alias(
            "top_tag_id"
        ),
        F.min("forecast_date").alias("first_forecast_date"),
        avg(when(col("output") == "prediction", col("viral_probability"))).alias(
            "mean_viral_probability"
        ),
    )
    return totals.join(accounts, list(ACCOUNT_KEYS), "semi")
