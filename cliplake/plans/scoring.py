"""Daily scoring jobs. Each processes all users in one pass and commits its outputs in a single transaction.

Video scores and recommendations are computed once per creator, regardless of how many users track that creator.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cliplake.models.category import CategoryModel
from cliplake.models.clusters import ClusterModel
from cliplake.models.forecaster import Forecaster
from cliplake.models.shelf import ModelShelf
from cliplake.models.summarizer import Summarizer, summarize_text
from cliplake.models.tier import TierModel
from cliplake.models.viral import ViralModel
from cliplake.operators import (
    accounts,
    content,
    digests,
    features,
    hashtag_advice,
    predictions,
    series,
    slots,
)
from cliplake.plans import outputs, readiness, registry, tagging, training, views
from cliplake.plans.outputs import ScoringRun
from cliplake.session import materialize, run_concurrently
from cliplake.sources.store import Transaction, StoreVersion, TableStore

RULE_RECOMMENDER = "rule_based_recommender"

RECOMMENDATION_INPUT_COLUMNS = (
    "video_id",
    "influencer_id",
    "title_brief",
    "hashtag_text",
    "duration_seconds",
    "published_at",
    *features.HEADLINE_METRICS,
)


@dataclass(frozen=True)
class RecommendationBatch:
    """New ``recommendations`` keyed by output type, and the eligible users' ``accounts`` they were built for."""

    recommendations: dict[str, DataFrame]
    accounts: DataFrame


def _materialize_eligible_accounts(stored: StoreVersion) -> DataFrame:
    return materialize(views.eligible_accounts(stored), "accounts")


def _distinct_users(served: DataFrame) -> DataFrame:
    return served.select("user_id").distinct()


def _build_recommendations(
    stored: StoreVersion,
    served: DataFrame,
    content_recs: DataFrame,
    posting_slots: DataFrame,
) -> RecommendationBatch:
    candidates = hashtag_advice.select_trending_candidates(
        views.scored_hashtags(stored)
    )
    recommendations = {
        "content": accounts.join_to_accounts(
            served, content.with_description(content_recs)
        ),
        "schedule": accounts.join_to_accounts(
            served, slots.with_reasoning(posting_slots)
        ),
        "hashtag": hashtag_advice.with_reasoning(
            hashtag_advice.recommend_trending(served, candidates)
        ),
    }
    return RecommendationBatch(recommendations, served)


def advise_by_rules(stored: StoreVersion) -> RecommendationBatch:
    """Build content, schedule and hashtag recommendations from engagement metrics alone."""
    tracked_videos = views.live_videos(
        stored, features.HEADLINE_METRICS, hashtag_stats=True, tracked_only=True
    )
    videos, served = run_concurrently(
        stored.spark,
        partial(
            materialize,
            tracked_videos.select(*RECOMMENDATION_INPUT_COLUMNS),
            "tracked-videos",
        ),
        partial(_materialize_eligible_accounts, stored),
    )
    return _build_recommendations(
        stored,
        served,
        content.recommend_by_rules(videos),
        slots.rank_best_slots(videos, slots.RULE_FORMULA),
    )


def store_recommendations(
    change: Transaction, advice: RecommendationBatch, run: ScoringRun
) -> None:
    outputs.replace_recommendations(
        change, advice.recommendations, _distinct_users(advice.accounts), run
    )


def score_by_rules(warehouse: TableStore, run: ScoringRun) -> None:
    """Run the rule-based daily job. Users who track no live video are skipped and keep their existing outputs."""
    with warehouse.change() as change:
        run_concurrently(
            warehouse.spark,
            partial(
                registry.register_if_absent,
                change,
                RULE_RECOMMENDER,
                "rule_based",
                run.version,
                run.midnight,
            ),
            lambda: store_recommendations(change, advise_by_rules(change), run),
        )


def _store_forecasts(
    change: Transaction,
    model: Forecaster,
    totals: DataFrame,
    served: DataFrame,
    run: ScoringRun,
) -> None:
    histories = series.resampled_history(
        totals, served.select("influencer_id").distinct()
    )
    forecasts = accounts.join_to_accounts(served, model.forecast(histories, run.day))
    outputs.replace_forecasts(change, forecasts, _distinct_users(served), run)


def retrain_and_forecast(
    warehouse: TableStore, shelf: ModelShelf, run: ScoringRun
) -> DataFrame:
    """Retrain the forecaster on all history, replace eligible users' forecasts, and return the forecast table."""
    with warehouse.change() as change:
        totals, served = run_concurrently(
            warehouse.spark,
            partial(
                materialize,
                views.daily_totals(change).drop("closing_views"),
                "daily-totals",
            ),
            partial(_materialize_eligible_accounts, change),
        )
        _store_forecasts(
            change,
            training.train_forecaster(totals, shelf, run.version),
            totals,
            served,
            run,
        )
    return warehouse["forecasts"]


def refresh_content_recommendations(
    warehouse: TableStore, shelf: ModelShelf, run: ScoringRun
) -> DataFrame:
    """Replace only the content recommendations, using the saved viral and cluster models.

    Returns the topic recommendations stored for this run.
    """
    viral_model = shelf.load(ViralModel, run.version)
    cluster_model = shelf.load(ClusterModel, run.version)
    with warehouse.change() as change:
        videos = cluster_model.assign(
            viral_model.score(
                views.feature_view(change, run.midnight, tracked_only=True)
            )
        )
        tier = col("label_engagement_tier").alias("engagement_tier")
        scored = materialize(
            videos.select(
                *RECOMMENDATION_INPUT_COLUMNS, "viral_probability", "cluster_id", tier
            ),
            "scored-videos",
        )
        served = _materialize_eligible_accounts(change)
        content_recs = accounts.join_to_accounts(
            served, content.with_description(content.recommend_from_scores(scored))
        )
        store_recommendations(
            change, RecommendationBatch({"content": content_recs}, served), run
        )
    return warehouse[outputs.get_table_name("content")].filter(
        run.owns("content") & (col("content_type") == "topic")
    )


@dataclass(frozen=True)
class Models:
    """The saved models for one version. Tagging falls back to the lexicon if there is no category classifier."""

    viral: ViralModel
    tier: TierModel
    clusters: ClusterModel
    forecaster: Forecaster
    category: CategoryModel | None = None

    @classmethod
    def load(cls, shelf: ModelShelf, version: str) -> "Models":
        model_classes = [ViralModel, TierModel, ClusterModel, Forecaster]
        if shelf.entry(CategoryModel, version):
            model_classes.append(CategoryModel)
        return cls(
            *run_concurrently(
                shelf.spark,
                *(
                    partial(shelf.load, model_cls, version)
                    for model_cls in model_classes
                )
            )
        )

    def score(self, videos: DataFrame) -> DataFrame:
        return self.clusters.assign(self.tier.score(self.viral.score(videos)))


def _score_and_recommend(
    change: Transaction,
    models: Models,
    served: DataFrame,
    run: ScoringRun,
    summarizer: Summarizer | None,
) -> None:
    videos = models.score(views.feature_view(change, run.midnight, tracked_only=True))
    scored = materialize(
        videos.select(
            *RECOMMENDATION_INPUT_COLUMNS, "title_full", *predictions.SCORE_COLUMNS
        ),
        "scored-videos",
    )
    digest = (
        col("digest")
        if summarizer is None
        else summarize_text(col("digest"), summarizer)
    )
    creator_digests = digests.build_creator_digest(scored).select(
        "influencer_id", digest.alias("digest")
    )
    content_recs = content.recommend_from_scores(scored).join(
        creator_digests, "influencer_id"
    )
    batch = _build_recommendations(
        change, served, content_recs, slots.rank_best_slots(scored, slots.MODEL_FORMULA)
    )
    run_concurrently(
        change.spark,
        partial(store_recommendations, change, batch, run),
        partial(
            outputs.upsert_predictions,
            change,
            accounts.join_account_videos(served, scored),
            run,
        ),
    )


def score_with_models(
    warehouse: TableStore,
    model_source: ModelShelf | Models,
    run: ScoringRun,
    summarizer: Summarizer | None = None,
) -> None:
    """Run the daily job: tag new videos, score tracked ones, and update predictions, recommendations and forecasts.

    The job fails without committing if input is missing, a model is missing or broken, or no current recommendation
    would remain. Content recommendations include a digest of the creator's top videos, shortened by ``summarizer``
    if one is given.
    """
    with warehouse.change() as change:
        counts = readiness.require(readiness.count_inputs(change))
        models = (
            model_source
            if isinstance(model_source, Models)
            else Models.load(model_source, run.version)
        )
        served = _materialize_eligible_accounts(change)
        totals = views.daily_totals(change, served.select("influencer_id").distinct())
        run_concurrently(
            warehouse.spark,
            partial(_score_and_recommend, change, models, served, run, summarizer),
            partial(
                tagging.add_missing_categories, change, models.category, run.version
            ),
            partial(_store_forecasts, change, models.forecaster, totals, served, run),
        )
        counts |= readiness.require(readiness.count_outputs(change, run))
    readiness.write_summary(warehouse, run, counts)
