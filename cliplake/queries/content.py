"""Video content queries: categories, digests, summaries and category insights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cliplake.models import evaluation, summarizer
from cliplake.operators import (
    categories,
    digests,
    features,
    insights,
    lexicon,
    normalize,
)
from cliplake.plans import exports, tagging, views
from cliplake.queries.common import (
    open_tables,
    select_columns,
    create_scratch_warehouse,
)
from cliplake.session import create_scratch_folder

# Spark config key for the directory of a pretrained summarization model.
SUMMARY_MODEL_SETTING = "spark.cliplake.summaryModel"


def _load_videos_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.live_videos(
        open_tables(spark, data_dir), features.HEADLINE_METRICS, hashtag_stats=True
    )


def _classify_live_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    live_videos = views.live_videos(
        tables, hashtag_stats=True, videos=views.categorized_videos(tables)
    )
    return lexicon.Lexicon(tables["category_lexicon"]).tag(live_videos, "video_id")


def classify_by_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each live video by weighted keyword matches in its title, brief and hashtags."""
    return select_columns(
        _classify_live_videos(spark, data_dir),
        "video_id category score confidence_score",
    )


def evaluate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon against the stored categories with per-class and weighted precision, recall and F1."""
    labelled_videos = _classify_live_videos(spark, data_dir).filter(
        isnotnull("core_category")
    )
    return evaluation.build_classification_report(
        labelled_videos, "core_category", "category"
    )


def tag_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a lexicon category for each uncategorized live video, and return the added tags."""
    return tagging.tag_new_videos(create_scratch_warehouse(spark, data_dir))


def reclassify_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify every video with the lexicon, store the tags, and return the category distribution."""
    return tagging.reclassify_videos(create_scratch_warehouse(spark, data_dir))


def hashtag_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming hashtag the most common category among the videos that use it in the same run."""
    tables = open_tables(spark, data_dir)
    category_lexicon = lexicon.Lexicon(tables["category_lexicon"])
    tagged_videos = categories.tag_records(
        normalize.normalize_library(tables["feed_videos"]), category_lexicon
    )
    tagged_hashtags = categories.tag_hashtags(
        tables["feed_hashtags"], tagged_videos, category_lexicon
    )
    return select_columns(tagged_hashtags, "arrival_id tag_name category votes method")


def export_category_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rule-tagged live videos as a CSV training set, then read it back and return it."""
    return exports.export_category_dataset(
        open_tables(spark, data_dir), create_scratch_folder(spark, "category-export")
    )


def creator_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text digest of each creator's top five videos."""
    return digests.build_creator_digest(
        views.scored_without_models(open_tables(spark, data_dir), hashtag_stats=True)
    )


def period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly extractive summaries of each creator's videos. No model is required."""
    return digests.build_period_summaries(_load_videos_with_metrics(spark, data_dir))


def abstractive_summaries(
    spark: SparkSession, data_dir: str, model: summarizer.Summarizer | None = None
) -> DataFrame:
    """Generate weekly and monthly summaries of each creator's videos with a caller-supplied language model.

    Uses ``model`` if given, otherwise loads the model from the directory set in ``spark.cliplake.summaryModel``.
    """
    if model is None:
        if not (model_dir := spark.conf.get(SUMMARY_MODEL_SETTING, None)):
            raise ValueError(
                f"pass a model or set {SUMMARY_MODEL_SETTING}; period_summaries needs none"
            )
        model = summarizer.create_pretrained_summarizer(model_dir)
    return summarizer.summarize_reports(
        digests.build_report_passages(_load_videos_with_metrics(spark, data_dir)), model
    )


def category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's size, engagement, viral potential, top hashtags and keywords, with recommendations."""
    tables = open_tables(spark, data_dir)
    metric_columns = [
        "views_num",
        "likes_num",
        "comments_num",
        "shares_num",
        "engagement_rate_num",
    ]
    live_videos = views.live_videos(
        tables, metric_columns, videos=views.categorized_videos(tables)
    )
    return insights.build_category_insights(
        live_videos, tables["video_hashtags"], tables["hashtags"]
    )


def category_pair_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest crossover content ideas for every pair of categories."""
    return insights.build_category_pair_insights(category_insights(spark, data_dir))
