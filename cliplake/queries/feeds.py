"""Queries that parse, validate, stage and run pre-load quality checks on the three feeds."""

from pyspark.sql import DataFrame, SparkSession

from cliplake.operators import normalize, quality, staging
from cliplake.operators.categories import Tagger
from cliplake.plans import collection
from cliplake.plans import staging as staging_job
from cliplake.queries.common import open_tables, select_columns, create_scratch_store
from cliplake.session import materialize
from cliplake.sources.tables import Tables


def build_staged_videos(tables: Tables, tagger: Tagger | None = None) -> DataFrame:
    """Parse both video feeds and combine their records in the staging schema."""
    library_df = collection.parse("library", tables["feed_videos"], tagger)
    return staging.stage_videos(
        library_df, collection.parse("selling", tables["feed_selling"], tagger)
    )


def _load_normalized_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_library(open_tables(spark, data_dir)["feed_videos"])


def _load_normalized_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_hashtags(open_tables(spark, data_dir)["feed_hashtags"])


def _log_validation_counts(validated_df: DataFrame) -> DataFrame:
    materialized_df = materialize(validated_df, "gated")
    staging_job.report_gate(materialized_df)
    return materialized_df


def normalize_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the library feed's formatted metrics into numbers, and add a viral score and an engagement tier."""
    return select_columns(
        _load_normalized_library(spark, data_dir),
        """arrival_id views_num likes_num comments_num shares_num sales_count engagement_rate_num likes_per_views_num
        gmv_usd viral_score engagement_tier""",
    )


def normalize_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten library records into rows of IDs, creator fields, flags, duration and timestamps."""
    return select_columns(
        _load_normalized_library(spark, data_dir),
        """arrival_id video_id influencer_id title_full title_brief influencer_name unique_id region_code
        follower_count_num sales_flag is_ai_video is_promote is_latest is_delete duration_seconds duration_bucket
        published_at updated_at""",
    )


def caption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags, mentions, emoji count, length and question mark flag of each library caption."""
    return select_columns(
        _load_normalized_library(spark, data_dir),
        """arrival_id extracted_hashtags extracted_mentions hashtag_count mention_count title_length has_question
        emoji_count""",
    )


def normalize_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hashtag records into typed counts, and add average views and a competition level."""
    return _load_normalized_hashtags(spark, data_dir).drop("run_at")


def normalize_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse selling records into typed rows with local and USD revenue, product IDs and a revenue tier."""
    return select_columns(
        normalize.normalize_selling(open_tables(spark, data_dir)["feed_selling"]),
        """arrival_id video_id influencer_id title_full duration_seconds published_at views_num likes_num comments_num
        shares_num total_sale_cnt_num total_views_count_num interact_ratio_num total_gmv_amt_usd total_gmv_amt_local
        total_gmv_amt_currency product_ids products_count revenue_tier""",
    )


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode selling records into one typed row per product, with prices, units sold and revenue."""
    return normalize.explode_product_items(
        open_tables(spark, data_dir)["feed_selling"]
    ).drop("run_at", "cover_url")


def validate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for each video record, including duplicate errors. No records are dropped."""
    validated_df = quality.validate_videos(
        build_staged_videos(open_tables(spark, data_dir))
    )
    return select_columns(validated_df, "data_source arrival_id run_at errors is_valid")


def validate_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for each hashtag record, including duplicate errors. No records are dropped."""
    return select_columns(
        quality.validate_hashtags(_load_normalized_hashtags(spark, data_dir)),
        "arrival_id run_at errors is_valid",
    )


def gate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each staged video as valid to load or rejected with a single reason, and log the counts per run."""
    validated_df = quality.validate_staged_videos(
        build_staged_videos(open_tables(spark, data_dir))
    )
    return _log_validation_counts(
        select_columns(
            validated_df,
            "data_source arrival_id run_at video_id validation_error is_valid",
        )
    )


def gate_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each staged hashtag as valid to load or rejected with a single reason, and log the counts per run."""
    validated_df = quality.validate_staged_hashtags(
        _load_normalized_hashtags(spark, data_dir)
    )
    return _log_validation_counts(
        select_columns(
            validated_df, "arrival_id run_at tag_id validation_error is_valid"
        )
    )


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected staged videos and hashtags per run, with rejections broken down by reason."""
    validated_videos = quality.validate_staged_videos(
        build_staged_videos(open_tables(spark, data_dir))
    )
    return quality.validation_report(
        validated_videos,
        quality.validate_staged_hashtags(_load_normalized_hashtags(spark, data_dir)),
    )


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every run's videos, hashtags and snapshots, log their counts, and return the staged videos."""
    raw_feeds = collection.get_raw_feeds(open_tables(spark, data_dir))
    with create_scratch_store(spark, "staging").change() as transaction:
        staging_job.stage(
            transaction,
            {
                feed: collection.parse(feed, records)
                for feed, records in raw_feeds.items()
            },
        )
    staging_job.report_staged(transaction)
    return select_columns(
        transaction["staged_videos"],
        """data_source arrival_id run_at video_id influencer_id title_full duration_seconds published_at views_num
        likes_num engagement_rate_num interact_ratio_num sales_count total_sale_cnt_num gmv_usd total_gmv_amt_usd
        total_gmv_amt_local total_gmv_amt_currency""",
    )


def collect_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the collection job for all runs, and return the validation report it writes."""
    batch_store = create_scratch_store(spark, "batches")
    collection.collect(
        batch_store, collection.get_raw_feeds(open_tables(spark, data_dir))
    )
    return batch_store["validation_report"]
