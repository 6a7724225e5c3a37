"""Queries over landing zone files: API response pages, workbook sheets and model manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    transform,
    when,
)

from cliplake.functions.text import is_not_blank, trim_whitespace
from cliplake.operators import sheets, staging
from cliplake.plans import arrivals, ingestion, registry
from cliplake.plans import staging as staging_job
from cliplake.queries.common import (
    open_tables,
    select_columns,
    create_scratch_store,
    create_scratch_warehouse,
)
from cliplake.sources import landed, workbooks


def _files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return open_tables(spark, data_dir)["landed_files"].filter(col("kind").isin(*kinds))


def unwrap_response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from response pages in any supported envelope. Pages without a record list are logged."""
    pages = landed.parse_response_pages(_files(spark, data_dir, "page"))
    landed.log_skipped_files(pages)
    return landed.select_common_fields(landed.parse_feed_records(pages)).drop("rate")


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, kind and skip reason of each file the readers cannot parse, so it can be fetched again."""
    array_files = landed.parse_json_arrays(_files(spark, data_dir, "dump", "manifest"))
    pages = landed.parse_response_pages(_files(spark, data_dir, "page"))
    workbook_files = _files(spark, data_dir, "workbook").withColumn(
        "problem", when(isnull("sheets"), "corrupt")
    )
    array_files, pages, workbook_files = (
        select_columns(df, "path kind problem")
        for df in (array_files, pages, workbook_files)
    )
    return array_files.union(pages).union(workbook_files).filter(isnotnull("problem"))


def conform_workbook_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the video sheets of all workbooks to one typed schema, regardless of each sheet's columns."""
    columns = """video_id influencer_id title_full duration_seconds views_num likes_num engagement_rate_num
        total_gmv_amt_usd is_promote published_at"""
    rows = workbooks.sheet_rows(
        _files(spark, data_dir, "workbook"), sheets.VIDEO_SHEETS
    )
    return sheets.conform_videos(rows, columns.split()).drop("landed_at")


def conform_workbook_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the hashtag sheets of all workbooks to the typed staging schema."""
    rows = workbooks.sheet_rows(_files(spark, data_dir, "workbook"), ["hashtags"])
    return sheets.conform_hashtags(
        rows, sheets.cell_columns(staging.HASHTAG_COLUMNS)
    ).drop("landed_at")


def normalize_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hashtag lists stored as text in library sheets into normalized arrays."""
    rows = workbooks.sheet_rows(_files(spark, data_dir, "workbook"), ["video_library"])
    conformed = sheets.conform_videos(rows, ["extracted_hashtags"])
    return conformed.selectExpr("path", "row_no", "extracted_hashtags AS tags")


def collect_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job on the records of all landed dumps and pages, and return its validation report."""
    dumps = _files(spark, data_dir, "dump")
    pages = _files(spark, data_dir, "page")
    batch_store = create_scratch_store(spark, "batches")
    arrivals.collect_files(
        batch_store,
        landed.parse_json_arrays(dumps).unionByName(landed.parse_response_pages(pages)),
    )
    return batch_store["validation_report"]


def stage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full handoff sheets, one run per landing time; return each row with its file and validation result."""
    handoff_files = workbooks.hand_offs_among(
        open_tables(spark, data_dir)["handoff_workbooks"]
    )
    with create_scratch_warehouse(spark, data_dir).change() as txn:
        staging_job.stage(
            txn,
            ingestion.tagged(
                txn, arrivals.workbook_feeds(txn, handoff_files, run_hours=None)
            ),
        )
    videos = txn["staged_videos"].withColumnsRenamed(
        {**sheets.VIDEO_HEADERS, "category": "core_category"}
    )
    hashtags = txn["staged_hashtags"].withColumnsRenamed(sheets.HASHTAG_HEADERS)
    product_ids = F.filter(
        "products_json.product_id", lambda product_id: is_not_blank(product_id)
    )
    derived_columns = {
        "path": col("source_file"),
        "sheet": expr(
            "decode(data_source, 'library', 'video_library', 'shop', 'video_selling', 'hashtags')"
        ),
        "row_no": col("source_row"),
        "product_ids": coalesce(
            transform(product_ids, lambda product_id: trim_whitespace(product_id)),
            array(),
        ),
    }
    return select_columns(
        videos.unionByName(hashtags, allowMissingColumns=True).withColumns(
            derived_columns
        ),
        """path sheet row_no run_at video_id influencer_id influencer_name influencer_unique_id influencer_avatar_url
        influencer_region follower_count_num title_full published_at views_num gmv_usd total_gmv_amt_usd tag_id
        tag_title region_id region_name core_category product_ids validation_error""",
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the handoff workbooks from the landed files into the warehouse, and return the audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    arrivals.load_workbooks(
        warehouse, workbooks.hand_offs_among(_files(spark, data_dir, "workbook"))
    )
    return warehouse["audit_log"].drop("duration_seconds")


def ingest_handoff_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full handoff sheets (with creators, regions, products), one run per landing time; return the audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    workbook_files = open_tables(spark, data_dir)["handoff_workbooks"]
    arrivals.load_workbooks(
        warehouse, workbooks.hand_offs_among(workbook_files), run_hours=None
    )
    return warehouse["audit_log"].drop("duration_seconds")


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every landed manifest in an empty model registry, and return the version history."""
    return select_columns(
        registry.register_manifests(
            create_scratch_store(spark, "registry"), _files(spark, data_dir, "manifest")
        ),
        """path position model_name model_type version accuracy_score precision_score recall_score f1_score
        silhouette_score rouge_score deployed_at deprecated_at is_active""",
    )
