"""Read feed records from landed JSON files: single-array dumps and response pages with various envelope formats.

Each file is read as one row and parsed without a shuffle. A malformed file never fails the scan: its ``problem``
column is set and it yields no records. :mod:`cliplake.sources.dumps` reads dumps that are too large for a single row.
"""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from cliplake import schemas
from cliplake.functions.documents import allow_repeated_keys, first_array, rate_text
from cliplake.functions.figures import parse_count, parse_rate
from cliplake.functions.numbers import coalesce_zero
from cliplake.functions.text import empty_as_null
from cliplake.sources.files import Folder
from cliplake.sources.tables import create_local_table

log = logging.getLogger(__name__)

# Candidate JSON paths to the records array of a response page, in priority order.
ENVELOPE_PATHS = (
    "$",
    "$.data",
    "$.items",
    "$.results",
    "$.records",
    "$.list",
    "$.data.items",
    "$.data.list",
    "$.data.records",
    "$.data.data",
)

# Maximum number of ``landed_at`` buckets collected to the driver when building a file filter.
LANDING_SLOTS = 2**14

_RATE_FIELDS = {
    "library": ("engagement_rate", "likes_per_views"),
    "selling": ("interact_ratio",),
}
_FEED_FOLDER_PATTERN = "^feed=([^/]+)/"
_SCHEME_AND_HOST_PATTERN = "^[^/:]+:(//[^/]*)?"


def relative_path(root: str, url_column: str) -> Column:
    """Convert a file URL column to a ``path`` relative to ``root``."""
    decoded_path = url_decode(
        replace(
            regexp_replace(url_column, _SCHEME_AND_HOST_PATTERN, ""),
            lit("+"),
            lit("%2B"),
        )
    )
    return substr(
        decoded_path,
        lit(len(re.sub(_SCHEME_AND_HOST_PATTERN, "", root).rstrip("/")) + 2),
    ).alias("path")


def landing_time(mtime_column: str) -> Column:
    return convert_timezone(None, lit("UTC"), mtime_column).alias("landed_at")


def _scan_binary_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        root, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    landed_at = landing_time("_metadata.file_modification_time")
    return files_df.select(
        relative_path(root, "_metadata.file_path"), landed_at, "content", "length"
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` and ``landed_at`` of each non-empty matching file under ``folder``, without opening it."""
    return _scan_binary_files(spark, Folder(spark, folder).path, pattern).select(
        "path", "landed_at"
    )


def build_landed_at_filter(files_df: DataFrame) -> Column:
    """Build a ``landed_at`` predicate matching the given files, plus empty files and files in the same time buckets.

    Spark pushes the predicate down to the file listing, so pruned files create no tasks and are never opened.
    """
    epoch_seconds = (
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', landed_at)"
    )
    span_seconds = files_df.selectExpr(
        f"max({epoch_seconds}) - min({epoch_seconds})"
    ).first()[0]
    if span_seconds is None:
        return isnull("landed_at")
    bucket_expr = f"{epoch_seconds} div {span_seconds // (LANDING_SLOTS - 1) + 1}"
    bucket_ids = ", ".join(
        str(bucket_id)
        for (bucket_id,) in files_df.selectExpr(bucket_expr).distinct().collect()
    )
    return expr(f"landed_at IS NULL OR {bucket_expr} IN ({bucket_ids})")


def read_files(
    spark: SparkSession, folder: str, pattern: str, max_bytes: int | None = None
) -> DataFrame:
    """Read each matching file under ``folder`` as one row with its relative ``path``, ``landed_at`` and ``content``.

    Spark's scan skips zero-byte files, so they are added from the file listing with null ``landed_at`` and
    ``content``. Files larger than ``max_bytes`` are excluded and must be read separately.
    """
    root = Folder(spark, folder).path
    files_df = _scan_binary_files(spark, root, pattern)
    listing_df = create_local_table(
        spark, [(url,) for url in files_df.inputFiles()], "address string"
    )
    empty_files_df = listing_df.select(relative_path(root, "address")).join(
        files_df.select("path"), "path", "anti"
    )
    within_limit_df = (
        files_df if max_bytes is None else files_df.filter(col("length") <= max_bytes)
    )
    return within_limit_df.drop("length").unionByName(
        empty_files_df, allowMissingColumns=True
    )


def with_feed(files_df: DataFrame) -> DataFrame:
    """Extract a ``feed`` column from a leading ``feed=<name>`` subfolder and strip that prefix from ``path``."""
    feed = empty_as_null(regexp_extract("path", _FEED_FOLDER_PATTERN, 1))
    return files_df.withColumns(
        {"feed": feed, "path": regexp_replace("path", _FEED_FOLDER_PATTERN, "")}
    )


def as_json_files(files_df: DataFrame) -> DataFrame:
    return with_feed(files_df).select(
        "path", "landed_at", "feed", col("content").cast("string").alias("body")
    )


def read_json_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.json",
    max_bytes: int | None = None,
) -> DataFrame:
    """Read each matching file under ``folder`` as one row with ``path``, ``landed_at``, ``feed`` and ``body``."""
    return as_json_files(read_files(spark, folder, pattern, max_bytes))


def _with_elements(files_df: DataFrame, json_paths: tuple[str, ...]) -> DataFrame:
    allow_repeated_keys(files_df.sparkSession)
    return (
        files_df.withColumn("body", first_array("body", json_paths))
        .select("*", "body.*")
        .drop("body")
    )


def parse_json_arrays(files_df: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``elements``, or set ``problem`` if it is not a single JSON array."""
    return _with_elements(files_df, ("$",))


def parse_response_pages(files_df: DataFrame) -> DataFrame:
    """Parse the first array in each ``body`` envelope into ``elements``, or set ``problem`` on failure."""
    return _with_elements(files_df, ENVELOPE_PATHS)


def get_skipped_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``problem`` of each skipped file."""
    return parsed_df.filter(isnotnull("problem")).select("path", "problem")


def log_skipped_files(parsed_df: DataFrame, shown: int = 20) -> int:
    """Log up to ``shown`` skipped files and return the total count. See :func:`get_skipped_files` for the full list."""
    skipped_df = get_skipped_files(parsed_df)
    first_rows = skipped_df.orderBy("path").take(shown + 1)
    count = len(first_rows) if len(first_rows) <= shown else skipped_df.count()
    if count:
        log.warning(
            "skipped %d file(s): %s",
            count,
            "; ".join(f"{path} ({reason})" for path, reason in first_rows[:shown]),
        )
    return count


def explode_elements(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per ``element``, with its 1-based ``position`` in the file."""
    # With a non-outer explode, Spark would add a non-empty array filter that parses each file a second time.
    exploded_df = parsed_df.select(
        "*", posexplode_outer("elements").alias("position", "element")
    ).drop("elements")
    offset = (
        coalesce_zero("elements_before").cast("int")
        if "elements_before" in parsed_df.columns
        else lit(0)
    )
    return exploded_df.filter(isnotnull("position")).withColumn(
        "position", offset + col("position") + 1
    )


def parse_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into records and cast each record to its feed's schema.

    Each record is stored in the struct column named after its feed, ready for normalization; the other two are null.
    Files with an unknown feed fall back to the library schema.
    """
    resolved_feed = when(
        col("feed").isin(*schemas.FEED_RECORDS), col("feed")
    ).otherwise("library")
    struct_columns = {
        feed: when(resolved_feed == feed, col("element").try_cast(f"struct<{schema}>"))
        for feed, schema in schemas.FEED_RECORDS.items()
    }
    records = explode_elements(parsed_df).withColumns(struct_columns)
    for feed, field_names in _RATE_FIELDS.items():
        record = col(feed)
        for field_name in field_names:
            record = record.withField(field_name, rate_text("element", field_name))
        # The null check adds a second reference to the column, so Spark does not inline its cast for every field.
        records = records.withColumn(feed, when(isnotnull(feed), record))
    return records.select("path", "landed_at", "position", "feed", *struct_columns)


def select_common_fields(records: DataFrame) -> DataFrame:
    """Select the fields shared by all feeds: ID, title, view count and, for videos, engagement rate."""

    def coalesce_across_feeds(video_field: str, hashtag_field: str) -> Column:
        return coalesce(
            f"library.{video_field}",
            f"selling.{video_field}",
            f"hashtags.{hashtag_field}",
        )

    rate = parse_rate(coalesce("library.engagement_rate", "selling.interact_ratio"))
    return records.select(
        "path",
        "position",
        "feed",
        coalesce_across_feeds("video_id", "tag_id").alias("entity_id"),
        coalesce_across_feeds("video_title", "tag_title").alias("title"),
        parse_count(coalesce_across_feeds("views_count", "views_count")).alias(
            "views_num"
        ),
        when(col("feed").isin("library", "selling"), rate).alias("rate"),
    )
