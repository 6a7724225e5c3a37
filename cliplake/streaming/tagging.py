"""Assign categories to untagged videos as soon as their first library record arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cliplake import schemas
from cliplake.functions.text import is_not_blank
from cliplake.operators import normalize
from cliplake.operators.categories import tag_records
from cliplake.operators.lexicon import Lexicon
from cliplake.operators.ranking import first_per_key
from cliplake.operators.upsert import split_affected_rows
from cliplake.plans import views
from cliplake.sources.store import Transaction, TableStore
from cliplake.streaming import files

TAGS_TABLE = views.STREAMED_TAGS_TABLE

# Every batch adds a folder, and the next batch must list them all. Above this threshold they are compacted into one.
MAX_FOLDERS = 256


def tag_untagged_videos(change: Transaction, batch: DataFrame) -> None:
    """Append a tag for each untagged video in the batch, based on its earliest record, whether valid or not."""
    records_df = normalize.normalize_library(batch.filter(is_not_blank("video_id")))
    input_columns = [
        "arrival_id",
        "run_at",
        "title_full",
        "title_brief",
        "extracted_hashtags",
    ]
    existing_ids_df = views.categories(change).select("video_id")
    already_tagged_df, _ = split_affected_rows(existing_ids_df, batch, ["video_id"])
    untagged_df = first_per_key(
        records_df, ["video_id"], ["arrival_id"], input_columns
    ).join(already_tagged_df, "video_id", "anti")
    tagged_df = tag_records(untagged_df, Lexicon(change["category_lexicon"]))
    output_columns = (
        "video_id",
        "arrival_id",
        "run_at",
        "category AS core_category",
        "confidence_score",
    )
    change.append(TAGS_TABLE, tagged_df.selectExpr(*output_columns))
    if len(change.folders(TAGS_TABLE)) > MAX_FOLDERS:
        change.replace(TAGS_TABLE, change[TAGS_TABLE])


def start_tagging_stream(
    warehouse: TableStore,
    landing: str,
    *,
    max_files: int | None = None,
    trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``streamed_video_tags`` from incoming library records."""
    stream = files.read_landing_stream(
        warehouse.spark, landing, schemas.FEED_SCHEMAS["library"], max_files
    )
    return files.start(
        stream,
        warehouse,
        TAGS_TABLE,
        files.once_per_batch(warehouse, TAGS_TABLE, tag_untagged_videos),
        trigger_interval,
    )
