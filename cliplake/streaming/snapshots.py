"""Tables maintained incrementally from the snapshot stream.

Snapshots can arrive days late and none may be dropped, so no watermark could ever evict Spark's streaming state. The
stored table serves as the state instead: each micro-batch is aggregated and then merged into it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from cliplake import schemas
from cliplake.operators import snapshots
from cliplake.operators.ranking import last_per_key
from cliplake.operators.upsert import split_affected_rows
from cliplake.plans.buckets import Buckets, prune_to_batch_keys
from cliplake.sources.store import Transaction, TableStore
from cliplake.streaming import files

VIDEO_SUMMARY_TABLE = "streamed_video_summary"
DAILY_TOTALS_TABLE = "streamed_daily_totals"


def upsert_video_summary(change: Transaction, batch: DataFrame) -> None:
    """Upsert a batch into the revenue summary. Only a newer row replaces a video's entry, so late data is safe."""
    latest_df = snapshots.latest_snapshots(
        batch, list(snapshots.SUMMARY_METRIC_ALIASES)
    )
    buckets = Buckets(change, VIDEO_SUMMARY_TABLE, batch)
    summary_df = snapshots.video_summary(
        prune_to_batch_keys(change, "videos", batch), latest_df
    )
    if VIDEO_SUMMARY_TABLE in change:
        value_columns = [name for name in summary_df.columns if name != "video_id"]
        affected_df, unaffected_df = split_affected_rows(
            buckets.read(), batch, ["video_id"]
        )
        summary_df = last_per_key(
            summary_df.unionByName(affected_df),
            ["video_id"],
            snapshots.RECENCY_ORDER,
            value_columns,
        ).unionByName(unaffected_df)
    buckets.replace(summary_df)


def merge_daily_totals(change: Transaction, batch: DataFrame) -> None:
    """Merge a batch into creators' daily totals, rewriting only the affected months, including those of late rows."""
    totals_df = snapshots.compute_creator_daily_totals(batch, change["videos"]).drop(
        "closing_views"
    )
    if DAILY_TOTALS_TABLE in change:
        months = (
            batch.select(trunc(col("snapshot_at").cast("date"), "month").cast("string"))
            .distinct()
            .collect()
        )
        totals_df = snapshots.combine_daily_totals(
            totals_df.unionByName(
                change.read(DAILY_TOTALS_TABLE, [month for (month,) in months])
            )
        )
    change.replace_partitions(
        DAILY_TOTALS_TABLE, totals_df, trunc("snap_date", "month")
    )


def start_video_summary_stream(
    warehouse: TableStore,
    landing: str,
    *,
    max_files: int | None = None,
    trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``streamed_video_summary`` from incoming snapshots."""
    stream = files.read_landing_stream(
        warehouse.spark, landing, schemas.TABLES["metric_snapshots"], max_files
    )
    handler = files.once_per_batch(warehouse, VIDEO_SUMMARY_TABLE, upsert_video_summary)
    return files.start(
        stream, warehouse, VIDEO_SUMMARY_TABLE, handler, trigger_interval
    )


def start_daily_totals_stream(
    warehouse: TableStore,
    landing: str,
    *,
    max_files: int | None = None,
    trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``streamed_daily_totals`` from incoming snapshots."""
    stream = files.read_landing_stream(
        warehouse.spark, landing, schemas.TABLES["metric_snapshots"], max_files
    )
    handler = files.once_per_batch(warehouse, DAILY_TOTALS_TABLE, merge_daily_totals)
    return files.start(stream, warehouse, DAILY_TOTALS_TABLE, handler, trigger_interval)
