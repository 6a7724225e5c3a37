"""Streaming ingestion that loads each run from the landing folder into the warehouse exactly once.

A run arrives as a single delivery containing all three feeds, with each record in a struct column named after its
feed. One file stream therefore sees complete runs, whereas three separate streams could each be at a different run.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cliplake import schemas
from cliplake.functions import times
from cliplake.plans.collection import Feeds
from cliplake.plans.ingestion import ingest
from cliplake.plans.staging import Retention
from cliplake.session import materialize
from cliplake.sources.store import TableStore
from cliplake.streaming import files

DELIVERY_SCHEMA = "feed string, " + ", ".join(
    f"{feed} struct<{schema}>" for feed, schema in schemas.FEED_SCHEMAS.items()
)


def write_run_to_landing(raw_feeds: Feeds, run_at: datetime, landing: str) -> None:
    """Write the raw records of one run to a landing folder."""
    run_filter = col("run_at") == times.timestamp_lit(run_at)
    feed_dfs = (
        records_df.filter(run_filter).select(
            lit(feed).alias("feed"), struct("*").alias(feed)
        )
        for feed, records_df in raw_feeds.items()
    )
    delivery_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    )
    files.write_to_landing(delivery_df, landing, times.format_run_id(run_at))


def start_ingestion_stream(
    warehouse: TableStore,
    landing: str,
    *,
    retention: Retention = Retention.KEEP_24H,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that ingests runs as they arrive. Replayed runs are detected via the audit log and skipped."""

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        # Spark does no column pruning on a micro-batch, and a load scans it many times. Materializing it also
        # rebalances the feeds' rows across files, so that each feed is parsed in parallel by all tasks.
        records_df = materialize(batch.hint("rebalance"), "delivery")
        raw_feeds = {
            feed: records_df.filter(col("feed") == feed).select(f"{feed}.*")
            for feed in schemas.FEED_SCHEMAS
        }
        ingest(warehouse, raw_feeds, retention=retention)

    return files.start(
        files.read_landing_stream(warehouse.spark, landing, DELIVERY_SCHEMA),
        warehouse,
        "runs",
        load_batch,
        trigger_interval,
    )
