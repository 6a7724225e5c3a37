"""File streams that write to a table store with exactly-once semantics."""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from cliplake.session import scratch_scope
from cliplake.sources.files import Folder
from cliplake.sources.store import Transaction, ConcurrentChangeError, TableStore
from cliplake.sources.tables import create_empty_table

log = logging.getLogger(__name__)

_SOURCE_LOG_SCHEMA = "path string, timestamp long, batchId long"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def write_to_landing(rows: DataFrame, landing: str, name: str) -> None:
    """Write rows to the Parquet folder ``<landing>/ready/<name>``.

    The data is written to a temporary folder and then renamed, so a stream never sees a partial delivery. This
    requires a file system with atomic renames.
    """
    folder = Folder(rows.sparkSession, landing)
    temp_dir = f"drafts/{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder.path}/{temp_dir}")
    folder.make("ready")
    folder.reveal(temp_dir, f"ready/{name}")


def read_landing_stream(
    spark: SparkSession, landing: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a landing folder as a stream, with at most ``max_files`` files per micro-batch if given."""
    ready_path = Folder(spark, landing).make("ready")
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.load(
        ready_path, "parquet", schema, recursiveFileLookup=True, **options
    )


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to two tasks per core, unless the session already sets its own parallelism.

    A file stream lists every file in a batch again, by default with one task per file, so task overhead dominates.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
        )


def _get_checkpoint_folder(store: TableStore, name: str) -> Folder:
    return Folder(store.spark, f"{store.folder.path}/stream_progress/{name}")


def list_batch_files(store: TableStore, name: str, batch_id: int) -> DataFrame:
    """Return the path (``address``) and ``modified`` time of every file in a micro-batch, read from the checkpoint.

    A zero-byte file produces no rows in the batch itself, so it appears only in Spark's per-source metadata log.
    """
    checkpoint = _get_checkpoint_folder(store, name)
    files_df = create_empty_table(store.spark, _SOURCE_LOG_SCHEMA)

    def read_log_offsets(batch: int) -> dict[int, int]:
        offsets = (
            checkpoint.read_text(f"offsets/{batch}").splitlines()[2:]
            if batch >= 0
            else []
        )
        return {
            source: json.loads(line)["logOffset"]
            for source, line in enumerate(offsets)
            if line != "-"
        }

    previous_offsets = read_log_offsets(batch_id - 1)
    for source, end_offset in read_log_offsets(batch_id).items():
        for offset in range(previous_offsets.get(source, -1) + 1, end_offset + 1):
            log_file = next(
                filter(
                    checkpoint.has,
                    (
                        f"sources/{source}/{offset}{suffix}"
                        for suffix in ("", ".compact")
                    ),
                )
            )
            log_df = store.spark.read.json(
                f"{checkpoint.path}/{log_file}", _SOURCE_LOG_SCHEMA
            )
            files_df = files_df.union(log_df.filter(col("batchId") == offset))
    return files_df.select(
        col("path").alias("address"), timestamp_millis("timestamp").alias("modified")
    )


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that is checkpointed inside the store.

    The query processes all available data and stops, or keeps running if given a trigger interval such as
    ``1 minute``. A batch that hits a commit conflict is retried against the latest version. Each batch's scratch
    space is released as soon as it finishes.
    """

    def handle_with_retry(batch: DataFrame, batch_id: int) -> None:
        while True:
            try:
                with scratch_scope(store.spark):
                    return handler(batch, batch_id)
            except ConcurrentChangeError as error:
                log.info("batch %d of %s starts again: %s", batch_id, name, error)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = _get_checkpoint_folder(store, name).path
    return (
        stream.writeStream.foreachBatch(handle_with_retry)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )


def once_per_batch(
    store: TableStore, name: str, apply: Callable[[Transaction, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent batch handler that commits each batch's writes atomically with its batch ID.

    After a crash Spark replays the last batch. It is skipped if the stored ID shows that it was already committed.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            if batch_id > txn.mark(f"last batch of {name}", -1):
                apply(txn, batch)
                txn.set_mark(f"last batch of {name}", batch_id)

    return handle_batch
