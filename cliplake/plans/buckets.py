"""Hash partitioning for keyed tables, so that the cost of a load scales with the batch size.

A batch filters the table on the partition column, so Spark reads and rewrites only the matching buckets. Bucket size
stays bounded as the table grows, and a batch of ``n`` keys rewrites at most ``n`` buckets at any warehouse size.
"""

import copy
import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from cliplake.operators.skew import estimate_input_bytes, is_broadcastable
from cliplake.sources.store import PARTITION_COLUMN, Transaction

TARGET_BUCKET_BYTES = 2**26

# The bucket count is capped because the names of affected buckets are collected to the driver.
MIN_BUCKETS, MAX_BUCKETS = 4, 2**20

# Rebucket a table once its buckets reach this multiple of the target size. By then the table has grown by the same
# factor since it was last bucketed.
REBUCKET_FACTOR = 4

# Tables by bucketing key. The first table contains every key value and is used to size tables that do not exist yet.
TABLES_BY_KEY = {
    "influencer_id": ("creators",),
    "tag_id": ("hashtags", "hashtag_summary"),
    "product_id": ("products",),
    "video_id": (
        "videos",
        "video_categories",
        "video_products",
        "latest_snapshots",
        "video_summary",
        "streamed_video_summary",
    ),
}


class Buckets:
    """The buckets of a table that the keys of ``batch`` hash to, or all buckets if no batch is given.

    Imported or appended rows have no bucket. They are always included, so the next write moves them to the correct
    bucket. ``start`` provides the initial data if the table does not exist yet.
    """

    def __init__(
        self,
        change: Transaction,
        table: str,
        batch: DataFrame | None = None,
        start: DataFrame | None = None,
    ) -> None:
        self._change, self.table = change, table
        self.key = next(key for key, tables in TABLES_BY_KEY.items() if table in tables)
        self._stored = change.partitioned(table) if table in change else start
        self._count = self._wanted_count()
        self.names = None
        num_buckets = change.mark(f"buckets of {table}")
        if (
            batch is not None
            and num_buckets
            and change.partitions(table)
            and self._count < REBUCKET_FACTOR * num_buckets
        ):
            self._count = num_buckets
            self.names = self._names_in(batch)

    def narrowed_to(self, batch: DataFrame) -> "Buckets":
        """Return the buckets for a subset of the original batch. A table that needs rebucketing is not pruned."""
        pruned = copy.copy(self)
        pruned.names = None if self.names is None else self._names_in(batch)
        return pruned

    def holds(self) -> Column:
        """Return a predicate matching rows whose key hashes to one of the selected buckets."""
        return lit(True) if self.names is None else self._bucket().isin(self.names)

    def read(self) -> DataFrame | None:
        if self.names is None:
            return None if self._stored is None else self._stored.drop(PARTITION_COLUMN)
        return self._stored.filter(
            col(PARTITION_COLUMN).isin(self.names) | isnull(PARTITION_COLUMN)
        ).drop(PARTITION_COLUMN)

    def replace(self, rows: DataFrame, *counts: Column) -> list[int]:
        """Overwrite the selected buckets with ``rows``, and return the ``counts`` aggregates observed on write."""
        change, table = self._change, self.table
        if self.names == [] and not change.folders(table, [None]):
            return [0] * len(counts)
        bucketed = (
            rows.withColumn(PARTITION_COLUMN, self._bucket())
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )
        observation = Observation()
        if counts:
            # Observe after the last shuffle so that retried tasks are not double-counted.
            bucketed = bucketed.observe(
                observation, *(count.alias(str(i)) for i, count in enumerate(counts))
            )
        if table in change:
            change.drop_partitions(
                table,
                {
                    None,
                    *(change.partitions(table) if self.names is None else self.names),
                },
            )
        change.append(table, bucketed, self._bucket())
        change.set_mark(f"buckets of {table}", self._count)
        metrics = observation.get if counts else {}
        return [metrics[str(i)] for i in range(len(counts))]

    def _bucket(self) -> Column:
        return pmod(xxhash64(col(self.key).cast("string")), lit(self._count)).cast(
            "string"
        )

    def _names_in(self, batch: DataFrame) -> list[str]:
        return sorted(
            name for (name,) in batch.select(self._bucket()).distinct().collect()
        )

    def _wanted_count(self) -> int:
        change = self._change
        primary_table = TABLES_BY_KEY[self.key][0]
        if self.table in change:
            size_bytes = estimate_input_bytes(self._stored)
        else:
            size_bytes = (
                estimate_input_bytes(change[primary_table])
                if primary_table in change
                else 0
            )
        return min(
            max(math.ceil(size_bytes / TARGET_BUCKET_BYTES), MIN_BUCKETS), MAX_BUCKETS
        )


def prune_to_batch_keys(change: Transaction, table: str, batch: DataFrame) -> DataFrame:
    """Read the buckets that contain the batch's keys. Small tables are not worth pruning and are read in full."""
    full_table = change[table]
    return (
        full_table
        if is_broadcastable(full_table)
        else Buckets(change, table, batch).read()
    )
