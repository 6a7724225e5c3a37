"""Change data capture: a log of the rows that each run inserted or modified, for downstream consumers.

With the change log enabled, a merge computes its changes before writing and skips buckets that have none. Keys in
skipped buckets that a run confirmed as unchanged are recorded in a side table, partitioned by run. It is read only
for late-arriving runs, which must not overwrite values that a newer run has confirmed.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cliplake import schemas
from cliplake.functions import times
from cliplake.operators.upsert import Merge
from cliplake.plans.buckets import Buckets
from cliplake.session import materialize
from cliplake.sources.store import Transaction, StoreVersion, TableStore

CHANGE_LOG_TABLE = "change_log"

# Short table names used in the change log.
LOGGED_TABLE_ALIASES = {"video_categories": "categories"}


def enable_change_log(warehouse: TableStore) -> TableStore:
    """Enable change logging for all subsequent loads, whether from feeds, workbooks or a stream."""
    with warehouse.change() as change:
        if CHANGE_LOG_TABLE not in change:
            change.adopt(CHANGE_LOG_TABLE, schemas.CHANGE_LOG)
    return warehouse


def read_changes_since(current: StoreVersion, previous: StoreVersion) -> DataFrame:
    """Read only the entries logged after the ``previous`` version, including those of late-arriving runs."""
    seen = (
        set(previous.folders(CHANGE_LOG_TABLE))
        if CHANGE_LOG_TABLE in previous
        else set()
    )
    return current.read_folders(
        CHANGE_LOG_TABLE,
        [folder for folder in current.folders(CHANGE_LOG_TABLE) if folder not in seen],
    )


def _confirmations_table_name(table: str) -> str:
    return f"confirmed_{table}"


class ChangeLog:
    """Buffers the changes from a load's merges, which may run concurrently, and appends them in a single write."""

    def __init__(self, change: Transaction) -> None:
        self._change = change
        self._entries: list[DataFrame] = []

    def record(
        self, table: str, merge: Merge, affected: Buckets, runs: list[str]
    ) -> tuple[Buckets, DataFrame]:
        """Record the changes from merging ``runs``, and return the changed buckets and their merged rows."""
        keys = merge.policy.keys
        changed = materialize(
            merge.changes(self._stored_rows(table, merge, affected, runs)), "changes"
        )
        row_key, sub_key, *_ = *(col(key).cast("string") for key in keys), lit("")
        id_cols = {
            "table_name": lit(LOGGED_TABLE_ALIASES.get(table, table)),
            "row_key": row_key,
            "sub_key": sub_key,
        }
        self._entries.append(
            changed.withColumns(id_cols).select(
                "run_at", *id_cols, "change", "changed_columns"
            )
        )

        pruned = affected.narrowed_to(changed)
        merged = replace(merge, source=merge.source.filter(pruned.holds())).into(
            self._stored_rows(table, merge, pruned, runs)
        )
        if pruned.names != affected.names:
            confirmed = (
                merge.source.filter(~pruned.holds()).select(*keys, "run_at").distinct()
            )
            self._change.append(
                _confirmations_table_name(table),
                confirmed,
                times.run_id_column("run_at"),
            )
        return pruned, merged

    def write(self) -> None:
        if self._entries:
            entries = reduce(DataFrame.union, self._entries).hint("rebalance", "run_at")
            self._change.append(
                CHANGE_LOG_TABLE, entries, times.run_id_column("run_at")
            )

    def _stored_rows(
        self, table: str, merge: Merge, buckets: Buckets, runs: list[str]
    ) -> DataFrame | None:
        """Read the buckets, advancing each row's ``stamp`` column if a newer run has confirmed the row."""
        stored = buckets.read()
        side_table = _confirmations_table_name(table)
        stamp_col = merge.policy.stamp
        newer_runs = (
            [run for run in self._change.partitions(side_table) if run > min(runs)]
            if side_table in self._change
            else []
        )
        if not newer_runs:
            return stored
        confirmed = (
            self._change.read(side_table, newer_runs)
            .groupBy(*merge.policy.keys)
            .agg(F.max("run_at").alias("_newer"))
        )
        joined = stored.join(confirmed, list(merge.policy.keys), "left")
        return joined.withColumn(stamp_col, greatest(stamp_col, "_newer")).select(
            *stored.columns
        )
