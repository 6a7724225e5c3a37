"""Row count checks that verify scoring has enough input and has produced current recommendations."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cliplake.plans import outputs, views
from cliplake.plans.outputs import ScoringRun
from cliplake.session import run_concurrently
from cliplake.sources.store import StoreVersion, TableStore
from cliplake.sources.tables import create_local_table

DEFAULT_MIN_COUNT = 1


class NotReadyError(RuntimeError):
    """Raised when a row count is below the required minimum."""


def count_inputs(snapshot: StoreVersion) -> dict[str, int]:
    inputs = {
        "feature_rows": views.live_videos(snapshot),
        "fact_rows": snapshot["metric_snapshots"],
        "active_accounts": snapshot["tracked_accounts"].filter(col("is_active") == 1),
    }
    counts = run_concurrently(snapshot.spark, *(df.count for df in inputs.values()))
    return dict(zip(inputs, counts, strict=True))


def count_outputs(snapshot: StoreVersion, run: ScoringRun) -> dict[str, int]:
    has_run = all(
        outputs.get_table_name(output) in snapshot
        for output in outputs.RECOMMENDATION_PARTITION_COLUMNS
    )
    return {
        "current_recommendations": (
            outputs.current_recommendations(snapshot, run).count() if has_run else 0
        )
    }


def require(
    counts: dict[str, int], min_count: int = DEFAULT_MIN_COUNT
) -> dict[str, int]:
    """Return ``counts``, or raise :class:`NotReadyError` if any count is below ``min_count``."""
    if failed_checks := {
        name: count for name, count in counts.items() if count < min_count
    }:
        raise NotReadyError(f"below the minimum of {min_count}: {failed_checks}")
    return counts


def write_summary(
    warehouse: TableStore, run: ScoringRun, counts: dict[str, int]
) -> None:
    """Write the counts to a JSON file under ``run_summaries`` for monitoring."""
    summary = {"day": run.day.isoformat(), "version": run.version, "counts": counts}
    warehouse.folder.write_json(
        f"run_summaries/{run.day}-{uuid.uuid4().hex}.json", summary
    )


def run_checks(
    warehouse: TableStore, run: ScoringRun, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Run all four checks without raising, write a run summary, and return ``check_name``, ``n`` and ``passed``."""
    snapshot = warehouse.current()
    counts = count_inputs(snapshot) | count_outputs(snapshot, run)
    write_summary(warehouse, run, counts)
    rows = [(name, count, count >= min_count) for name, count in counts.items()]
    return create_local_table(
        warehouse.spark, rows, "check_name string, n bigint, passed boolean"
    )
