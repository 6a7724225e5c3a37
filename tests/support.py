"""Helpers shared by the tests: building small tables, running DuckDB SQL and comparing rows."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cliplake import schemas
from cliplake.sources.tables import create_empty_table


def data_dir(name: str) -> str:
    """Return the path to a test dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    spark_schema, rows = create_empty_table(spark, schema).schema, list(rows)
    assert {name for row in rows for name in row} <= set(spark_schema.names)
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, *rows: Mapping[str, Any]) -> DataFrame:
    """Build a DataFrame from dicts. ``schema`` is either a table name or a DDL string."""
    return spark.createDataFrame(
        arrow_table(spark, schemas.TABLES.get(schema, schema), rows)
    )


def write_tables(
    spark: SparkSession, folder: Path, **rows: Iterable[Mapping[str, Any]]
) -> str:
    """Write every table to ``folder`` as Parquet. Tables omitted from ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(spark, schema, rows.pop(name, ())), folder / f"{name}.parquet"
        )
    assert not rows
    return str(folder)


def collect_records(rows: DataFrame) -> list[dict[str, Any]]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row) for row in rows.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_scanned_folders(rows: DataFrame) -> set[str]:
    """Return the directories read by the plan's file scans after partition pruning."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    scanned_folders = set()
    for scan in (leaves.apply(index) for index in range(leaves.size())):
        if scan.getClass().getSimpleName() == "FileSourceScanExec":
            for partition in scan.inputRDD().partitions():
                scanned_folders |= {
                    file.toPath().getParent().toString() for file in partition.files()
                }
    return scanned_folders


def run_sql(sql: str, folder: str) -> list[dict[str, Any]]:
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_same(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, Decimal) and isinstance(right, Decimal):
        return left == right and left.as_tuple().exponent == right.as_tuple().exponent
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert that columns, types and values match, ignoring row order. Only floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_same(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"


def make_video(video_id: str, influencer_id: int = 1, **fields: Any) -> dict[str, Any]:
    flags = dict.fromkeys(("is_ai_video", "is_promote", "is_latest", "is_delete"), 0)
    return {
        "video_id": video_id,
        "influencer_id": influencer_id,
        "data_source": "manual",
        **flags,
        **fields,
    }


def make_creator(influencer_id: int, **fields: Any) -> dict[str, Any]:
    names = {
        "unique_id": f"handle{influencer_id}",
        "display_name": f"Creator {influencer_id}",
    }
    return {"influencer_id": influencer_id, "sales_flag": 0, **names, **fields}


def make_snapshot(
    snapshot_id: int,
    video_id: str,
    timestamp: datetime = datetime(2026, 5, 1),
    **fields: Any,
) -> dict[str, Any]:
    return {
        "snapshot_id": snapshot_id,
        "video_id": video_id,
        "snapshot_at": timestamp,
        **fields,
    }


def make_account(
    tracking_id: int,
    user_id: int,
    influencer_id: int,
    tracking_type: str | None = "own",
) -> dict[str, Any]:
    keys = {
        "tracking_id": tracking_id,
        "user_id": user_id,
        "influencer_id": influencer_id,
    }
    return {**keys, "tracking_type": tracking_type, "is_active": 1}


def make_feed_record(
    arrival_id: int, run_at: datetime, video_id: str | None, **fields: Any
) -> dict[str, Any]:
    """Build a library or selling feed record with valid defaults, which ``fields`` can override."""
    defaults = {
        "influencer_id": "1",
        "video_title": "title",
        "publish_time": "2026-05-01",
        "views_count": "10",
    }
    return {
        "arrival_id": arrival_id,
        "run_at": run_at,
        "video_id": video_id,
        **defaults,
        **fields,
    }


RUN_TIMES = [datetime(2026, 5, 24), datetime(2026, 5, 24, 12), datetime(2026, 5, 26)]

LEXICON = [
    {"keyword": keyword, "category": category, "priority": priority}
    for keyword, category, priority in [
        ("lesson", "education", 1),
        ("lesson", "education", 1),
        ("shared", "education", 1),
        ("joke", "comedy", 2),
        ("shared", "comedy", 2),
        ("café", "food", 3),
        ("street food", "food", 3),
        ("it's", "lifestyle", 5),
    ]
]
