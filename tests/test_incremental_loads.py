"""Tests for incremental loads, whose cost scales with batch size, and their change log."""

from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.sql.functions import upper

from cliplake import schemas
from cliplake.operators import merges
from cliplake.plans import changes
from cliplake.queries import warehouse_sql
from tests.support import (
    RUN_TIMES,
    make_feed_record,
    table,
    values,
    make_video,
)

FIRST, SECOND, THIRD = RUN_TIMES
MERGED_TABLES = (
    "creators",
    "videos",
    "hashtags",
    "products",
    "video_products",
    "video_categories",
)
SUMMARY_TABLES = ("latest_snapshots", "video_summary", "hashtag_summary")


def make_feeds(spark, run_at, title, product_ids=("p1",)):
    """Build one selling record for a known video and one hashtag record, using ``title`` for all names and titles."""
    products = [
        {"product_id": key, "product_name": title, "video_sale_cnt": str(len(title))}
        for key in product_ids
    ]
    record = make_feed_record(
        1,
        run_at,
        "v1",
        video_title=title,
        influencer_name=title,
        video_products=products,
    )
    tag = {"arrival_id": 1, "run_at": run_at, "tag_id": "t1", "tag_title": title}
    rows_by_feed = {"library": [], "selling": [record], "hashtags": [tag]}
    return {
        feed: table(spark, schemas.FEED_SCHEMAS[feed], *rows)
        for feed, rows in rows_by_feed.items()
    }


def test_value_reverted_within_a_run_is_not_logged_as_a_change(spark):
    names = [
        (FIRST, "b"),
        (FIRST, "a"),
        (SECOND, "A"),
        (THIRD, None),
        (THIRD + timedelta(1), None),
    ]
    rows = (
        {"tag_id": "t", "arrival_id": n, "run_at": run, "tag_title": name}
        for n, (run, name) in enumerate(names)
    )
    source_df = table(spark, "feed_hashtags", *rows)
    policy = merges.MergePolicy(
        ("tag_id",), ("run_at", "arrival_id"), overwrite=("tag_title",)
    )
    target_df = table(spark, "hashtags", {"tag_id": "t", "tag_title": "a"})
    changes_df = merges.Merge(
        source_df, policy, derived={"loud": upper("tag_title")}
    ).changes(target_df)
    assert values(changes_df, "run_at", "changed_columns") == [
        (SECOND, ["tag_title"]),
        (THIRD, ["loud", "tag_title"]),
    ]
    assert values(
        merges.Merge(source_df, policy.for_source(sparse=True)).changes(target_df),
        "run_at",
    ) == [SECOND]


CHANGE_LOGGED_TABLES = {
    "creators": (warehouse_sql.MERGE_CREATORS, ["influencer_id"]),
    "videos": (warehouse_sql.MERGE_VIDEOS, ["video_id"]),
    "hashtags": (warehouse_sql.MERGE_HASHTAGS, ["tag_id"]),
    "products": (warehouse_sql.MERGE_PRODUCTS, ["product_id"]),
    "video_products": (warehouse_sql.MERGE_VIDEO_PRODUCTS, ["video_id", "product_id"]),
    "categories": (warehouse_sql.MERGE_CATEGORIES, ["video_id"]),
}


def compute_changes_by_full_diff(folder):
    """Fully recompute each table in SQL as of every run and yield the differences from its previous state."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            run_filter = (
                "WHERE run_at <= getvariable('until')"
                if name.startswith("feed_")
                else ""
            )
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' {run_filter}"
            )
        all_feeds = f"read_parquet('{folder}/feed_*.parquet', union_by_name = true)"
        runs = conn.sql(
            f"SELECT DISTINCT run_at FROM {all_feeds} ORDER BY 1"
        ).fetchall()
        before = {}
        for (run_at,) in [(datetime.min,), *runs]:
            conn.execute(f"SET VARIABLE until = TIMESTAMP '{run_at}'")
            for name, (statement, keys) in CHANGE_LOGGED_TABLES.items():
                result = conn.sql(statement)
                rows = (
                    dict(zip(result.columns, row, strict=True)) | {"change": None}
                    for row in result.fetchall()
                )
                after = {
                    (*(str(row[key]) for key in keys), "")[:2]: row for row in rows
                }
                for key, row in after.items():
                    old_row = before.get(name, after).get(key)
                    if old_row != row:
                        changed_columns = sorted(
                            column
                            for column in old_row or ()
                            if old_row[column] != row[column]
                        )
                        yield run_at, name, *key, (
                            "updated" if old_row else "inserted"
                        ), changed_columns
                before[name] = after
