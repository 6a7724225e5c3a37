"""Tests for collection, staging, validation and merges, using three small runs that cover the merge rules."""

import re
from datetime import datetime

import pytest

from cliplake.functions.times import format_run_id
from cliplake.operators import merges
from cliplake.plans import collection
from cliplake.plans.changes import enable_change_log
from cliplake.plans.warehouse import WarehouseLoader, create_warehouse, link_hashtags
from cliplake.queries import feeds
from cliplake.queries.warehouse import collect_and_load
from cliplake.sources.tables import TableFolder
from cliplake.streaming.ingestion import start_ingestion_stream, write_run_to_landing
from tests.support import (
    LEXICON,
    RUN_TIMES,
    assert_same_rows,
    make_creator,
    make_feed_record,
    collect_records,
    make_snapshot,
    table,
    values,
    make_video,
    write_tables,
)

FIRST, SECOND, THIRD = RUN_TIMES

LOADED_TABLES = """
    regions creators videos video_categories hashtags products video_products metric_snapshots video_summary
    hashtag_summary rejected_videos rejected_hashtags audit_log
""".split()


def make_second_creator(name, handle, avatar, region):
    details = {
        "unique_id": handle,
        "avatar_url": avatar,
        "follower_count": "2K",
        "region": {"id": region},
    }
    return {"influencer_id": "2", "influencer_name": name, "influencer": details}


def make_product(product_id, name, units_sold):
    return {
        "product_id": product_id,
        "product_name": name,
        "category_name": name,
        "video_sale_cnt": units_sold,
    }


def tag(arrival_id, run_at, tag_id, title, region, comments="1"):
    metrics = {
        "video_count": "10",
        "views_count": f"{arrival_id}K",
        "comment_count": comments,
    }
    keys = {"arrival_id": arrival_id, "run_at": run_at, "tag_id": tag_id}
    return {
        **keys,
        "tag_title": title,
        "region": {"id": region, "name": title},
        **metrics,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_tables(
        spark,
        tmp_path_factory.mktemp("runs"),
        category_lexicon=LEXICON,
        creators=[make_creator(1, avatar_url="old.png")],
        videos=[
            make_video(
                "old",
                product_ids=["p0", None, "p0"],
                core_category="food",
                title_full="#Cats #dogs",
            )
        ],
        metric_snapshots=[
            make_snapshot(99, "old", FIRST, views_num=1),
            make_snapshot(5, "late", datetime(2027, 1, 1), views_num=7),
        ],
        feed_videos=[
            make_feed_record(1, FIRST, "old", video_title="a lesson", views_count="50"),
            make_feed_record(
                2, FIRST, "new", **make_second_creator("Ann", "a", "a.png", "MY")
            ),
            make_feed_record(3, FIRST, "late", publish_time="soon"),
            make_feed_record(4, FIRST, "late"),
            make_feed_record(5, FIRST, " "),
            make_feed_record(6, FIRST, " "),
            make_feed_record(
                9, SECOND, "new", **make_second_creator("Bo", "b", " ", "id")
            ),
            make_feed_record(
                7,
                THIRD,
                "new",
                publish_time="2020-01-01",
                video_title="#joke " + "é" * 300,
            ),
            make_feed_record(8, THIRD, "late"),
        ],
        feed_selling=[
            make_feed_record(
                1,
                FIRST,
                "old",
                total_gmv_amt_fz="$2K",
                video_products=[None, make_product(" p1", "first", "3")],
            ),
            make_feed_record(
                2, FIRST, "late", video_products=[make_product("p2", "early", "4")]
            ),
            make_feed_record(
                3,
                THIRD,
                "old",
                influencer_id="0",
                video_title="joke",
                video_products=[make_product("p1", "", "5")],
            ),
        ],
        feed_hashtags=[
            tag(1, FIRST, "t", "cats", "ID"),
            tag(2, FIRST, "u", " ", "SG"),
            tag(3, SECOND, "t", "#Cats", "id", comments="9"),
            tag(4, SECOND, "u", "birds", "MY"),
        ],
    )
    return TableFolder(spark, folder)


def assert_same_warehouse(actual, expected):
    for name in LOADED_TABLES:
        left, right = (
            collect_records(store[name].drop("change", "duration_seconds"))
            for store in (actual, expected)
        )
        assert_same_rows(left, right)


def test_validation_report_counts_each_rejection_reason(spark, tables):
    first_run_df = feeds.gate_report(spark, tables.path).filter(
        "run_at = TIMESTAMP_NTZ '2026-05-24'"
    )
    assert dict(values(first_run_df, "metric", "value")) == {
        "total": 10,
        "valid": 3,
        "invalid": 7,
        "error:duplicate_in_batch": 3,
        "error:missing_video_id": 2,
        "error:missing_published_at": 1,
        "error:missing_tag_title": 1,
    }


def test_collect_and_load_reports_stored_category_from_record_without_creator(
    spark, tables
):
    result_df = collect_and_load(spark, tables.path)
    assert values(
        result_df,
        "video_id",
        "runs_loaded",
        "core_category",
        "latest_views",
        "revenue_tier",
    ) == [
        ("late", 1, "lifestyle", 7, "no_sales"),
        ("new", 3, "comedy", 10, "no_sales"),
        ("old", 1, "comedy", 10, "no_sales"),
    ]


def test_rerunning_collection_overwrites_only_selected_run_and_feeds(tables, store):
    raw_feeds = collection.get_raw_feeds(tables)
    collection.collect(store, raw_feeds)
    before = store.current()
    assert values(
        before["library"].filter("arrival_id IN (3, 4, 5, 6)"), "arrival_id", "errors"
    ) == [
        (3, ["missing_published_at"]),
        (4, ["duplicate"]),
        (5, []),
        (6, ["duplicate"]),
    ]
    assert_same_rows(
        collect_records(before["raw_selling"]), collect_records(raw_feeds["selling"])
    )

    filtered_feeds = {
        **raw_feeds,
        "library": raw_feeds["library"].filter("arrival_id != 1"),
        "selling": raw_feeds["selling"].limit(0),
    }
    assert collection.collect(store, filtered_feeds, FIRST, skip=["hashtags"]) == [
        format_run_id(FIRST)
    ]
    totals_df = store["validation_report"].filter("metric = 'total'")
    assert values(totals_df, "run_at", "value") == [(FIRST, 7), (SECOND, 3), (THIRD, 3)]
    assert store.current().folders("hashtags") == before.folders("hashtags")


def test_link_hashtags_is_idempotent(spark, tmp_path, store):
    titles = {"1": " #Cats", "2": "cats", "3": "café"}
    folder = write_tables(
        spark,
        tmp_path / "tables",
        videos=[make_video("a", title_full="#CATS #cats #cafe", is_delete=1)],
        hashtags=[
            {"tag_id": tag_id, "tag_title": title} for tag_id, title in titles.items()
        ],
        video_hashtags=[
            {"video_id": "a", "tag_id": "2"},
            {"video_id": "z", "tag_id": "9"},
        ],
    )
    create_warehouse(store, TableFolder(spark, folder))
    assert values(link_hashtags(store), "video_id", "tag_id", "tag_name") == [
        ("a", "1", "cats")
    ]
    assert link_hashtags(store).isEmpty()
    assert values(store["video_hashtags"], "video_id", "tag_id") == [
        ("a", "1"),
        ("a", "2"),
        ("z", "9"),
    ]
