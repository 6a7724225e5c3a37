"""Tests for the snapshot and tagging streams: late data, batch boundaries, restarts and replays."""

from datetime import date, datetime

import pytest

from cliplake import schemas
from cliplake.plans import scoring, views
from cliplake.plans.outputs import ScoringRun
from cliplake.plans.tagging import tag_new_videos
from cliplake.plans.warehouse import create_warehouse
from cliplake.sources.tables import TableFolder
from cliplake.streaming import files, ingestion, snapshots, tagging
from tests.support import (
    LEXICON,
    RUN_TIMES,
    make_account,
    make_creator,
    make_feed_record,
    make_snapshot,
    table,
    values,
    make_video,
    write_tables,
)

MARCH, APRIL, MAY = (datetime(2026, month, 15) for month in (3, 4, 5))


@pytest.fixture
def warehouse(spark, tmp_path, store):
    videos = [make_video("a"), make_video("b", is_delete=1, core_category="food")]
    account_tables = {
        "creators": [make_creator(1)],
        "tracked_accounts": [make_account(1, 1, 1)],
    }
    folder = write_tables(
        spark,
        tmp_path / "tables",
        videos=videos,
        category_lexicon=LEXICON,
        **account_tables,
    )
    return create_warehouse(store, TableFolder(spark, folder))


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def make_snapshot_batches(spark):
    first_rows = [
        make_snapshot(1, "a", MARCH, views_num=1),
        make_snapshot(2, "a", MAY, views_num=20),
        make_snapshot(3, "unknown", MAY),
    ]
    second_rows = [
        make_snapshot(4, "a", APRIL, views_num=300),
        make_snapshot(5, "b", MAY, views_num=4000),
        make_snapshot(6, "b", MAY),
    ]
    return {
        "first": table(spark, "metric_snapshots", *first_rows),
        "second": table(spark, "metric_snapshots", *second_rows),
    }


@pytest.fixture(params=["whole table", "touched rows"])
def either_merge(request, configure):
    """Run a test with both merge strategies.

    The "touched rows" case sets the broadcast threshold between the sizes of the batch keys and the stored tables.
    """
    if request.param == "touched rows":
        configure("spark.sql.autoBroadcastJoinThreshold", "1k")


@pytest.mark.usefixtures("either_merge")
@pytest.mark.parametrize("max_files", [None, 1])
def test_late_row_does_not_overwrite_newer_summary(
    spark, warehouse, landing, max_files
):
    for name, batch_df in make_snapshot_batches(spark).items():
        files.write_to_landing(batch_df, landing, name)
        snapshots.start_video_summary_stream(
            warehouse, landing, max_files=max_files
        ).awaitTermination()
    assert values(
        warehouse[snapshots.VIDEO_SUMMARY_TABLE], "video_id", "latest_views"
    ) == [("a", 20), ("b", None)]


def test_summary_upsert_rewrites_only_affected_buckets(spark, warehouse):
    video_ids = [str(i) for i in range(10, 40)]
    with warehouse.change() as txn:
        txn.append("videos", table(spark, "videos", *map(make_video, video_ids)))
        initial_snapshots = [
            make_snapshot(int(video_id), video_id, MARCH, views_num=1)
            for video_id in video_ids
        ]
        snapshots.upsert_video_summary(
            txn, table(spark, "metric_snapshots", *initial_snapshots)
        )
        folders_before = set(txn.folders(snapshots.VIDEO_SUMMARY_TABLE))
        snapshots.upsert_video_summary(
            txn,
            table(spark, "metric_snapshots", make_snapshot(50, "21", MAY, views_num=2)),
        )
    assert (
        len(
            folders_before
            - set(warehouse.current().folders(snapshots.VIDEO_SUMMARY_TABLE))
        )
        == 1
        < len(folders_before)
    )
    expected = [(video_id, 2 if video_id == "21" else 1) for video_id in video_ids]
    assert (
        values(warehouse[snapshots.VIDEO_SUMMARY_TABLE], "video_id", "latest_views")
        == expected
    )


def test_daily_totals_are_idempotent_on_batch_replay(
    spark, warehouse, landing, monkeypatch
):
    first_df, second_df = make_snapshot_batches(spark).values()
    files.write_to_landing(first_df, landing, "first")
    snapshots.start_daily_totals_stream(warehouse, landing).awaitTermination()
    march_folders = warehouse.current().folders(
        snapshots.DAILY_TOTALS_TABLE, ["2026-03-01"]
    )

    def make_failing_handler(*args, handler_factory=files.once_per_batch):
        def commit_then_fail(batch_df, batch_id):
            handler_factory(*args)(batch_df, batch_id)
            raise RuntimeError("lost before saving progress")

        return commit_then_fail

    files.write_to_landing(second_df, landing, "second")
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="lost before saving progress"
    ):
        patcher.setattr(files, "once_per_batch", make_failing_handler)
        snapshots.start_daily_totals_stream(warehouse, landing).awaitTermination()
    version = warehouse.current().number
    snapshots.start_daily_totals_stream(warehouse, landing).awaitTermination()

    assert warehouse.current().number == version
    assert (
        warehouse.current().folders(snapshots.DAILY_TOTALS_TABLE, ["2026-03-01"])
        == march_folders
    )
    assert values(
        warehouse[snapshots.DAILY_TOTALS_TABLE],
        "snap_date",
        "total_views",
        "snapshot_count",
    ) == [
        (date(2026, 3, 15), 1, 1),
        (date(2026, 4, 15), 300, 1),
        (date(2026, 5, 15), 4020, 3),
    ]


@pytest.mark.usefixtures("either_merge")
def test_video_is_tagged_once_from_earliest_record(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr(tagging, "MAX_FOLDERS", 1)
    batches = {
        "first": [
            (2, "a", "lesson"),
            (1, "a", "#joke"),
            (3, "b", "joke"),
            (4, " ", "joke"),
        ],
        "second": [(5, "a", "lesson"), (6, "unknown", "café")],
    }
    for name, rows in batches.items():
        records = (
            make_feed_record(arrival_id, RUN_TIMES[0], video_id, video_title=title)
            for arrival_id, video_id, title in rows
        )
        files.write_to_landing(table(spark, "feed_videos", *records), landing, name)
        tagging.start_tagging_stream(warehouse, landing).awaitTermination()
    assert values(
        warehouse[tagging.TAGS_TABLE], "video_id", "arrival_id", "core_category"
    ) == [
        ("a", 1, "comedy"),
        ("unknown", 6, "food"),
    ]


def test_streams_and_scoring_run_concurrently_and_preserve_streamed_tags(
    spark, warehouse, landing, tmp_path
):
    records_path = str(tmp_path / "records")
    scoring_run = ScoringRun(date(2026, 5, 24))
    files.write_to_landing(make_snapshot_batches(spark)["first"], landing, "first")
    files.write_to_landing(
        table(
            spark,
            "feed_videos",
            make_feed_record(1, RUN_TIMES[0], "a", video_title="joke"),
        ),
        records_path,
        "first",
    )
    with warehouse.change() as scoring_txn:
        streams = [
            snapshots.start_video_summary_stream(warehouse, landing),
            snapshots.start_daily_totals_stream(warehouse, landing),
            tagging.start_tagging_stream(warehouse, records_path),
        ]
        scoring.store_recommendations(
            scoring_txn, scoring.advise_by_rules(scoring_txn), scoring_run
        )
        for stream in streams:
            stream.awaitTermination()
    tables = (
        snapshots.VIDEO_SUMMARY_TABLE,
        snapshots.DAILY_TOTALS_TABLE,
        "content_recommendations",
    )
    assert [warehouse[name].count() for name in tables] == [1, 2, 2]
    assert tag_new_videos(warehouse).isEmpty()
    assert values(views.categories(warehouse), "video_id", "core_category") == [
        ("a", "comedy"),
        ("b", "food"),
    ]


def test_batch_is_retried_after_write_conflict(spark, warehouse, landing):
    def append_with_conflict(txn, batch_df):
        txn.append("numbers", batch_df)
        if "numbers" not in warehouse:
            with warehouse.change() as concurrent_txn:
                concurrent_txn.append("numbers", spark.range(5, 6))

    files.write_to_landing(spark.range(1), landing, "first")
    stream_df = files.read_landing_stream(spark, landing, "id long")
    files.start(
        stream_df,
        warehouse,
        "numbers",
        files.once_per_batch(warehouse, "numbers", append_with_conflict),
    ).awaitTermination()
    assert values(warehouse["numbers"], "id") == [0, 5]


def test_write_to_landing_rejects_overwrite(spark, landing):
    files.write_to_landing(spark.range(1), landing, "once")
    with pytest.raises(FileExistsError):
        files.write_to_landing(spark.range(2), landing, "once")


def test_ingestion_stream_prunes_unused_columns(spark, store, landing, monkeypatch):
    plans, actual_ids = {}, {}

    def fake_ingest(_warehouse, feeds, retention):
        for feed, records_df in feeds.items():
            plans[feed] = (
                records_df.select("arrival_id")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            actual_ids[feed] = values(records_df, "arrival_id")

    monkeypatch.setattr(ingestion, "ingest", fake_ingest)
    expected_ids = {"library": [1, 1, 2], "selling": [3], "hashtags": [4, 5]}
    raw_feeds = {
        feed: table(
            spark,
            schemas.FEED_SCHEMAS[feed],
            *({"arrival_id": arrival_id, "run_at": MAY} for arrival_id in arrival_ids),
        )
        for feed, arrival_ids in expected_ids.items()
    }
    ingestion.write_run_to_landing(raw_feeds, MAY, landing)
    ingestion.start_ingestion_stream(store, landing).awaitTermination()
    assert actual_ids == expected_ids
    assert all(
        f"struct<feed:string,{feed}:struct<arrival_id:bigint>>" in plans[feed]
        for feed in expected_ids
    )
