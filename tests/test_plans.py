"""Tests for query plan properties that affect performance at scale."""

import re

import pytest
from cliplake.operators.skew import compute_salt_counts
from cliplake.operators.upsert import MergePolicy, upsert
from cliplake.plans import views
from cliplake.queries.common import DEFAULT_AS_OF_TIME
from cliplake.sources.tables import TableFolder
from tests.support import data_dir, values

REPORTS = """
    normalize_selling validate_videos model_inputs tracked_features weekly_feature_backfill creator_daily_totals
    creator_feature_correlation best_duration competitor_benchmark creator_hashtag_edges classify_by_lexicon
    hashtag_categories period_summaries category_pair_insights stratified_split training_windows recommend_hashtags
    recommend_slots fallback_hashtags
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_small_batch_upsert_does_not_shuffle_large_target(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    target_df = spark.range(100_000).selectExpr("id", "'old' AS name")
    source_df = spark.range(99_999, 100_001).selectExpr("id", "'new' AS name")
    merged_df = upsert(
        target_df,
        source_df,
        MergePolicy(keys=("id",), order=("name",), overwrite=("name",)),
    )
    assert "BroadcastHashJoin LeftAnti" in plan_of(
        merged_df
    ) and "BroadcastHashJoin LeftSemi" in plan_of(merged_df)
    assert values(
        merged_df.groupBy("change", "name").count(), "change", "name", "count"
    ) == [
        ("inserted", "new", 1),
        ("unchanged", "old", 99_999),
        ("updated", "new", 1),
    ]


def test_feature_view_prunes_unused_tables(spark, plan_of):
    features_df = views.feature_view(
        TableFolder(spark, data_dir("sf0.001")), DEFAULT_AS_OF_TIME
    )
    plan = plan_of(features_df.select("video_id", "title_length"))
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {"videos", "creators"}


def test_scoring_filters_snapshots_and_links_to_tracked_videos_before_aggregating(
    spark, capsys
):
    tables = TableFolder(spark, data_dir("sf0.001"))
    views.scored_without_models(tables, hashtag_stats=True, tracked_only=True).explain(
        "cost"
    )
    plan_lines = capsys.readouterr().out.split("== Physical Plan")[0].splitlines()
    for scan_pattern in (r"Relation \[snapshot_id", r"Relation \[video_id#\d+,tag_id"):
        lines_above_scan = plan_lines[
            : next(
                i for i, line in enumerate(plan_lines) if re.search(scan_pattern, line)
            )
        ]
        assert "LeftSemi" in next(
            line
            for line in reversed(lines_above_scan)
            if re.search("Join|Aggregate", line)
        )


def test_forecasts_filter_snapshots_by_creator_before_aggregating(spark, capsys):
    tables = TableFolder(spark, data_dir("sf0.001"))
    creators_df = (
        views.tracked_creators(tables)
        .select("influencer_id")
        .filter("hash(influencer_id) > 0")
    )
    totals_df = views.daily_totals(tables, creators_df)
    all_totals_df = views.daily_totals(tables)
    totals_df.explain("cost")
    plan_lines = capsys.readouterr().out.split("== Physical Plan")[0].splitlines()
    lines_above_scan = plan_lines[
        : next(
            i for i, line in enumerate(plan_lines) if "Relation [snapshot_id" in line
        )
    ]
    assert "LeftSemi" in next(
        line for line in reversed(lines_above_scan) if re.search("Join|Aggregate", line)
    )
    assert (
        values(totals_df, *totals_df.columns)
        == values(all_totals_df.join(creators_df, "influencer_id"), *totals_df.columns)
        != []
    )


def test_salt_counts_are_cached_per_table_and_key(spark, no_broadcast):
    tables = TableFolder(spark, data_dir("sf0.001"))
    salt_counts = compute_salt_counts(tables["metric_snapshots"], "video_id")
    assert (
        salt_counts
        and compute_salt_counts(tables["metric_snapshots"], "video_id") is salt_counts
    )
    assert compute_salt_counts(tables["video_hashtags"], "video_id") is not salt_counts
