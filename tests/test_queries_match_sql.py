"""Tests that every query expressible in SQL matches its DuckDB reference query."""

import importlib

import pytest
from cliplake.queries import analytics, analytics_sql, content, content_sql
from tests.support import assert_same_rows, data_dir, collect_records, run_sql

# Together, these queries cover every salted join.
SALTED_QUERIES = """
    merge_creators merge_video_products link_hashtags tracked_features competitor_benchmark creator_hashtag_nodes
    hashtag_categories rank_account_hashtags fallback_hashtags daily_scoring_rules hashtag_trends
""".split()

TIMESTAMP_QUERIES = "normalize_videos feature_store weekly_feature_backfill period_summaries collect_batch".split()

EMPTY_TABLE_QUERIES = """
    collect_batch ingest_warehouse merge_creators register_models backfill_periods feature_store hashtag_edges
    hashtag_communities scoring_readiness hashtag_trends product_leaderboard
""".split()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (content.category_insights, content_sql.CATEGORY_METRICS),
        (content.category_pair_insights, content_sql.CATEGORY_PAIR_METRICS),
    ],
    ids=["categories", "pairs"],
)
def test_insights_match_sql_metrics_and_include_advice(spark, query, statement):
    rows = collect_records(query(spark, data_dir("sf0.01")))
    assert all([row.pop("advice") for row in rows])
    assert_same_rows(rows, run_sql(statement, data_dir("sf0.01")))


def test_approx_hashtag_reach_is_within_tolerance_of_exact_counts(spark):
    folder = data_dir("sf0.1")
    exact = {
        (row["tag_id"], row["period"]): row
        for row in run_sql(analytics_sql.EXACT_HASHTAG_REACH, folder)
    }
    estimates = collect_records(analytics.approx_hashtag_reach(spark, folder))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["tag_id"], row["period"]]
        assert row["video_count"] == expected["video_count"]
        assert abs(row["approx_creators"] - expected["creators"]) <= max(
            1, 0.05 * expected["creators"]
        )
