"""Tests for recommendations against hand-computed results, and for how the rule-based daily job stores them."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cliplake.operators import accounts
from cliplake.plans import outputs, readiness, scoring, views
from cliplake.plans.outputs import ScoringRun
from cliplake.plans.warehouse import create_warehouse
from cliplake.queries import recommendations
from cliplake.sources.tables import TableFolder
from tests.support import (
    make_account,
    make_creator,
    make_snapshot,
    table,
    values,
    make_video,
    write_tables,
)

SCORING_RUN = ScoringRun(date(2026, 5, 24))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write tables where user 1 tracks a creator with two videos and one with none; user 2 tracks only the latter."""
    sunday_morning = datetime(2026, 5, 3, 9, 30)
    metrics = {
        "views_count_num": 999_999,
        "likes_count_num": 50_000,
        "video_count_num": 10,
    }
    return write_tables(
        spark,
        tmp_path_factory.mktemp("advice"),
        creators=[make_creator(1), make_creator(2)],
        tracked_accounts=[
            make_account(1, 1, 1),
            make_account(2, 1, 1, "competitor"),
            make_account(3, 1, 2),
            make_account(4, 2, 2),
        ],
        videos=[
            make_video(
                "a",
                published_at=sunday_morning,
                duration_seconds=20,
                title_brief="were with plants",
            ),
            make_video(
                "b",
                published_at=sunday_morning,
                duration_seconds=40,
                title_brief="plants",
            ),
        ],
        metric_snapshots=[
            make_snapshot(1, "a", views_num=998, engagement_rate_num=Decimal("0.03")),
            make_snapshot(2, "b", views_num=1000, engagement_rate_num=Decimal("0.05")),
        ],
        hashtags=[
            {"tag_id": "t", "tag_title": "##Garden", **metrics},
            {"tag_id": "untitled"},
        ],
        video_hashtags=[{"video_id": "b", "tag_id": "t"}] * 2
        + [{"video_id": "b", "tag_id": "untitled"}],
        hashtag_trend_history=[
            {
                "history_id": 1,
                "tag_id": "t",
                "snapshot_date": date(2026, 5, 2),
                "trending_score": 40,
            },
            {
                "history_id": 2,
                "tag_id": "t",
                "snapshot_date": date(2026, 5, 1),
                "trending_score": 99,
            },
        ],
    )


def test_time_slot_recommendations(spark, folder):
    columns = (
        "user_id",
        "day_of_week",
        "hour_of_day",
        "slot_score",
        "expected_views",
        "confidence_score",
    )
    rules_query = recommendations.recommend_slots_rules
    scores_query = recommendations.recommend_slots
    assert values(rules_query(spark, folder), *columns) == [
        (1, 0, 9, pytest.approx(3.45), 999, Decimal("0.64"))
    ]
    assert values(scores_query(spark, folder), *columns) == [
        (1, 0, 9, pytest.approx(2.87), 999, Decimal("0.6925"))
    ]


def test_content_recommendations(spark, folder):
    columns = "content_type suggested_keywords suggested_hashtags confidence_score priority_level".split()
    assert values(recommendations.recommend_content(spark, folder), *columns) == [
        ("format", ["plants", "were"], ["#Garden"], Decimal("0.6575"), "medium"),
        ("topic", ["plants", "were"], ["#Garden"], Decimal("0.7075"), "high"),
    ]
    topic = (
        recommendations.recommend_content_rules(spark, folder)
        .filter("content_type = 'topic'")
        .first()
    )
    assert (topic.top_video_id, topic.suggested_keywords, topic.suggested_duration) == (
        "b",
        ["plants", "with"],
        40,
    )
    assert (topic.confidence_score, topic.expected_engagement) == (
        Decimal("0.67"),
        Decimal("0.04"),
    )


def test_hashtag_recommendations(spark, folder):
    trending_df = recommendations.recommend_hashtags(spark, folder)
    assert values(
        trending_df,
        "user_id",
        "influencer_id",
        "recommendation_score",
        "recommendation_type",
    ) == [
        (1, 1, Decimal("0.605"), "trending"),
        (1, 2, Decimal("0.605"), "trending"),
    ]
    account_hashtags_df = recommendations.rank_account_hashtags(spark, folder, limit=-3)
    assert values(
        account_hashtags_df, "influencer_id", "hashtag", "expected_reach"
    ) == [(1, "#Garden", 99_999)]
    fallback_df = recommendations.fallback_hashtags(spark, folder, limit=2).filter(
        "user_id = 2"
    )
    assert values(fallback_df, "hashtag", "recommendation_score") == [
        ("#daily", 0.93),
        ("#howto", 0.86),
    ]


def test_daily_job_is_idempotent_and_writes_run_summary(spark, folder, store):
    create_warehouse(store, TableFolder(spark, folder))
    failed_checks_df = readiness.run_checks(store, SCORING_RUN).filter("NOT passed")
    assert values(failed_checks_df, "check_name", "n") == [
        ("current_recommendations", 0)
    ]
    for _ in range(2):
        scoring.score_by_rules(store, SCORING_RUN)
    assert (
        values(outputs.current_recommendations(store.current(), SCORING_RUN), "user_id")
        == [1] * 5
    )
    assert values(store["model_registry"], "model_name", "is_active") == [
        (scoring.RULE_RECOMMENDER, 1)
    ]
    assert "Sunday at 09:00" in store["schedule_recommendations"].first().reasoning

    readiness.run_checks(store, SCORING_RUN)
    summaries = [
        store.folder.read_json(f"run_summaries/{name}")
        for name in store.folder.names("run_summaries")
    ]
    assert sorted(
        summary["counts"]["current_recommendations"] for summary in summaries
    ) == [0, 5]


def test_scoring_run_replaces_only_rows_in_its_scope(spark, store):
    def write_recommendations(user_ids, note, run):
        rows = (
            {"user_id": user_id, "influencer_id": 1, "note": note}
            for user_id in user_ids
        )
        new_df = table(
            spark, "user_id bigint, influencer_id bigint, note string", *rows
        )
        with store.change() as txn:
            outputs.replace_recommendations(
                txn,
                dict.fromkeys(outputs.RECOMMENDATION_PARTITION_COLUMNS, new_df),
                new_df,
                run,
            )

    write_recommendations([1], "expired", ScoringRun(date(2026, 5, 9)))
    with store.change() as txn:
        overrides = {
            "note": lit("by hand"),
            "made_by": lit(None).cast("string"),
            "valid_until": lit(SCORING_RUN.day),
        }
        manual_df = txn["content_recommendations"].withColumns(overrides)
        txn.append("content_recommendations", manual_df, col("valid_until"))
    write_recommendations([2, 3], "last day", ScoringRun(date(2026, 5, 10)))
    write_recommendations([1], "other version", ScoringRun(SCORING_RUN.day, "v0.9"))
    write_recommendations([1, 2], "fresh", SCORING_RUN)

    common_rows = [(1, "expired"), (1, "fresh"), (2, "fresh"), (3, "last day")]
    retained_by_output = {
        "content": (1, "by hand"),
        "schedule": (2, "last day"),
        "hashtag": (1, "other version"),
    }
    for output, row in retained_by_output.items():
        assert values(
            store[outputs.get_table_name(output)], "user_id", "note"
        ) == sorted([*common_rows, row])


def test_upsert_predictions_preserves_first_prediction_date_and_other_model_versions(
    spark, folder, store
):
    tables = TableFolder(spark, folder)
    earlier = date(2026, 5, 10)
    scored_df = accounts.join_account_videos(
        views.accounts(tables), views.scored_without_models(tables)
    )
    rescored_df = scored_df.filter("video_id = 'a'").withColumn("cluster_id", lit(3))
    for df, run in [
        (scored_df, ScoringRun(earlier, "v0.9")),
        (scored_df, ScoringRun(earlier)),
        *[(rescored_df, SCORING_RUN)] * 2,
    ]:
        with store.change() as txn:
            outputs.upsert_predictions(txn, df, run)

    predictions_df = store["predictions"]
    assert values(
        predictions_df,
        "model_version",
        "video_id",
        "cluster_id",
        "first_predicted_on",
        "predicted_on",
    ) == [
        ("v0.9", "a", 0, earlier, earlier),
        ("v0.9", "b", 0, earlier, earlier),
        ("v1.0", "a", 3, earlier, SCORING_RUN.day),
        ("v1.0", "b", 0, earlier, earlier),
    ]
    assert json.loads(predictions_df.filter("cluster_id = 3").first().raw_response) == {
        "viral": {"viral_prediction": 0, "viral_probability": 0.35},
        "engagement": {"engagement_tier": "medium", "confidence": 0.5},
        "cluster": {"cluster_id": 3, "cluster_label": "cluster_3"},
    }
