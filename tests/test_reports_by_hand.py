"""Test hashtag, digest and insight reports on a small synthetic warehouse against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cliplake.queries import analytics, content, feeds, recommendations, warehouse
from tests.support import (
    LEXICON,
    RUN_TIMES,
    make_creator,
    make_feed_record,
    make_snapshot,
    values,
    make_video,
    write_tables,
)

NOON = datetime(2026, 5, 1, 12)


def make_hashtag(tag_id, title, videos=None, views=None, likes=None):
    counters = {
        "video_count_num": videos,
        "views_count_num": views,
        "likes_count_num": likes,
    }
    return {"tag_id": tag_id, "tag_title": title, **counters}


def make_video_hashtag_links(**tags_by_video):
    return [
        {"video_id": video_id, "tag_id": tag}
        for video_id, tags in tags_by_video.items()
        for tag in tags.split()
    ]


def make_hashtag_record(arrival_id, run_at, tag_id, title, **fields):
    return {
        "arrival_id": arrival_id,
        "run_at": run_at,
        "tag_id": tag_id,
        "tag_title": title,
        **fields,
    }


def make_trend_record(history_id, tag_id, day, score):
    trend_fields = {
        "snapshot_date": date(2026, 5, day),
        "trending_score": Decimal(score),
    }
    return {"history_id": history_id, "tag_id": tag_id, **trend_fields}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    folder = write_tables(
        spark,
        tmp_path_factory.mktemp("by-hand"),
        category_lexicon=LEXICON,
        creators=[make_creator(1), make_creator(2)],
        videos=[
            make_video(
                "a",
                title_full="Soup",
                title_brief="soup soup noodles",
                core_category="food",
            ),
            make_video("b", title_full="", title_brief="bread", core_category="food"),
            make_video("c", 2, title_brief="chess", core_category="games"),
        ],
        metric_snapshots=[
            make_snapshot(1, "a", views_num=5, gmv_usd=Decimal(999)),
            make_snapshot(
                3,
                "a",
                NOON,
                views_num=20_000,
                engagement_rate_num=Decimal("0.03"),
                gmv_usd=Decimal(50),
            ),
            make_snapshot(2, "a", NOON, views_num=7),
            make_snapshot(
                4,
                "b",
                views_num=5000,
                likes_num=4000,
                engagement_rate_num=Decimal("0.08"),
                sales_count=2,
            ),
        ],
        hashtags=[
            make_hashtag("1", "hot", 100_000, 1000, 50),
            make_hashtag("10", "odd", None, 2, 500),
            make_hashtag("2", "twin", 0, 2, 500),
            make_hashtag("3", None, 10_000_000),
        ],
        video_hashtags=make_video_hashtag_links(
            a="1 1 10 2 unknown", b="1 3 10", gone="2"
        ),
        hashtag_trend_history=[
            make_trend_record(1, "1", 9, 90),
            make_trend_record(2, "1", 9, 40),
            make_trend_record(3, "1", 8, 99),
        ],
        feed_hashtags=[
            make_hashtag_record(1, RUN_TIMES[0], "t", "", video_count="-1"),
            make_hashtag_record(2, RUN_TIMES[0], "t", " #Fun ", views_count="-2K"),
            make_hashtag_record(3, RUN_TIMES[0], None, "tie"),
            make_hashtag_record(4, RUN_TIMES[0], "", "café"),
            make_hashtag_record(5, RUN_TIMES[1], "t", "joke"),
        ],
        feed_videos=[
            make_feed_record(1, RUN_TIMES[0], "a", video_title="café #fun #tie"),
            make_feed_record(
                2,
                RUN_TIMES[0],
                "b",
                video_title="lesson lesson lesson #FUN #fun #tie #joke",
            ),
        ],
    )

    def run_query(query, *columns):
        result_df = query(spark, folder)
        return values(result_df, *(columns or result_df.columns))

    return run_query


def test_hashtag_validation_lists_every_error(ask):
    assert ask(feeds.validate_hashtags, "arrival_id", "errors", "is_valid") == [
        (1, ["missing_tag_title", "negative_video_count"], False),
        (2, ["negative_views_count", "duplicate"], False),
        (3, ["missing_tag_id"], False),
        (4, ["missing_tag_id"], False),
        (5, [], True),
    ]


def test_hashtag_summary_caps_rate_and_avoids_division_by_zero(ask):
    assert ask(warehouse.hashtag_summary) == [
        ("1", 100_000, 1000, 50, 0.01, 0.05, "medium"),
        ("10", 0, 2, 500, 0, 99.9999, "low"),
        ("2", 0, 2, 500, 0, 99.9999, "low"),
        ("3", 10_000_000, 0, 0, 0, 0, "extreme"),
    ]


def test_hashtag_revenue_uses_latest_snapshot_of_known_videos(ask):
    assert ask(analytics.hashtag_revenue) == [
        ("1", 2, 1, 25_000, 2, 50, 2),
        ("10", 2, 1, 25_000, 2, 50, 2),
        ("2", 1, 1, 20_000, 0, 50, 2.5),
        ("3", 1, 0, 5000, 2, 0, 0),
    ]


def test_hashtags_get_most_voted_category_per_run(ask):
    assert ask(content.hashtag_categories)[1:] == [
        (2, "fun", "education", 2, "votes"),
        (3, "tie", "food", 1, "votes"),
        (4, "café", "food", 0, "lexicon"),
        (5, "joke", "comedy", 0, "lexicon"),
    ]


def test_creator_digest_orders_videos_by_engagement(ask):
    expected_text = "bread [hot odd] 5000 views, rate 0.0800, high. Soup [hot odd twin] 20000 views, rate 0.0300, medium."
    assert ask(content.creator_digest) == [
        (1, ["b", "a"], expected_text),
        (2, ["c"], "chess [] 0 views, rate 0.0000, low."),
    ]


def test_category_and_category_pair_insights(ask):
    food, games = ask(content.category_insights)
    assert food[:7] == ("food", 2, 25_000, 0.055, 42.5, "high", "medium")
    assert food[7:-1] == (["hot", "odd", "twin"], ["soup", "bread", "noodles"])
    assert (
        games[:-1] == ("games", 1, 0, 0, 0, "low", "low", [], ["chess"])
        and food[-1] != games[-1]
    )
    [pair] = ask(content.category_pair_insights)
    assert pair[:-1] == (
        "food",
        "games",
        0.0275,
        21.25,
        ["bread", "chess", "noodles", "soup"],
        ["hot", "odd", "twin"],
    )


def test_creator_hashtag_nodes_aggregate_edges(ask):
    nodes = ask(analytics.creator_hashtag_nodes)
    assert nodes == [
        (1, "", 2, 2),
        (1, "hot", 3, 4),
        (1, "odd", 3, 4),
        (1, "twin", 2, 2),
    ]


def test_closing_views_use_last_daily_snapshot_per_video(ask):
    totals = ask(
        analytics.creator_daily_totals, "total_views", "snapshot_count", "closing_views"
    )
    assert totals == [(25_012, 4, 25_000)]


def test_hashtag_candidates_use_latest_score_and_break_ties_by_string_id(ask):
    ranked = ask(
        recommendations.hashtag_candidates, "rank_position", "tag_id", "trending_score"
    )
    assert ranked == [(1, "1", 40), (2, "10", 0), (3, "2", 0)]


def test_strong_edges_require_two_shared_videos_and_20_percent_of_more_frequent_tag(
    spark, tmp_path
):
    video_tags = (
        ["p q"] * 2 + ["p"] * 8 + ["q r"] * 2 + ["s t"] * 2 + ["s"] * 9 + ["u v"]
    )
    folder = write_tables(
        spark,
        tmp_path,
        videos=[make_video(f"v{i}") for i in range(len(video_tags))],
        hashtags=[make_hashtag(tag, tag) for tag in "pqrstuv"],
        video_hashtags=make_video_hashtag_links(
            **{f"v{i}": tags for i, tags in enumerate(video_tags)}
        ),
    )
    communities_df = analytics.hashtag_communities(spark, folder)
    assert values(communities_df, *communities_df.columns) == [
        (tag, "p", 3) for tag in "pqr"
    ]
