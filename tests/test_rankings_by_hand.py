"""Tests for hashtag trends and the product leaderboard against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from cliplake.operators.products import build_product_leaderboard
from cliplake.queries import analytics
from tests.support import (
    make_creator,
    make_snapshot,
    table,
    values,
    make_video,
    write_tables,
)


def test_trends_skip_gaps_keep_negative_deltas_and_compare_calendar_weeks(
    spark, tmp_path, no_broadcast
):
    sunday_night = datetime(2026, 5, 3, 23, 59)
    monday = datetime(2026, 5, 4)
    later = datetime(2026, 5, 20)
    snapshots = [
        ("a", datetime(2026, 4, 27), 100),
        ("a", sunday_night, 130),
        ("a", monday, 500),
        ("a", monday, 120),
        ("a", later, 125),
        ("a", later, None),
        ("b", monday, 7),
        ("deleted", monday, 1),
        ("deleted", later, 900),
    ]
    links = [
        ("a", "9"),
        ("a", "9"),
        ("a", "10"),
        ("b", "10"),
        ("b", "2"),
        ("a", "unknown"),
        ("deleted", "2"),
    ]
    folder = write_tables(
        spark,
        tmp_path,
        creators=[make_creator(1)],
        videos=[make_video("a"), make_video("b"), make_video("deleted", is_delete=1)],
        hashtags=[{"tag_id": tag_id} for tag_id in ("2", "9", "10")],
        video_hashtags=[
            {"video_id": video_id, "tag_id": tag_id} for video_id, tag_id in links
        ],
        metric_snapshots=[
            make_snapshot(n, video_id, ts, views_num=views)
            for n, (video_id, ts, views) in enumerate(snapshots)
        ],
    )
    trends_df = analytics.hashtag_trends(spark, folder)
    assert values(trends_df, *trends_df.columns) == [
        ("10", date(2026, 4, 27), 1, 30, 0, 1, 1),
        ("10", date(2026, 5, 4), 2, -10, 30, 0, 2),
        ("10", date(2026, 5, 18), 1, 5, 0, 1, 1),
        ("2", date(2026, 5, 4), 1, 0, 0, 0, 1),
        ("9", date(2026, 4, 27), 1, 30, 0, 1, 2),
        ("9", date(2026, 5, 4), 1, -10, 30, 0, 3),
        ("9", date(2026, 5, 18), 1, 5, 0, 1, 2),
    ]


def test_leaderboard_keeps_unlinked_products_negative_sales_and_ties(
    spark, no_broadcast
):
    def make_df(schema, *rows):
        names = [column.split()[0] for column in schema.split(", ")]
        return table(
            spark, schema, *(dict(zip(names, row, strict=True)) for row in rows)
        )

    products = [
        ("10", "n", "c"),
        ("9", "n", "c"),
        ("loss", "n", "c"),
        ("unsold", "n", "c"),
        ("other", "n", ""),
    ]
    sales = [
        ("a", "9", 1, 2),
        ("b", "9", None, 3),
        ("c", "9", 4, 5),
        ("c", "10", 1, 10),
        ("a", "loss", -1, -7),
    ]
    result_df = build_product_leaderboard(
        make_df(
            "product_id string, product_name string, category_name string", *products
        ),
        make_df(
            "video_id string, product_id string, video_sale_cnt_num long, video_gmv_amt_usd decimal(15,2)",
            *((*link, Decimal(usd)) for *link, usd in sales),
            ("a", "other", None, None),
            ("a", "not listed", 1, Decimal(1)),
        ),
        make_df("video_id string, influencer_id long", ("a", 8), ("b", 8), ("c", 3)),
    )
    assert values(
        result_df.drop("product_name", "category_name"),
        "product_id",
        *result_df.columns[3:],
    ) == [
        ("10", 1, 1, 1, 10, 3, 10, 1),
        ("9", 3, 2, 5, 10, 3, 5, 2),
        ("loss", 1, 1, -1, -7, 8, -7, 4),
        ("other", 1, 1, 0, 0, 8, 0, 1),
        ("unsold", 0, 0, 0, 0, None, None, 3),
    ]
