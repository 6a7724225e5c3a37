"""Test lexicon tagging, tagging jobs, exports and summaries."""

import hashlib
import re
import sys
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from cliplake.models import summarizer
from cliplake.operators import digests, keywords, lexicon
from cliplake.plans import exports, tagging
from cliplake.plans.warehouse import create_warehouse
from cliplake.queries import content
from cliplake.sources import files
from cliplake.sources.tables import TableFolder
from tests.support import (
    LEXICON,
    make_creator,
    data_dir,
    table,
    values,
    make_video,
    write_tables,
)

TEXT_SCHEMA = (
    "video_id string, title_full string, title_brief string, hashtag_text string"
)


def test_lexicon_scores(spark):
    videos_df = table(
        spark,
        TEXT_SCHEMA,
        {
            "video_id": "1 repeats",
            "title_full": "Lesson, lesson",
            "hashtag_text": "#lesson",
            "title_brief": "joke",
        },
        {"video_id": "2 tie", "title_brief": "shared"},
        {"video_id": "3 accents", "title_full": "CAFÉ " * 5},
        {"video_id": "4 no match", "title_full": "street food it's lessons joke_"},
    )
    lexicon_df = table(spark, "category_lexicon", *LEXICON)
    tagger = lexicon.Lexicon(lexicon_df)
    bucket = (
        int(hashlib.md5(b"street food it's lessons joke__").hexdigest()[:8], 16) % 4
    )
    assert tagger.categories == ["education", "comedy", "food", "lifestyle"]
    assert values(
        tagger.tag(videos_df, "video_id"),
        "video_id",
        "category",
        "score",
        "confidence_score",
    ) == [
        ("1 repeats", "education", 5, pytest.approx(0.95)),
        ("2 tie", "education", 1, 0.75),
        ("3 accents", "food", 7.5, 0.999999),
        ("4 no match", tagger.categories[bucket], 0, 0.7),
    ]
    caption_only_df = (
        lexicon.Lexicon(lexicon_df, lexicon.CAPTION_ONLY_RULES)
        .tag(videos_df, "video_id")
        .filter("score IN (0, 3)")
    )
    assert values(caption_only_df, "video_id", "category") == [
        ("1 repeats", "education"),
        ("4 no match", "lifestyle"),
    ]


def test_lexicon_supports_many_categories(spark):
    lexicon_df = spark.range(1200).selectExpr(
        "'w' || id AS keyword", "'c' || id AS category", "int(id) AS priority"
    )
    videos_df = table(
        spark, TEXT_SCHEMA, {"video_id": "v", "title_full": "w1199 w3 w1199"}
    )
    assert values(
        lexicon.Lexicon(lexicon_df).tag(videos_df, "video_id"), "category", "score"
    ) == [("c1199", 3)]


def test_keywords_are_joined_instead_of_inlined_in_plan(spark, no_broadcast, capsys):
    lexicon_df = spark.range(20_000).selectExpr(
        "'w' || id AS keyword", "'c' || id % 5 AS category", "1 AS priority"
    )
    videos_df = spark.range(3000).selectExpr(
        "id", "'w0 w' || id AS title_full", "'' AS title_brief", "'w0' AS hashtag_text"
    )
    tagged_df = lexicon.Lexicon(lexicon_df).tag(videos_df, "id")
    tagged_df.explain("extended")
    assert "w1" not in capsys.readouterr().out
    assert values(
        tagged_df.groupBy("category", "score").count(), "category", "score", "count"
    ) == [
        ("c0", 3.5, 2400),
        ("c0", 5, 600),
    ]


def test_extracts_top_keywords(spark):
    briefs = ["Ölçek with_zebra re-zebra abc", "ZEBRA ölçek this слово apple", None]
    videos_df = table(
        spark,
        "videos",
        *(make_video(str(n), title_brief=brief) for n, brief in enumerate(briefs)),
    )
    top_df = keywords.extract_top_keywords(videos_df, "influencer_id")
    assert values(top_df, "rank_position", "keyword", "occurrences") == [
        (1, "zebra", 3),
        (2, "ölçek", 2),
        (3, "apple", 1),
    ]


@pytest.fixture
def warehouse(spark, tmp_path, store):
    videos = [
        make_video(
            "tagged",
            title_full='joke, "quoted"\\\nline',
            core_category="food",
            tagging_method="rule_based",
        ),
        make_video("silent", core_category="food", tagging_method="rule_based"),
        make_video("untagged", title_full="joke", title_brief="lesson"),
        make_video("deleted", title_full="joke", is_delete=1),
    ]
    folder = write_tables(
        spark,
        tmp_path / "tables",
        videos=videos,
        creators=[make_creator(1)],
        category_lexicon=LEXICON,
    )
    return create_warehouse(store, TableFolder(spark, folder))


def test_tagging_inserts_only_missing_tags(warehouse):
    assert values(tagging.tag_new_videos(warehouse), "video_id", "core_category") == [
        ("untagged", "comedy")
    ]
    assert tagging.tag_new_videos(warehouse).isEmpty()
    assert values(warehouse["video_categories"], "core_category") == [
        "comedy",
        "food",
        "food",
    ]


def test_reclassifying_overwrites_every_tag(warehouse):
    tagging.tag_new_videos(warehouse)
    distribution_df = tagging.reclassify_videos(warehouse)
    category_by_video = dict(
        values(warehouse["video_categories"], "video_id", "core_category")
    )
    assert {
        "tagged": "comedy",
        "untagged": "education",
        "deleted": "comedy",
    }.items() < category_by_video.items()
    assert (
        warehouse["video_categories"].count()
        == sum(values(distribution_df, "video_count"))
        == 4
    )
    assert (
        distribution_df.count() == 4
        and sum(values(distribution_df, "percentage")) == 100
    )


def test_category_export_round_trips_and_is_not_overwritten_by_empty_export(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "export")
    expected = [("silent", ""), ("tagged", 'joke, "quoted"\\\nline')]
    for _ in range(2):
        assert (
            values(
                exports.export_category_dataset(warehouse, folder),
                "video_id",
                "combined_text",
            )
            == expected
        )
    with warehouse.change() as transaction:
        transaction.replace(
            "videos", transaction["videos"].filter("core_category IS NULL")
        )
    with pytest.raises(exports.EmptyExportError):
        exports.export_category_dataset(warehouse, folder)
    lines_df = spark.read.text(folder)
    assert '"video_id","combined_text","core_category"' in values(lines_df, "value")
    assert exports.read_category_dataset(spark, folder).count() == 2


def test_feature_export_writes_plain_parquet_and_preserves_unrelated_files(
    warehouse, tmp_path
):
    folder = tmp_path / "export"
    for _ in range(2):
        exports.export_features(warehouse, datetime(2026, 5, 24), str(folder))
    assert pq.read_table(folder).num_rows == 3
    (folder / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        exports.export_features(warehouse, datetime(2026, 5, 24), str(folder))
    assert (folder / "notes.txt").exists()


def make_titled_videos(spark, titles, display_name="Dr. . Who"):
    schema = f"""{TEXT_SCHEMA}, influencer_id bigint, influencer_display_name string, published_at timestamp_ntz,
        views_num bigint, engagement_rate_num decimal(6,4)"""
    common_fields = {
        "influencer_id": 1,
        "influencer_display_name": display_name,
        "published_at": datetime(2026, 3, 1),
        "views_num": 5,
    }
    rows = (
        {
            "video_id": f"{n:04d}",
            "title_full": title,
            "engagement_rate_num": Decimal("0.025"),
            **common_fields,
        }
        for n, title in enumerate(titles)
    )
    return table(spark, schema, *rows)


def test_period_summary_matches_summary_of_full_report(spark):
    weekly = (
        digests.build_period_summaries(make_titled_videos(spark, ["a.b", None]))
        .filter("period = 'weekly'")
        .first()
    )
    template = " Title: {}. Caption: . Tags: . Views: 5. Rate: 0.0250."
    assert weekly.source_length == len(
        "weekly report for Dr. . Who." + template.format("a.b") + template.format("")
    )
    assert (str(weekly.period_start), weekly.summary) == (
        "2026-02-23",
        "weekly report for Dr. Who. Title: a.",
    )


def test_hierarchical_summary_covers_all_text_within_context_window(
    spark, no_broadcast
):
    def load_model():
        def sum_markers(texts):
            assert all(summarizer.MIN_LENGTH <= len(text) <= 200 for text in texts)
            return [
                f"<{sum(map(int, re.findall('<([0-9]+)>', text)))}>" for text in texts
            ]

        return sum_markers

    passages_df = digests.build_report_passages(
        make_titled_videos(spark, ["<1> " * 500] + ["<1>"] * 99)
    )
    summaries_df = summarizer.summarize_reports(
        passages_df,
        summarizer.Summarizer("adder", load_model, window=200),
        bundle_size=5,
    )
    assert values(summaries_df, "period", "video_count") == [
        ("monthly", 100),
        ("weekly", 100),
    ]
    for summary in values(summaries_df, "summary"):
        assert sum(map(int, re.findall("<([0-9]+)>", summary))) == 599


def test_short_text_is_not_summarized(spark):
    model = summarizer.Summarizer(
        "constant", lambda: lambda texts: ["summary"] * len(texts)
    )
    texts_df = table(spark, "text string", {"text": "x" * 49}, {"text": "y" * 50})
    summaries_df = texts_df.select(
        summarizer.summarize_text(col("text"), model).alias("text")
    )
    assert values(summaries_df, "text") == ["summary", "x" * 49]


def test_pretrained_model_input_is_not_truncated(monkeypatch):
    tokenizer = MagicMock(
        side_effect=lambda texts, **options: {"texts": texts, **options}
    )
    tokenizer.batch_decode.side_effect = lambda generated, **_: generated
    model = SimpleNamespace(
        generate=lambda texts, truncation=False, **_: [
            (text, truncation) for text in texts
        ]
    )
    fake_transformers = SimpleNamespace(
        AutoTokenizer=SimpleNamespace(from_pretrained=lambda _: tokenizer),
        AutoModelForSeq2SeqLM=SimpleNamespace(from_pretrained=lambda _: model),
    )
    monkeypatch.setitem(sys.modules, "transformers", fake_transformers)
    assert summarizer.create_pretrained_summarizer("folder", batch_size=2).load()(
        list("abc")
    ) == [(text, False) for text in "abc"]


@pytest.mark.parametrize("videos", [65, 5000])
def test_summarization_preserves_passage_order(spark, videos):
    def load_model():
        def merge_spans(text):
            bounds = [
                int(number)
                for pair in re.findall("<([0-9]+):([0-9]+)>", text)
                for number in pair
            ]
            assert bounds[1:-1:2] == bounds[2::2]
            return f"<{bounds[0]}:{bounds[-1]}>" if bounds else ""

        return lambda texts: list(map(merge_spans, texts))

    passages_df = digests.build_report_passages(
        make_titled_videos(spark, [f"<{n}:{n + 1}>" for n in range(videos)], "x" * 50)
    )
    summaries_df = summarizer.summarize_reports(
        passages_df, summarizer.Summarizer("spans", load_model)
    )
    assert values(summaries_df, "summary") == [f"<0:{videos}>"] * 2


def test_abstractive_summaries_require_model(spark):
    with pytest.raises(ValueError, match="summaryModel"):
        content.abstractive_summaries(spark, data_dir("sf0.001"))
