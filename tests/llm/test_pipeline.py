"""End-to-end pipeline tests on a synthetic corpus with known cases, plus checks of report-specific columns."""

import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cliplake.llm import queries
from cliplake.session import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    vocabulary_file,
)
from tests.support import values


def write_documents(spark, folder, rows):
    make_documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    languages = ("north", "south")
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 150, languages[doc_id % 2]),
            languages[doc_id % 2],
            f"s{doc_id % 3}",
        )
        for doc_id in range(120)
    ]
    junk_rows = [
        (doc_id, "BUY!!! NOW### " * (doc_id - 180), "north", "s0")
        for doc_id in range(200, 220)
    ]
    duplicate_rows = [
        (300, *clean_rows[0][1:]),
        (301, clean_rows[2][1] + " and the", "north", "s1"),
    ]
    edge_case_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (9003, -7)]
    folder = write_documents(
        spark, tmp_path, clean_rows + junk_rows + duplicate_rows + edge_case_rows
    )

    results = [queries.read_documents(spark, folder)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    input_ids, after_language, after_quality, after_dedup, after_mix = (
        Counter(values(result, "doc_id")) for result in results[:-1]
    )
    assert set(input_ids - after_language) == {9000, 9001, 9002, 9005}
    assert set(after_language - after_quality) == set(range(200, 220))
    assert set(after_quality - after_dedup) == {300, 301, 9004}
    assert set(after_mix) < set(after_dedup) and all(
        after_mix[doc_id] == 2 for doc_id in range(1, 120, 3)
    )
    assert Counter(values(results[-1].filter("start = 0"), "doc_id")) == after_mix


def test_long_text_is_not_truncated_by_any_stage(spark, tmp_path):
    folder = write_documents(
        spark,
        tmp_path,
        [(doc_id, generate_text(doc_id), "north", "a") for doc_id in range(20)]
        + EDGE_CASE_ROWS,
    )
    chunks = corpus_pipeline.run(spark, folder).filter("doc_id = 9003")
    num_tokens = len(Tokenizer.from_file(vocabulary_file()).encode(LONG_TEXT).ids) + 1
    assert set(values(chunks.groupBy("row_id").sum("length"), "sum(length)")) == {
        num_tokens
    }


def test_pipeline_runs_on_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def filter_even_ids(spark, docs, folder):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def filter_large_ids(spark, docs, folder):
        calls.append("large")
        return docs.filter(
            "doc_id > 4"
            if calls.count("large") > 1
            else "raise_error('cut short') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("large", filter_large_ids)],
    )
    folder = write_documents(
        spark, tmp_path, [(doc_id, "text") for doc_id in range(10)]
    )
    checkpoint_dir = str(tmp_path / "stages")
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.resume(spark, folder, checkpoint_dir)
    for _ in range(2):
        assert values(
            corpus_pipeline.resume(spark, folder, checkpoint_dir), "doc_id"
        ) == [6, 8]
    assert calls == ["even", "large", "large"]

    make_documents(spark, [(10, "more")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.resume(spark, folder, checkpoint_dir)


def test_shard_report_measures_utf8_bytes(spark, tmp_path):
    report = queries.balanced_shards(
        spark, write_documents(spark, tmp_path, [(1, "é"), (2, None), (3, "é")])
    )
    crc = zlib.crc32("é".encode())
    assert values(report, *report.columns) == [
        (1, 18, crc, "bytes", 0, 0, None),
        (2, 16, 0, "bytes", 1, 0, None),
        (3, 18, crc, "bytes", 0, 1, None),
    ]
