"""Tests for importance resampling against a Python reference that sums log-probability ratios."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliplake.llm import queries, queries_sql
from cliplake.llm.arrays import SparseRows
from cliplake.llm.importance import (
    ImportanceModel,
    compute_sample_ranks,
    fit_importance,
    resample,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    make_documents,
    generate_text,
)
from tests.support import assert_same_rows, data_dir, collect_records, values


def extract_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_sample(rows, target_rows, longest, buckets, percent):
    def hash_ngrams(text):
        words = extract_words(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, longest + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for row in corpus for bucket in hash_ngrams(row[1]))
        for corpus in (rows, target_rows)
    )
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text, *_ in rows:
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (eligible if len(extract_words(text)) >= 20 else ineligible).append(
            (doc_id, len(hash_ngrams(text)), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    sample_size = percent * len(eligible) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    )


@given(st.data())
@settings(deadline=None)
def test_bit_plane_inner_product_is_exact(data):
    log_ratios = np.array(
        data.draw(st.lists(st.integers(-40_000, 40_000), min_size=1, max_size=130))
    )
    row_strategy = st.lists(
        st.sampled_from([0, 0, 1, 2, 3, 255, 2**30]),
        min_size=len(log_ratios),
        max_size=len(log_ratios),
    )
    counts = np.array(data.draw(st.lists(row_strategy, min_size=1, max_size=4)))
    rows, columns = np.nonzero(counts)
    sparse = SparseRows(
        np.searchsorted(rows, np.arange(len(counts) + 1)),
        columns,
        counts[rows, columns],
    )
    assert (
        ImportanceModel(log_ratios, 1).weights(sparse).tolist()
        == (counts @ log_ratios).tolist()
    )


@pytest.mark.parametrize(
    ("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 64, 100)]
)
def test_weights_and_ranks_match_reference_on_edge_cases(
    spark, longest, buckets, percent
):
    boundary_rows = [
        (100, "a " * 19),
        (101, "a " * 20),
        (102, "Snake_case, ÉCOLE-école 3.14 x y"),
    ]
    rows = (
        [
            (seed, generate_text(seed, 40, ("north", "south")[seed % 2]))
            for seed in range(60)
        ]
        + boundary_rows
        + EDGE_CASE_ROWS
    )
    target_rows = [(1, generate_text(500, 300, "south")), (2, None)]
    docs = make_documents(spark, rows)
    model = fit_importance(
        docs, make_documents(spark, target_rows), longest=longest, buckets=buckets
    )
    ranked = compute_sample_ranks(docs, model, percent=percent)
    assert Counter(map(tuple, ranked.collect())) == reference_sample(
        rows, target_rows, longest, buckets, percent
    )


def test_score_ties_are_broken_by_smaller_id(spark):
    rows = [(doc_id, "same " * 20) for doc_id in range(1500)]
    docs = make_documents(spark, rows)
    ranked = compute_sample_ranks(docs, fit_importance(docs, docs), percent=50)
    assert len(set(values(ranked.dropna(), "score"))) < 750
    assert Counter(map(tuple, ranked.collect())) == reference_sample(
        rows, rows, 1, 10_000, 50
    )


def test_sample_resembles_target_and_preserves_columns(spark):
    languages = ("north", "north", "east", "south")
    docs = make_documents(
        spark,
        [
            (seed, generate_text(seed, 60, languages[seed % 4]), languages[seed % 4])
            for seed in range(200)
        ],
    )
    model = fit_importance(
        docs, make_documents(spark, [(1, generate_text(900, 3000, "south"))])
    )
    sample = resample(docs, model)
    assert sample.columns == docs.columns and values(sample, "lang") == ["south"] * 20
    assert values(sample, "doc_id") == values(
        compute_sample_ranks(docs, model).dropna(), "doc_id"
    )


def test_empty_tables(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, [(1, "a b")])
    assert resample(empty_docs, fit_importance(empty_docs, docs, longest=2)).isEmpty()
    assert values(
        compute_sample_ranks(docs, fit_importance(empty_docs, empty_docs, longest=4)),
        "n_features",
        "weight",
    ) == [(3, 0)]


def test_report_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    expected = run_corpus_sql(queries_sql.RESAMPLED_DOCUMENTS_SQL, folder)
    assert_same_rows(
        collect_records(queries.resampled_documents(spark, folder)), expected
    )
