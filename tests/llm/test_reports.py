"""Tests for the built-in reports against Python references: checksums, EOS ids, folds, sizes and duplicate pairs."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cliplake.llm import queries
from cliplake.llm.alignment import bounded_edit_distance
from tests.llm.corpus import (
    make_embeddings,
    connected_component_ids,
    vocabulary_file,
    split_words,
)
from tests.support import data_dir, values


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def token_ids(texts, eos_id):
    encodings = Tokenizer.from_file(vocabulary_file()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, eos_id], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def test_stored_tokens_are_contiguous_and_use_eos_id_zero(spark, folder, texts):
    tokens_by_doc = token_ids(texts, 0)
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(tokens), zlib.crc32(tokens))
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert (
        values(
            queries.stored_tokens(spark, folder),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_packed_chunks_cover_every_token_once_and_use_eos_id_one(spark, folder, texts):
    tokens_by_doc = token_ids(texts, 1)
    chunks = queries.packed_pieces(spark, folder).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(tokens),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens[chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_source_mix_targets_150_percent_of_word_count(spark, folder, texts):
    mix_rows = queries.source_mix(spark, folder).collect()
    by_source = defaultdict(list)
    for row in mix_rows:
        assert row.size == len(split_words(texts[row.doc_id])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[row.source, row.source_size, row.target].append(row)
    for (_, source_size, target), rows in by_source.items():
        assert source_size == sum(row.size for row in rows) >= target / 2
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert sum(target for *_, target in by_source) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )


def test_near_duplicate_texts_have_high_recall_and_no_false_merges(
    spark, folder, texts
):
    word_hashes = {
        doc_id: np.array([hash(word) for word in split_words(text)], np.int64)
        for doc_id, text in texts.items()
    }
    word_counts = {
        doc_id: Counter(hashes.tolist()) for doc_id, hashes in word_hashes.items()
    }

    def is_near_duplicate(left, right):
        min_len, max_len = sorted((len(word_hashes[left]), len(word_hashes[right])))
        is_candidate = (
            max_len - min_len <= max_len // 5
            and max_len - (word_counts[left] & word_counts[right]).total()
            <= max_len // 5
        )
        return (
            is_candidate
            and bounded_edit_distance(
                word_hashes[left], word_hashes[right], max_len // 5
            )
            is not None
        )

    edges = [pair for pair in combinations(texts, 2) if is_near_duplicate(*pair)]
    cluster_ids = dict(
        values(queries.near_duplicate_texts(spark, folder), "doc_id", "class_id")
    )
    assert (
        np.mean(
            [
                cluster_ids[left] == cluster_ids[right]
                for left, right in edges
                if texts[left] != texts[right]
            ]
        )
        >= 0.98
    )
    true_cluster_ids = connected_component_ids(texts, edges)
    assert all(
        true_cluster_ids[doc_id] == true_cluster_ids[cluster_ids[doc_id]]
        for doc_id in texts
    )


def test_embedding_duplicates_respect_cosine_similarity_threshold(spark, tmp_path):
    rows = [
        (5, [1.0, 0.0]),
        (6, [0.901, math.sqrt(1 - 0.901**2)]),
        (7, [0.899, -math.sqrt(1 - 0.899**2)]),
    ]
    make_embeddings(spark, rows, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    report = queries.embedding_duplicates(spark, str(tmp_path))
    assert values(report, *report.columns) == [
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 0, 7, True),
    ]


def test_language_report_holds_out_one_of_four_folds(spark, folder, texts):
    expected = [(doc_id, is_held_out(doc_id, 4)) for doc_id in texts]
    assert (
        values(queries.predicted_languages(spark, folder), "doc_id", "held_out")
        == expected
    )


def test_likelihood_report_trains_on_six_of_seven_folds(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*split_words(text), " "] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id, 7)
        for token in tokens
    )
    total = counts.total()
    report = queries.text_likelihoods(spark, folder)

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            is_held_out(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(base_score),
        )

    assert values(report, *report.columns[:-1]) == [
        build_expected_row(*entry) for entry in tokens_by_doc.items()
    ]
