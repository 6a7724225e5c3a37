"""Tests for near-duplicate detection against brute force, and banded edit distance against the full DP table."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliplake.llm import alignment
from cliplake.llm.alignment import bounded_edit_distance
from cliplake.llm.order_minhash import (
    EditSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    connected_component_ids,
    split_words,
)
from tests.support import values

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(SEQUENCES, SEQUENCES, st.integers(0, 30), st.sampled_from([1, 3, 7, 2048]))
@settings(deadline=None, max_examples=2000)
def test_banded_edit_distance_is_exact_within_limit(left, right, limit, strip_rows):
    distance = edit_distance(left, right)
    with patch.object(alignment, "STRIP_ROWS", strip_rows):
        actual = bounded_edit_distance(np.array(left, int), np.array(right, int), limit)
    assert actual == (distance if distance <= limit else None)


def test_alignment_exits_early_on_long_texts_with_swapped_halves():
    words = np.random.default_rng(0).integers(5000, size=80_000)
    with patch.object(alignment, "_sweep", wraps=alignment._sweep) as sweep_spy:
        assert bounded_edit_distance(words, np.roll(words, 40_000), 16_000) is None
    assert sum(len(call.args[1]) for call in sweep_spy.call_args_list) < 3 * len(words)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"edit{rng.random()}"]
    return " ".join(words)


def swap_halves(text):
    words = text.split()
    return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])


def brute_force_clusters(texts):
    words = [split_words(text) for text in texts]
    word_counts = [Counter(doc_words) for doc_words in words]

    def is_near_duplicate(i, j):
        max_len = max(len(words[i]), len(words[j]))
        overlap = (word_counts[i] & word_counts[j]).total()
        return (
            5 * (max_len - overlap) <= max_len
            and 5 * edit_distance(words[i], words[j]) <= max_len
        )

    edges = (
        pair
        for pair in combinations(range(len(texts)), 2)
        if texts[pair[0]] == texts[pair[1]] or is_near_duplicate(*pair)
    )
    return connected_component_ids(range(len(texts)), edges)


@pytest.mark.parametrize("block_words", [2**18, 2000], ids=["one block", "many blocks"])
def test_clusters_match_brute_force(spark, no_broadcast, block_words):
    edit_chain = [generate_text(1, 100)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    dense_cluster = [
        apply_random_edits(generate_text(2, 70), 1 + seed % 3 // 2, seed)
        for seed in range(70)
    ] + [generate_text(2, 70)]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, 5 + seed % 40)}"
        for seed in range(100, 140)
    ]
    variants = [
        generate_text(4),
        generate_text(4).upper(),
        swap_halves(generate_text(4)),
        "spam " * 50,
        "spam " * 45,
        "spam " * 20,
    ]
    texts = (
        edit_chain
        + dense_cluster
        + shared_prefix_texts
        + variants
        + [generate_text(5)] * 20
        + [generate_text(seed) for seed in range(200, 220)]
    )
    random.Random(0).shuffle(texts)

    expected = brute_force_clusters(texts)
    clusters = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), block_words=block_words
    )
    assert 40 < len(set(expected.values())) < 100
    assert values(clusters, *clusters.columns) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


def test_sketches_are_sensitive_to_order_and_repetition():
    text = generate_text(1, 2000)
    batch = pa.array(
        [text, apply_random_edits(text, 1, 0), swap_halves(text), f"{text} {text}"]
    )
    original, *variants = map(
        set, EditSimilarity(sketches=200).sketch(batch).to_pylist()
    )
    edited_overlap, reordered_overlap, doubled_overlap = (
        len(original & variant) for variant in variants
    )
    assert edited_overlap > 180 and reordered_overlap < 50 and doubled_overlap < 30


@pytest.mark.parametrize("length", [5, 30, 300, 2000])
def test_sketch_recall_at_similarity_threshold(length):
    originals = [generate_text(seed, length) for seed in range(400)]
    edited_texts = []
    for seed, words in enumerate(map(str.split, originals)):
        edit_positions = set(random.Random(seed).sample(range(length), length // 5))
        edited_texts.append(
            " ".join(
                f"new{i}" if i in edit_positions else word
                for i, word in enumerate(words)
            )
        )
    original_sketches, edited_sketches = (
        EditSimilarity().sketch(pa.array(texts)).to_pylist()
        for texts in (originals, edited_texts)
    )
    assert (np.array(original_sketches) == np.array(edited_sketches)).any(
        axis=1
    ).mean() >= 0.9


def test_short_texts_and_texts_without_spaces_are_matched(spark):
    def generate_unspaced_text(base_codepoint, seed):
        return "".join(
            chr(base_codepoint + offset)
            for offset in random.Random(seed).choices(range(26), k=2100)
        )

    short_texts = ["one two three four five", "one two 3 four five", "one two 3 4 5"]
    unspaced_texts = [
        generate_unspaced_text(codepoint, seed)
        for codepoint in (0x4E00, ord("a"))
        for seed in (1, 2)
    ]
    texts = [
        *short_texts,
        *unspaced_texts,
        *(f"{text[:700]}#{text[705:]}" for text in unspaced_texts),
        "今天天气很好",
        "今天天气真好",
    ]
    cluster_ids = dict(
        values(
            cluster_near_duplicates(make_documents(spark, enumerate(texts))),
            "doc_id",
            "class_id",
        )
    )
    assert {doc_id: root for doc_id, root in cluster_ids.items() if doc_id != root} == {
        1: 0,
        7: 3,
        8: 4,
        9: 5,
        10: 6,
        12: 11,
    }


def test_deduplication_handles_edge_cases(spark):
    duplicate_rows = [
        (1, None),
        (2, ""),
        (3, apply_random_edits(LONG_TEXT, 50, 0)),
        (4, "too short"),
        (5, "too short"),
        (6, "Too short"),
    ]
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *duplicate_rows,
            (7, generate_text(9006)),
            (9010, "12 345 ... !!!"),
        ],
    )
    cluster_ids = dict(values(cluster_near_duplicates(docs), "doc_id", "class_id"))
    assert len(cluster_ids) == 16
    assert {doc_id: root for doc_id, root in cluster_ids.items() if doc_id != root} == {
        5: 4,
        6: 4,
        9001: 2,
        9003: 3,
        9010: 9005,
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [
        None,
        -7,
        1,
        2,
        3,
        4,
        7,
        9000,
        9002,
        9004,
        9005,
        9005,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
