"""Test word hashing, connected components and the tokenizer's word cache against reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cliplake.llm import arrays, texts, tokens
from cliplake.llm.components import connected_components
from tests.llm.corpus import (
    generate_text,
    connected_component_ids,
    vocabulary_file,
    split_words,
)
from tests.support import table, values

TEXT_FRAGMENTS = [
    *"aAbé É\t\n\x0b\x00\x1c\x85\xa0 　…1'😀",
    " ",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
    "日本",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(batch):
    actual = texts.split_words(pa.array(["cut off", *batch], pa.string())[1:])
    expected = [word for text in batch for word in split_words(text)]
    assert np.diff(actual.offsets).tolist() == [
        len(split_words(text)) for text in batch
    ]
    assert (
        len(set(zip(expected, actual.hashes, strict=True)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@given(st.lists(st.lists(st.integers(0, 3), max_size=40), max_size=5))
@settings(deadline=None)
def test_cumcount_numbers_occurrences_in_text_order(rows):
    hashes = np.array([value for row in rows for value in row], np.uint64)
    counts = arrays.cumcount_per_row(
        hashes, arrays.lengths_to_offsets(np.array([len(row) for row in rows], int))
    )
    assert counts.tolist() == [
        row[:index].count(value) for row in rows for index, value in enumerate(row)
    ]


NUMBERS = st.lists(
    st.sampled_from([0, 2**40, 2**63, 2**64 - 8]).flatmap(
        lambda base: st.integers(base, base + 7)
    )
)


@given(NUMBERS, NUMBERS)
@settings(deadline=None)
def test_fast_sort_and_lookup_match_numpy(numbers, lookup_keys):
    numbers = np.array(numbers, np.uint64)
    lookup_keys = np.array(lookup_keys, np.uint64)
    assert (
        arrays.stable_argsort(numbers).tolist()
        == np.argsort(numbers, kind="stable").tolist()
    )
    uniques, codes = arrays.factorize(numbers)
    assert (
        uniques.tolist() == sorted(set(numbers.tolist()))
        and (uniques[codes] == numbers).all()
    )
    assert np.array_equal(
        arrays.lookup_sorted_hashes(uniques, lookup_keys),
        arrays.lookup_sorted(uniques, lookup_keys),
    )


def test_slices_cover_column_and_isolate_oversized_values():
    column = pa.array(["ab", None, "cd", "x" * 9, "e"])
    assert list(arrays.slices(column, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_library(request):
    return tokens.Encoder(vocabulary_file(request.param), 7), Tokenizer.from_file(
        vocabulary_file(request.param)
    )


def encode_to_lists(encoder, batch):
    chunks = encoder.encode(pa.array(batch, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in chunks
        for start, end in pairwise(offsets)
    ]


@given(batch=TEXTS)
@example(batch=["a \n\n <|endoftext|> b", " ", " a", "a ", "x  y   z"])
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoder_and_library, batch):
    encoder, tokenizer = encoder_and_library
    assert encode_to_lists(encoder, batch) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in batch
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 150)
    encoder = tokens.Encoder(vocabulary_file(), 0)
    tokenizer = Tokenizer.from_file(vocabulary_file())
    for text in map(generate_text, range(5)):
        assert encode_to_lists(encoder, [text]) == [tokenizer.encode(text).ids + [0]]


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = tokens.Encoder(vocabulary_file(), 0, specials_as_text=True)
    assert 50256 not in encode_to_lists(encoder, ["a <|endoftext|> b"])[0]


def test_connected_components_handles_chains_stars_and_extreme_ids(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(120)),
        *pairwise(shuffled_ids),
        (5, 5),
        (0, 1),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(2000, leaf) for leaf in range(2001, 2400)] + [
        (leaf, 3400) for leaf in range(3000, 3400)
    ]
    edges_df = table(
        spark, "a long, b long", *({"a": a, "b": b} for a, b in [*edges, (None, 1)])
    )
    roots = connected_component_ids({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert values(connected_components(edges_df), "node", "root") == expected
