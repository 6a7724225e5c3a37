"""Heuristic labeling functions for text quality, and the hashed features used to train a scorer that generalises them.

The heuristics use no word lists, so they are language-agnostic. In scripts without spaces, each character counts as a
word and the word-length heuristics abstain.
"""

from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cliplake.llm.arrays import (
    GOLDEN_RATIO_64,
    SparseRows,
    cumcount_per_row,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    mix64,
)
from cliplake.llm.texts import (
    LETTER,
    MARK,
    STOP,
    SYMBOL,
    UPPER,
    build_char_class_table,
    decode_code_points,
    hash_shingles,
    segment_unspaced_scripts,
    split_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# Ratios are unreliable for texts with fewer words than this, so all labeling functions abstain.
MIN_WORDS = 8


class WordProfile:
    """Per-word attributes for a batch of texts: hashes, character classes, lengths and repetition flags."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(segment_unspaced_scripts(texts))
        self.hashes = words.hashes
        self.offsets = words.offsets
        self.sizes = np.diff(words.offsets)

        char_classes = build_char_class_table().take(words.utf8)
        non_ascii = np.flatnonzero(words.utf8 >= 0x80)
        is_lead_byte = words.utf8[non_ascii] >= 0xC0
        char_classes[non_ascii] = 0
        char_classes[non_ascii[is_lead_byte]] = build_char_class_table()[
            decode_code_points(words.utf8[non_ascii])
        ]
        self.kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        continuation_word_indices = (
            np.searchsorted(words.starts, non_ascii[~is_lead_byte]) - 1
        )
        self.lengths = words.lengths - np.bincount(
            continuation_word_indices, minlength=len(words.starts)
        )
        self.characters = (
            (self.lengths == 1)
            & (words.lengths >= 3)
            & (self.kinds & (LETTER | MARK) > 0)
        )

        self.stutters = (self.hashes == np.roll(self.hashes, 1)) & (
            concat_ranges(0, self.sizes) > 0
        )
        trigrams, trigram_offsets = hash_shingles(self.hashes, self.offsets, 3)
        self.echoes = np.zeros(len(self.hashes), bool)
        self.echoes[concat_ranges(self.offsets[:-1], np.diff(trigram_offsets))] = (
            cumcount_per_row(trigrams, trigram_offsets)
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Average each word metric per text. Length metrics are NaN for texts written mostly in unspaced scripts."""
        is_alphabetic = (self.kinds & ~np.uint8(LETTER | MARK)) == 0
        word_metrics = {
            "word_length": self.lengths,
            "plain_words": is_alphabetic,
            "short_plain_words": is_alphabetic & (self.lengths <= 3) & ~self.stutters,
            "words_with_symbols": self.kinds & SYMBOL > 0,
            "words_without_letters": self.kinds & LETTER == 0,
            "words_in_capitals": (self.kinds & LETTER == UPPER) & (self.lengths > 1),
            "sentence_ends": self.kinds & STOP > 0,
            "stutters": self.stutters,
            "repeated_triples": self.echoes,
        }
        means = {
            name: row_sums(values, self.offsets) / np.maximum(self.sizes, 1)
            for name, values in word_metrics.items()
        }
        is_unspaced = 2 * row_sums(self.characters, self.offsets) > self.sizes
        means["word_length"][is_unspaced] = means["short_plain_words"][is_unspaced] = (
            np.nan
        )
        return means

    def features(self, bits: int) -> SparseRows:
        """Return hashed word, word-shape and shape-bigram features.

        Values are the square roots of relative frequencies, so each non-empty row has unit L2 norm.
        """
        shapes = (
            self.kinds.astype(np.uint64) << 2
            | self.stutters.astype(np.uint64) << 1
            | self.echoes
        )
        length_buckets = np.where(
            self.characters, 9, np.minimum(self.lengths // 2 + 1, 8)
        )
        shape_hashes = mix64(
            shapes + length_buckets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        prev_shape_hashes = np.roll(shape_hashes, 1)
        prev_shape_hashes[self.offsets[:-1][self.sizes > 0]] = 0
        feature_indices = np.stack(
            [
                self.hashes,
                mix64(shapes),
                prev_shape_hashes * GOLDEN_RATIO_64 + shape_hashes,
            ]
        ) >> (64 - bits)
        counts = SparseRows.counted(
            offsets_to_row_indices(self.offsets, np.uint32),
            feature_indices,
            len(self.sizes),
            bits,
        )
        totals = np.repeat(len(feature_indices) * self.sizes, np.diff(counts.offsets))
        return counts._replace(
            values=np.sqrt(counts.values / totals).astype(np.float32)
        )


class LabelingFunction(NamedTuple):
    """Votes ``GOOD`` if a metric is in the ``usual`` range, ``BAD`` if outside ``tolerable``, else ``ABSTAIN``."""

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, values: np.ndarray) -> np.ndarray:
        is_usual, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (self.usual, self.tolerable)
        )
        return np.select(
            [is_usual, is_tolerable | np.isnan(values)], [GOOD, ABSTAIN], BAD
        )


LABELING_FUNCTIONS = (
    LabelingFunction("word_length", (3.5, 8), (3, 12)),
    LabelingFunction("plain_words", (0.6, inf), (0.5, inf)),
    LabelingFunction("short_plain_words", (0.12, 0.7), (0.04, 0.9)),
    LabelingFunction("words_with_symbols", (0, 0.05), (0, 0.2)),
    LabelingFunction("words_without_letters", (0, 0.1), (0, 0.25)),
    LabelingFunction("words_in_capitals", (0, 0.1), (0, 0.4)),
    LabelingFunction("sentence_ends", (0.02, 0.25), (0.002, 0.5)),
    LabelingFunction("stutters", (0, 0.05), (0, 0.25)),
    LabelingFunction("repeated_triples", (0, 0.15), (0, 0.6)),
)


def apply_labeling_functions(
    profile: WordProfile, labellers: tuple[LabelingFunction, ...]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labeling function."""
    metrics = profile.measures()
    votes = np.column_stack(
        [labeling_fn.vote(metrics[labeling_fn.measure]) for labeling_fn in labellers]
    )
    return (votes * (profile.sizes >= MIN_WORDS)[:, None]).astype(np.int8)
