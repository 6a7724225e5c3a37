"""Vectorized character classification, word splitting and shingling for batches of texts.

A word is a run of characters other than space, tab and ASCII line breaks. Words are identified by a 64-bit hash
that is case-insensitive for the letters A to Z. A null text has no words.
"""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cliplake.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches one character of a script that does not separate words with spaces.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL, MARK = (1 << bit for bit in range(7))
LETTER = LOWER | UPPER


@cache
def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Whitespace is 0 and caseless letters are ``LOWER``."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(2**17)]
    )
    char_classes[np.flatnonzero(categories == "M")] = MARK
    char_classes[np.flatnonzero(categories == "P")] = PUNCTUATION
    char_classes[[ord(char) for char in "#%&*/@\\_{}"]] = SYMBOL
    char_classes[[ord(char) for char in ".!?…。！？।؟"]] = STOP
    char_classes[np.strings.isnumeric(characters)] = DIGIT
    char_classes[np.strings.isspace(characters)] = 0
    letters = np.flatnonzero(np.strings.isalpha(characters))
    char_classes[letters] = np.where(
        np.strings.isupper(characters[letters]), UPPER, LOWER
    )
    return char_classes


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()), suffix, "", null_handling="replace"
    )


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Surround each character matching ``UNSPACED_SCRIPT_PATTERN`` with spaces, so that it becomes its own word."""
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")


class Words(NamedTuple):
    """The words of a batch of texts, with each word's byte offset and length in ``utf8``."""

    hashes: np.ndarray
    offsets: np.ndarray
    utf8: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, longest: int | None = None) -> Words:
    """Split texts into hashed words. If ``longest`` is set, words with more bytes are split into one word per byte."""
    # Eight trailing spaces separate the texts and make it safe to read any word eight bytes at a time.
    padded = pad_texts(texts, " ", " " * 8)
    utf8, text_offsets = from_binary(padded, np.uint8)
    in_word = (utf8 != 0x20) & (utf8 - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    if longest and (is_too_long := lengths > longest).any():
        split_counts = np.where(is_too_long, lengths, 1)
        starts = concat_ranges(starts, split_counts)
        lengths = np.repeat(np.where(is_too_long, 1, lengths), split_counts)
    lowercased, _ = from_binary(pc.ascii_lower(padded), np.uint8)
    return Words(
        _hash_words(lowercased, starts, lengths),
        np.searchsorted(starts, text_offsets),
        utf8,
        starts,
        lengths,
    )


def _hash_words(
    utf8: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each 8-byte chunk of a word together with the word's remaining length, and sum the chunk hashes."""
    uint64_view = np.ndarray((max(len(utf8) - 7, 0),), "<u8", utf8, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (uint64_view[positions] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_words], extra_chunks) + chunk_offsets,
        np.repeat(lengths[long_words], extra_chunks) - chunk_offsets,
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
    )
    return hashes


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles and their per-text offsets. Shorter texts have no shingles."""
    num_windows = max(len(words) - size + 1, 0)
    rolling_hashes = words[:num_windows].astype(np.uint64)
    for step in range(1, size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += words[step : step + num_windows]
    shingle_counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
