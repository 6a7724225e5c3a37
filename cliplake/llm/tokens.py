"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cliplake.llm.arrays import from_binary, lengths_to_offsets, slices, to_binary

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_WORDS = 2**19

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 2**13


class Encoder:
    """Encodes each text as the library's token ids, with no special tokens added, followed by ``end_id``.

    A byte-level BPE never merges across the space before a word, so a text's ids are the concatenated ids of its
    words. Each distinct word is encoded once and cached, which is several times faster and gives identical ids. Other
    tokenizer types encode whole texts. Broadcast the encoder so that each worker's cache persists across tasks.

    Null texts are treated as empty. As in the library, a special token's string is encoded as that token unless
    ``specials_as_text`` is set.
    """

    def __init__(
        self, vocabulary_file: str, end_id: int, *, specials_as_text: bool = False
    ) -> None:
        self.end_id = end_id
        self._definition = Path(vocabulary_file).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._known = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    @cached_property
    def _word_leads(self) -> np.ndarray | None:
        """Mask of bytes that guarantee a token boundary at a preceding space, or ``None`` if there is no guarantee."""
        model = self._tokenizer.model
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            self._tokenizer.normalizer is not None
            or not (
                isinstance(model, models.BPE)
                and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            )
            or model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or any(model.token_to_id(byte) is None for byte in pre_tokenizer.alphabet())
            or any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        ):
            return None
        starts_word = np.arange(256) > 0x20
        starts_word[
            _WHITESPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
        return starts_word

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            byte_lengths[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode the texts in consecutive slices, yielding each slice with its token ids and per-text offsets."""
        for row_slice in slices(texts, 2**22):
            if self._word_leads is None:
                ids, offsets = self._by_library(
                    texts[row_slice].fill_null("").to_pylist()
                )
            else:
                ids, offsets = self._by_word(texts[row_slice])
            # Arrow would otherwise retain the memory freed by its hash tables, doubling the worker's footprint.
            pa.default_memory_pool().release_unused()
            yield row_slice, np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))

    def _by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids_per_text = [
            np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        utf8, text_offsets = from_binary(texts, np.uint8)
        spaces = np.flatnonzero(utf8[:-1] == 0x20)
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[spaces[self._word_leads[utf8[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(utf8, boundaries).dictionary_encode()
        ids, offsets = from_binary(
            self._recall(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding cache misses and evicting the least recently used words."""
        match_indices = pc.index_in(self._known["word"], distinct_words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        id_chunks = [self._known["ids"].filter(match_indices.is_valid())]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            id_chunks.append(
                self._in_a_row(
                    distinct_words.take(misses[start : start + _WORDS_PER_CALL])
                )
            )
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, misses]))
        )
        newest_first = [
            pa.record_batch({"word": distinct_words, "ids": ids}),
            self._known.filter(match_indices.is_null()),
        ]
        self._known = pa.concat_batches(newest_first)[:CACHED_WORDS]
        return ids

    def _in_a_row(self, words: pa.Array) -> pa.Array:
        """Concatenate words at guaranteed token boundaries, encode them, and split the ids per word by byte length."""
        utf8, word_offsets = from_binary(words, np.uint8)
        starts = word_offsets[1:-1]
        second_bytes = utf8.take(starts + 1, mode="clip")
        can_concat = (
            (utf8[starts] == 0x20)
            & self._word_leads[second_bytes]
            & (np.diff(word_offsets)[1:] > 1)
        )
        concatenated = to_binary(
            utf8,
            np.concatenate([word_offsets[:1], starts[~can_concat], word_offsets[-1:]]),
        )
        ids, _ = self._by_library(concatenated.cast(pa.string()).to_pylist())
        return to_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )
