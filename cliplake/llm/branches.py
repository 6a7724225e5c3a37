"""Suffix tree contexts that are too rare to broadcast, hash-partitioned across tasks.

A branch is a context just outside the broadcast tree, together with all its extensions. It precedes few tokens, so it
fits in one partition (the ``home`` column), where its contexts are counted, tested and looked up level by level.
Tokens carry their counts from the broadcast tree, so each partition is self-contained. A partition is processed one
cache-sized bucket of branches (the ``rooms`` column) at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cliplake.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lookup_sorted_hashes,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    runs,
    mix64,
    stable_argsort,
    to_binary,
)
from cliplake.llm.blocks import TokenBlock
from cliplake.llm.contexts import CANDIDATE_WEIGHTS, ContextTree, SmoothingParams

CODES, ROOMS = 2**16, 16
HISTORIES_SCHEMA = """
    home int, rooms binary, texts binary, states binary, lengths binary, codes binary, uncoded binary, counts binary"""

# Sentinel pass index for tokens whose entire history is in the broadcast tree, so they are never shuffled.
_NO_PASS = 255


def _extend_context_keys(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(keys.astype(np.uint64, copy=False) * GOLDEN_RATIO_64 + symbols)


def _assign_buckets(
    states: np.ndarray, preceding_symbols: np.ndarray, homes: int
) -> np.ndarray:
    """Hash each branch to a bucket ID, numbered globally across all ``homes`` partitions."""
    return (
        (_extend_context_keys(states, preceding_symbols) >> 32)
        * np.uint64(homes * ROOMS)
        >> 32
    ).view(np.int64)


def build_routed_block(
    symbols: np.ndarray, offsets: np.ndarray, tree: ContextTree, passes: list[range]
) -> TokenBlock:
    """Build a block that records each token's tree state and the index of the pass covering its branch's partition."""
    states, (words, word_ids) = tree.states(symbols), factorize(symbols)
    (cells, cell_ids), depths = (
        factorize(word_ids * tree.size + states),
        tree.depths[states],
    )
    preceding_symbols = symbols.take(
        np.arange(-1, len(symbols) - 1) - depths, mode="wrap"
    )
    bucket_to_pass = offsets_to_row_indices(
        lengths_to_offsets([len(partitions) * ROOMS for partitions in passes]), np.uint8
    )
    pass_ids = bucket_to_pass[
        _assign_buckets(states, preceding_symbols, passes[-1].stop)
    ]
    pass_ids[depths == np.minimum(concat_ranges(1, np.diff(offsets)), tree.depth)] = (
        _NO_PASS
    )
    return TokenBlock(
        words,
        cells,
        np.bincount(cell_ids).astype(np.uint32),
        offsets,
        cell_ids.astype(np.uint32),
        pass_ids,
    )


class TokenHistories(NamedTuple):
    """Tokens with their tree states and the ``lengths`` symbols that precede each state, most recent first.

    ``chances`` holds each token's probability under the broadcast tree alone, and ``left_out`` holds its
    leave-one-out relative frequency in its state.
    """

    words: np.ndarray
    states: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    symbols: np.ndarray
    chances: np.ndarray
    left_out: np.ndarray

    def longer(
        self, tokens: np.ndarray, keys: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens whose context extends ``level`` symbols beyond their state, and the extended context keys."""
        eligible = np.flatnonzero(self.lengths[tokens] >= level)
        return tokens[eligible], _extend_context_keys(
            keys[eligible], self.symbols[self.starts[tokens[eligible]] + level]
        )


class TokenRouter(NamedTuple):
    """Routes tokens to the partitions that own their branches. ``codebook`` maps each 16-bit code to a frequent word."""

    smoothing: SmoothingParams
    codebook: np.ndarray
    homes: int

    def send(
        self, block: TokenBlock, counts: np.ndarray, turn: int
    ) -> dict[str, pa.Array]:
        """Serialize the histories of the tokens in pass ``turn``, producing one row per destination partition.

        Symbols are dictionary-encoded. Those with code 0 are also written in full to ``uncoded``.
        """
        tree, positions = self.smoothing.tree, np.flatnonzero(block.turns == turn)
        symbols = block.words[block.cells // tree.size]
        states = tree.states_of(block.cells)
        cell_ids, text_ids = block.pairs[positions], offsets_to_row_indices(
            np.searchsorted(positions, block.offsets), np.uint16
        )
        depths = tree.depths.take(states.take(cell_ids))
        buckets = _assign_buckets(
            states.take(cell_ids),
            symbols.take(block.pairs[positions - 1 - depths]),
            self.homes,
        )
        order = stable_argsort(buckets)
        positions, cell_ids, text_ids, depths, buckets = (
            values[order] for values in (positions, cell_ids, text_ids, depths, buckets)
        )

        lengths = (
            np.minimum(positions + 1 - block.offsets.take(text_ids), tree.depth)
            - depths
        )
        bounds = runs(buckets // ROOMS)
        history_indices = -concat_ranges(depths - positions, lengths + 1)
        offsets = lengths_to_offsets(lengths + 1)
        history_indices[offsets[:-1]] = positions
        history_indices = block.pairs[history_indices]
        codes = symbols.astype(np.uint16)
        codes = (codes * (self.codebook.take(codes) == symbols)).take(history_indices)
        uncoded_indices = np.flatnonzero(codes == 0)
        count_starts = lengths_to_offsets(tree.depths.take(states) + 1).take(cell_ids)
        return {
            "home": pa.array((buckets[bounds[:-1]] // ROOMS).astype(np.int32)),
            "rooms": to_binary(buckets.astype(np.uint8) % ROOMS, bounds),
            "texts": to_binary(text_ids, bounds),
            "states": to_binary(states.take(cell_ids), bounds),
            "lengths": to_binary(
                lengths.astype(np.min_scalar_type(tree.depth)), bounds
            ),
            "codes": to_binary(codes, offsets[bounds]),
            "uncoded": to_binary(
                symbols.take(history_indices[uncoded_indices]),
                np.searchsorted(uncoded_indices, offsets[bounds]),
            ),
            "counts": to_binary(
                counts[concat_ranges(count_starts, depths + 1)],
                lengths_to_offsets(depths + 1)[bounds],
            ),
        }

    def receive(
        self, table: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, TokenHistories]]:
        """Yield each bucket's ID, the indices of its tokens among all tokens in ``table``, and their histories."""
        tree = self.smoothing.tree
        dtypes = (
            np.uint8,
            *map(np.min_scalar_type, (tree.size, tree.depth)),
            np.uint16,
            np.uint64,
        )
        names = "rooms", "states", "lengths", "codes", "uncoded"
        buckets, states, lengths, codes, uncoded = (
            from_binary(table[n], t)[0] for n, t in zip(names, dtypes, strict=True)
        )
        counts = from_binary(table["counts"], self.smoothing.count_type)[0]
        token_offsets = runs(buckets)
        code_offsets, count_offsets = (
            lengths_to_offsets(row_sums(sizes, token_offsets, int)) + token_offsets
            for sizes in (lengths, tree.depths[states])
        )
        uncoded_offsets = lengths_to_offsets(
            row_sums(codes == 0, code_offsets, np.int32)
        )
        buckets = buckets[token_offsets[:-1]]
        for bucket in np.unique(buckets).tolist():
            run_indices = np.flatnonzero(buckets == bucket)
            tokens, *payload_indices = (
                concat_ranges(offsets[run_indices], np.diff(offsets)[run_indices])
                for offsets in (
                    token_offsets,
                    code_offsets,
                    uncoded_offsets,
                    count_offsets,
                )
            )
            symbols = self.codebook.take(codes[payload_indices[0]])
            starts = lengths_to_offsets(lengths[tokens] + np.int64(1))[:-1]
            symbols[np.flatnonzero(codes[payload_indices[0]] == 0)] = uncoded[
                payload_indices[1]
            ]
            _, *tree_probs = self.smoothing.chances(
                states[tokens], counts[payload_indices[2]]
            )
            yield bucket, tokens, TokenHistories(
                symbols[starts],
                states[tokens],
                lengths[tokens],
                starts,
                symbols,
                *tree_probs
            )


class ContextLevel(NamedTuple):
    """A bucket's retained contexts of one length.

    ``contexts`` holds the sorted context keys and ``weights`` their interpolation weights. ``cells`` holds the sorted
    keys of the (context, next word) pairs and ``shares`` their weighted relative frequencies.
    """

    contexts: np.ndarray
    weights: np.ndarray
    cells: np.ndarray
    shares: np.ndarray


def _select_context_weights(
    totals: np.ndarray,
    context_ids: np.ndarray,
    counts: np.ndarray,
    ratios: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Return each context's best interpolation weight, or 0 if its log-likelihood gain is below ``min_gain`` nats.

    ``context_ids``, ``counts`` and ``ratios`` describe the (context, word) pairs seen more than once. Each ratio is
    the pair's leave-one-out frequency divided by that in the suffix context. Singletons have a leave-one-out
    frequency of 0.
    """
    (candidates, context_ids), weights = factorize(context_ids), np.zeros(len(totals))
    singleton_counts = totals[candidates] - np.bincount(context_ids, counts)
    gains = np.array(
        [
            np.bincount(context_ids, counts * np.log(1 - weight + weight * ratios))
            for weight in CANDIDATE_WEIGHTS
        ]
    )
    gains = gains + np.outer(np.log(1 - CANDIDATE_WEIGHTS), singleton_counts)
    weights[candidates] = CANDIDATE_WEIGHTS[gains.argmax(axis=0)] * (
        gains.max(axis=0) >= min_gain
    )
    return weights


def grow_branches(
    histories: TokenHistories, min_divergence: float
) -> tuple[list[ContextLevel], np.ndarray]:
    """Return a bucket's contexts that meet ``min_divergence``, and the resulting probabilities of the training tokens.

    A context with no repeated next word cannot improve the likelihood, and neither can its extensions, so they are pruned.
    """
    levels = []
    probs = histories.chances.copy()
    suffix_freqs = histories.left_out.copy()
    tokens, keys = histories.longer(np.arange(len(probs)), histories.states, 1)
    while len(tokens):
        (contexts, context_ids), (cells, cell_ids) = factorize(keys), factorize(
            _extend_context_keys(keys, histories.words[tokens])
        )
        totals = np.bincount(context_ids)
        counts = np.bincount(cell_ids)
        representatives = np.empty(len(cells), np.int64)
        representatives[cell_ids] = np.arange(len(tokens))
        cell_to_context = context_ids[representatives]
        repeated = np.flatnonzero(counts > 1)
        leave_one_out_freqs = (counts - 1) / np.maximum(totals - 1, 1)[cell_to_context]
        ratios = (
            leave_one_out_freqs[repeated]
            / suffix_freqs[tokens[representatives[repeated]]]
        )
        weights = _select_context_weights(
            totals, cell_to_context[repeated], counts[repeated], ratios, min_divergence
        )
        weighted_freqs = (weights / totals)[cell_to_context] * counts
        retained_contexts = np.flatnonzero(weights > 0)
        retained_cells = np.flatnonzero(weighted_freqs > 0)
        levels.append(
            ContextLevel(
                contexts[retained_contexts],
                weights[retained_contexts],
                cells[retained_cells],
                weighted_freqs[retained_cells],
            )
        )

        probs[tokens] = (
            probs[tokens] * (1 - weights)[context_ids] + weighted_freqs[cell_ids]
        )
        suffix_freqs[tokens] = leave_one_out_freqs[cell_ids]
        extendable = np.flatnonzero(
            (np.bincount(cell_to_context) < totals)[context_ids]
        )
        tokens, keys = histories.longer(
            tokens[extendable], keys[extendable], len(levels) + 1
        )
    return levels, probs


def predict(histories: TokenHistories, levels: list[ContextLevel]) -> np.ndarray:
    """Return the probability of each token under a bucket's retained contexts."""
    probs = histories.chances.copy()
    tokens = np.arange(len(histories.words))
    keys = histories.states
    for length, level in enumerate(levels, 1):
        tokens, keys = histories.longer(tokens, keys, length)
        context_hits, context_ids = lookup_sorted_hashes(level.contexts, keys)
        cell_hits, cell_ids = lookup_sorted_hashes(
            level.cells,
            _extend_context_keys(
                keys[context_hits], histories.words[tokens[context_hits]]
            ),
        )
        probs[tokens[context_hits]] *= 1 - level.weights[context_ids]
        probs[tokens[context_hits[cell_hits]]] += level.shares[cell_ids]
    return probs
