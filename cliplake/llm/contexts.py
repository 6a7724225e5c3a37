"""The tree of frequent contexts and the next-word counts of a suffix-tree language model.

The tree is small and is broadcast to every task. The counts grow with the corpus and are sharded by the predicted word,
so that a word's counts for a context and for all suffixes of that context are in the same shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cliplake.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lookup_sorted,
    lookup_sorted_hashes,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
    slices,
    stable_argsort,
    to_binary,
)
from cliplake.llm.texts import split_words

END_SYMBOL = np.uint64(1)
ROOT_NODE = 0
BLOCK_BYTES = 2**23

# Candidate weights for interpolating a context's own counts with the estimate from its suffix.
CANDIDATE_WEIGHTS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98])


def texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts, and the offsets of each text.

    Each text ends with ``END_SYMBOL``, which also serves as the start marker of the next text.
    """
    tokenized = [split_words(texts[chunk])[:2] for chunk in slices(texts)]
    symbols = np.concatenate(
        [np.insert(hashes, offsets[1:], END_SYMBOL) for hashes, offsets in tokenized]
    )
    return symbols, lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in tokenized])
    )


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split the batches into blocks and yield each block with the symbols and offsets of its texts."""
    for batch in batches:
        for block in slices(batch["text"], BLOCK_BYTES):
            yield batch[block], *texts_to_symbols(batch["text"][block])


def extend_contexts(
    symbols: np.ndarray, positions: np.ndarray, keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the contexts before ``positions`` to ``depth`` symbols, dropping those already at their text's start."""
    if depth > 1:
        can_extend = symbols[positions - (depth - 1)] != END_SYMBOL
        positions = positions[can_extend]
        keys = keys[can_extend]
    return positions, mix64(keys * GOLDEN_RATIO_64 + symbols[positions - depth])


@dataclass(frozen=True)
class ContextTree:
    """A suffix tree of contexts. A node's parent is the same context without its earliest symbol.

    ``keys`` holds the sorted context hashes of all nodes except the root.
    """

    keys: np.ndarray
    parents: np.ndarray
    depth: int

    @classmethod
    def of(cls, keys: np.ndarray, parent_keys: np.ndarray, depth: int) -> "ContextTree":
        order = np.argsort(keys)
        matched, parent_indices = lookup_sorted(keys[order], parent_keys[order])
        parents = np.full(len(keys) + 1, ROOT_NODE)
        parents[matched + 1] = parent_indices + 1
        return cls(keys[order], parents, depth)

    @property
    def size(self) -> int:
        return len(self.parents)

    @cached_property
    def suffixes(self) -> np.ndarray:
        """A matrix with one row per node, holding the node and its ancestors, padded with the root."""
        columns = [np.arange(self.size)]
        for _ in range(self.depth):
            columns.append(self.parents[columns[-1]])
        return np.column_stack(columns)

    @cached_property
    def depths(self) -> np.ndarray:
        """The number of symbols in each node's context."""
        return np.count_nonzero(self.suffixes, axis=1)

    def chains(self, states: np.ndarray) -> np.ndarray:
        """Return the concatenated suffix chains, each listing the nodes from one state to the root."""
        return self.suffixes.take(
            concat_ranges(states * np.int64(self.depth + 1), self.depths[states] + 1)
        )

    def states_of(self, cells: np.ndarray) -> np.ndarray:
        return (cells % self.size).astype(np.min_scalar_type(self.size))

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """Return, for each symbol, the node that matches the longest suffix of the preceding text."""
        states = np.full(len(symbols), ROOT_NODE, np.min_scalar_type(self.size))
        positions = np.arange(len(symbols))
        keys = np.zeros(len(symbols), np.uint64)
        for depth in range(1, self.depth + 1):
            positions, keys = extend_contexts(symbols, positions, keys, depth)
            matched, key_indices = lookup_sorted_hashes(self.keys, keys)
            positions = positions[matched]
            keys = keys[matched]
            states[positions] = key_indices + 1
        return states


class SmoothingParams(NamedTuple):
    """The broadcast tree, each node's token total and interpolation weight (0 if pruned), and the vocabulary size."""

    tree: ContextTree
    totals: np.ndarray
    weights: np.ndarray
    vocabulary: int

    @property
    def count_type(self) -> np.dtype:
        return np.min_scalar_type(int(self.totals[ROOT_NODE]))

    def chances(
        self, states: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's unigram probability, and its interpolated probability and leave-one-out frequency in its
        state. ``counts`` holds each word's counts along the suffix chain of that state.
        """
        offsets = lengths_to_offsets(self.tree.depths.take(states) + 1)
        unigram_probs = (counts[offsets[1:] - 1] + 1.0) / (
            self.totals[ROOT_NODE] + self.vocabulary + 1
        )
        context_probs = np.zeros(len(states))
        backoff_mass = np.ones(len(states))
        active = np.flatnonzero(states)
        positions = offsets[active]
        nodes = states[active].astype(np.int64)
        while len(active):
            weights = self.weights[nodes] * backoff_mass[active]
            context_probs[active] += weights * counts[positions] / self.totals[nodes]
            backoff_mass[active] -= weights
            remaining = np.flatnonzero(self.tree.parents[nodes])
            active = active[remaining]
            positions = positions[remaining] + 1
            nodes = self.tree.parents[nodes[remaining]]
        leave_one_out = (counts[offsets[:-1]] - 1.0) / np.maximum(
            self.totals.take(states) - 1, 1
        )
        return (
            unigram_probs,
            context_probs + backoff_mass * unigram_probs,
            leave_one_out,
        )


def split_by_shard(
    symbols: np.ndarray, spans: np.ndarray, shards: int, **entries: np.ndarray
) -> dict[str, pa.Array]:
    """Pack the sorted ``symbols`` into one row per non-empty shard. ``spans`` is the number of entries per symbol."""
    shard_ids = ((symbols >> 32) * np.uint64(shards) >> 32).astype(np.int32)
    symbol_offsets = runs(shard_ids)
    entry_offsets = lengths_to_offsets(spans)[symbol_offsets]
    return {
        "shard": pa.array(shard_ids[symbol_offsets[:-1]]),
        "symbols": to_binary(symbols, symbol_offsets),
        "spans": to_binary(spans.astype(np.uint32), symbol_offsets),
        **{name: to_binary(values, entry_offsets) for name, values in entries.items()},
    }


def unpack(
    batch: pa.RecordBatch, nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the symbols, spans and states from rows produced by :func:`split_by_shard`."""
    dtypes = {
        "symbols": np.uint64,
        "spans": np.uint32,
        "states": np.min_scalar_type(nodes),
    }
    return tuple(from_binary(batch[name], dtype)[0] for name, dtype in dtypes.items())


class Successors(NamedTuple):
    """Sparse counts of how often each symbol follows each state.

    ``cells`` holds the sorted flat indices ``symbol_index * nodes + state``.
    """

    symbols: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    nodes: int

    @classmethod
    def none(cls, nodes: int) -> "Successors":
        return cls(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64), nodes)

    @classmethod
    def stored(cls, row: pa.RecordBatch, nodes: int) -> "Successors":
        symbols, spans, states = unpack(row, nodes)
        cells = np.repeat(np.arange(len(symbols)) * nodes, spans) + states
        return cls(symbols, cells, from_binary(row["counts"], np.int64)[0], nodes)

    @property
    def states(self) -> np.ndarray:
        return self.cells % self.nodes

    def plus(self, batch: pa.RecordBatch) -> "Successors":
        """Return these counts merged with a batch of 32-bit partial counts from blocks of text."""
        symbols, spans, states = unpack(batch, self.nodes)
        unique_symbols, symbol_indices = factorize(
            np.concatenate([self.symbols, symbols])
        )
        existing_cells = (
            symbol_indices[self.cells // self.nodes] * self.nodes + self.states
        )
        new_cells = (
            np.repeat(symbol_indices[len(self.symbols) :] * self.nodes, spans) + states
        )
        return self._summed(
            unique_symbols,
            [existing_cells, new_cells],
            [self.counts, from_binary(batch["counts"], np.uint32)[0]],
        )

    def with_suffixes(self, parents: np.ndarray) -> "Successors":
        """Propagate each context's counts to all of its suffixes, including the root."""
        cells, counts = [self.cells], [self.counts]
        while (has_parent := (states := cells[-1] % self.nodes) != ROOT_NODE).any():
            cells.append((cells[-1] - states + parents[states])[has_parent])
            counts.append(counts[-1][has_parent])
        return self._summed(self.symbols, cells, counts)

    def count_of(self, cells: np.ndarray) -> np.ndarray:
        matched, indices = lookup_sorted(self.cells, cells)
        counts = np.zeros(len(cells), np.int64)
        counts[matched] = self.counts[indices]
        return counts

    def rows(self, shards: int, count_dtype: type) -> dict[str, pa.Array]:
        states = self.states.astype(np.min_scalar_type(self.nodes))
        counts = self.counts.astype(count_dtype)
        return split_by_shard(
            self.symbols,
            np.bincount(self.cells // self.nodes),
            shards,
            states=states,
            counts=counts,
        )

    def _summed(
        self, symbols: np.ndarray, cells: list[np.ndarray], counts: list[np.ndarray]
    ) -> "Successors":
        cells = np.concatenate(cells)
        order = stable_argsort(cells)
        starts = runs(cells[order])[:-1]
        sums = np.add.reduceat(np.concatenate(counts)[order], starts)
        return Successors(symbols, cells[order[starts]], sums, self.nodes)
