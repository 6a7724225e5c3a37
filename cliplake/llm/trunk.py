"""Spark jobs that build the broadcast part of a suffix tree: its frequent contexts, their counts and their weights."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from cliplake.llm.arrays import lookup_sorted, lookup_sorted_hashes, slices
from cliplake.llm.blocks import decompress_arrays
from cliplake.llm.branches import CODES
from cliplake.llm.contexts import (
    ROOT_NODE,
    CANDIDATE_WEIGHTS,
    ContextTree,
    SmoothingParams,
    Successors,
    extend_contexts,
    tokenize_batches,
    unpack,
)
from cliplake.llm.tasks import Batches, sum_to_vector, map_batches
from cliplake.session import materialize

COUNTS_SCHEMA = "shard int, symbols binary, spans binary, states binary, counts binary"


def _find_local_frequent_contexts(
    batches: Batches, max_depth: int, share: float
) -> Batches:
    for _, symbols, _ in tokenize_batches(batches):
        yield pa.record_batch({"key": [0], "parent": [0], "tokens": [len(symbols)]})
        positions = np.arange(len(symbols))
        keys = np.zeros(len(symbols), np.uint64)
        for depth in range(1, max_depth + 1):
            positions, extended_keys = extend_contexts(
                symbols, positions, keys[positions], depth
            )
            distinct_keys, counts = np.unique(extended_keys, return_counts=True)
            is_frequent = counts >= share * len(symbols)
            found, key_indices = lookup_sorted_hashes(
                distinct_keys[is_frequent], extended_keys
            )
            positions = positions[found]
            parents = np.zeros(is_frequent.sum(), np.uint64)
            parents[key_indices], keys[positions] = (
                keys[positions],
                extended_keys[found],
            )
            columns = (
                distinct_keys[is_frequent].view(np.int64),
                parents.view(np.int64),
                counts[is_frequent],
            )
            yield pa.record_batch(list(columns), names=["key", "parent", "tokens"])


def find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_share: float
) -> tuple[ContextTree, int]:
    """Return a tree containing every context with a frequency of at least ``min_share``, and the total token count.

    Each block emits the contexts whose local frequency reaches half that threshold. The omitted occurrences thus sum
    to less than half the global threshold, so the emitted counts of a frequent context exceed the other half.
    """
    find_candidates = partial(
        _find_local_frequent_contexts, max_depth=max_depth, share=min_share / 2
    )
    candidates = map_batches(
        texts, find_candidates, "key long, parent long, tokens long"
    ).groupBy("key", "parent")
    candidates = materialize(
        candidates.agg(F.sum("tokens").alias("tokens")), "contexts"
    )
    total_tokens = candidates.agg(F.max("tokens")).first()[0] or 0
    frequent = candidates.filter(
        (col("key") != 0) & (col("tokens") >= min_share / 2 * total_tokens)
    ).toArrow()
    return (
        ContextTree.of(
            *(frequent[name].to_numpy().view(np.uint64) for name in ("key", "parent")),
            max_depth,
        ),
        total_tokens,
    )


def _count_pairs(batches: Batches, nodes: int, shards: int) -> Batches:
    for block_row in (row for batch in batches for row in batch.to_pylist()):
        shard_rows = Successors(*decompress_arrays(block_row["inventory"]), nodes).rows(
            shards, np.uint32
        )
        yield pa.record_batch(
            {
                **shard_rows,
                "block": np.full(len(shard_rows["shard"]), block_row["block"]),
            }
        )


def _compute_block_pair_counts(
    blocks: DataFrame, tree: ContextTree, shards: int
) -> DataFrame:
    """Return each block's distinct (word, state) pairs and their counts, with one row per block and word shard."""
    count_pairs = partial(_count_pairs, nodes=tree.size, shards=shards)
    return map_batches(
        blocks.select("block", "inventory"), count_pairs, f"{COUNTS_SCHEMA}, block long"
    )


def _merge_shard(batches: Batches, tree: Broadcast, shards: int) -> Batches:
    merged = Successors.none(tree.value.size)
    for batch in batches:
        for row_slice in slices(batch["counts"], 2**22):
            merged = merged.plus(batch[row_slice])
    if len(merged.symbols):
        yield pa.record_batch(
            merged.with_suffixes(tree.value.parents).rows(shards, np.int64)
        )


def count_successors(blocks: DataFrame, tree: ContextTree, shards: int) -> DataFrame:
    """Count how often each word follows each context of the tree, returning one packed row per non-empty shard."""
    merge = partial(
        _merge_shard,
        tree=blocks.sparkSession.sparkContext.broadcast(tree),
        shards=shards,
    )
    return map_batches(
        _compute_block_pair_counts(blocks, tree, shards).repartitionById(
            shards, "shard"
        ),
        merge,
        COUNTS_SCHEMA,
    )


def _deserialize_shards(batch: pa.RecordBatch, nodes: int) -> Iterator[Successors]:
    return (
        Successors.stored(batch[index : index + 1], nodes)
        for index in range(len(batch))
    )


def _compute_node_totals(
    batch: pa.RecordBatch, nodes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's count of tokens following each node, with its distinct word count as an extra last element."""
    for shard in _deserialize_shards(batch, nodes):
        yield np.arange(nodes + 1), np.append(
            np.bincount(shard.states, shard.counts, nodes), len(shard.symbols)
        )


def _compute_leave_one_out_gains(
    batch: pa.RecordBatch, parents: np.ndarray, totals: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leave-one-out log-likelihood gain of each node over its parent, for each candidate weight."""
    nodes = len(parents)
    loo_totals = np.maximum(totals - 1, 1)
    for shard in _deserialize_shards(batch, nodes):
        singleton_counts = np.bincount(shard.states[shard.counts == 1], minlength=nodes)
        cells = shard.cells[shard.counts > 1]
        counts = shard.counts[shard.counts > 1]
        states = cells % nodes
        parent_probs = (
            shard.count_of(cells - states + parents[states]) - 1
        ) / loo_totals[parents[states]]
        ratios = (counts - 1) / loo_totals[states] / parent_probs
        for weight_index, weight in enumerate(CANDIDATE_WEIGHTS):
            gains = np.bincount(
                states, counts * np.log(1 - weight + weight * ratios), nodes
            )
            yield weight_index * nodes + np.arange(
                nodes
            ), gains + singleton_counts * np.log(1 - weight)


def fit_smoothing(
    counts: DataFrame, tree: ContextTree, min_divergence: float
) -> SmoothingParams:
    totals, vocabulary_size = np.split(
        sum_to_vector(
            counts, partial(_compute_node_totals, nodes=tree.size), tree.size + 1
        ),
        [tree.size],
    )
    gains = sum_to_vector(
        counts,
        partial(_compute_leave_one_out_gains, parents=tree.parents, totals=totals),
        len(CANDIDATE_WEIGHTS) * tree.size,
    )
    gains = gains.reshape(len(CANDIDATE_WEIGHTS), -1)
    weights = CANDIDATE_WEIGHTS[gains.argmax(axis=0)] * (
        gains.max(axis=0) >= min_divergence
    )
    return SmoothingParams(tree, totals, weights, int(vocabulary_size[0]))


def _find_common_words(batches: Batches, nodes: int, most: int) -> Batches:
    for shard in (
        shard for batch in batches for shard in _deserialize_shards(batch, nodes)
    ):
        counts = shard.counts[shard.states == ROOT_NODE]
        top_indices = np.argsort(counts)[-most:]
        yield pa.record_batch(
            {
                "word": shard.symbols[top_indices].view(np.int64),
                "tokens": counts[top_indices],
            }
        )


def codebook(counts: DataFrame, nodes: int, shards: int) -> np.ndarray:
    """Map each code to a frequent word whose hash modulo ``CODES`` equals it. Other words are sent as full hashes."""
    find_words = partial(_find_common_words, nodes=nodes, most=4 * CODES // shards + 1)
    words = map_batches(counts, find_words, "word long, tokens long")
    top_words = words.groupBy(pmod("word", lit(CODES))).agg(
        F.max(struct("tokens", "word"))["word"].alias("word")
    )
    word_hashes = top_words.toArrow()["word"].to_numpy().view(np.uint64)
    words_by_code = np.zeros(CODES, np.uint64)
    words_by_code[word_hashes % CODES] = word_hashes
    return words_by_code


def _lookup_pair_counts(batches: Batches, smoothing: Broadcast) -> Batches:
    """Look up each pair's word counts from its state to the root. The shard's counts must precede its request rows."""
    tree = smoothing.value.tree
    shard = Successors.none(smoothing.value.tree.size)
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        if not row["block"][0].is_valid:
            shard = Successors.stored(row, tree.size)
            continue
        symbols, spans, states = unpack(row, tree.size)
        (found, symbol_indices), root_cells = lookup_sorted(
            shard.symbols, symbols
        ), np.full(len(symbols), -tree.size)
        root_cells[found] = symbol_indices * tree.size
        counts = shard.count_of(
            np.repeat(np.repeat(root_cells, spans), tree.depths[states] + 1)
            + tree.chains(states)
        )
        packed_counts = counts.astype(smoothing.value.count_type).tobytes()
        yield pa.record_batch(
            {"block": row["block"], "shard": row["shard"], "counts": [packed_counts]}
        )


def lookup_block_counts(
    blocks: DataFrame, counts: DataFrame, smoothing: SmoothingParams, shards: int
) -> DataFrame:
    """Return corpus-wide pair ``counts`` by ``block`` and ``shard``. A block requests even a frequent word only once."""
    counts_and_requests = counts.unionByName(
        _compute_block_pair_counts(blocks, smoothing.tree, shards).drop("counts"),
        allowMissingColumns=True,
    )
    lookup = partial(
        _lookup_pair_counts,
        smoothing=blocks.sparkSession.sparkContext.broadcast(smoothing),
    )
    partitioned = counts_and_requests.repartitionById(
        shards, "shard"
    ).sortWithinPartitions("block")
    return map_batches(partitioned, lookup, "block long, shard int, counts binary")
