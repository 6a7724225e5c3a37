"""Near-duplicate text detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Every k-mer is labeled with its occurrence number, so repetitions are taken into account. A sketch selects the few
k-mers with the smallest values under one hash function and keeps them in text order, so two sketches match only if the
texts share those k-mers in the same order. One k-mer is a multi-word shingle, which unrelated texts do not share. The
others are single words, which survive edits far more often and separate texts that only have a passage in common.
Texts with a matching sketch are candidates, and are verified by edit distance.

Candidate pairs are never materialized. Buckets with the same minimum document id form a candidate group, to which each
member is shuffled once. A group is verified in tiles of bounded size. Large groups take two passes: first within
blocks, then across blocks, but only for documents that are not yet in the group's largest cluster. A cluster of
near-duplicates therefore costs linear work at any size, while every pair that could change a cluster is still checked.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from cliplake.llm.alignment import bounded_edit_distance
from cliplake.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    cumcount_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    runs,
    mix64,
    slices,
    stable_argsort,
    to_binary,
)
from cliplake.llm.bitmap import IdBitmap
from cliplake.llm.components import connected_components
from cliplake.llm.frames import (
    replicate_to_tiles,
    text_digest,
    unwrap_columns,
    wrap_columns,
)
from cliplake.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    map_texts,
    release_memory,
    sanitize_text,
)
from cliplake.llm.texts import hash_shingles, segment_unspaced_scripts, split_words
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize

# Minimum weight of a text, in words. This bounds the number of texts per tile as well as their total size.
MIN_WEIGHT = 256

# Longer runs of bytes without a space are not treated as words, and are compared byte by byte.
MAX_WORD_BYTES = 256

# K-mers found in more than _FEW_TEXTS texts of a tile are counted by matrix multiplication, _COLUMNS at a time.
_FEW_TEXTS, _COLUMNS = 24, 512

# Tiles with more texts than this allocate enough memory to be worth releasing.
_LARGE_TILE_SIZE = 256

_POSITION_MASK = np.uint64(2**32 - 1)
_ROUNDING_TOLERANCE = 1e-9


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return split_words(segment_unspaced_scripts(texts), MAX_WORD_BYTES)[:2]


def _build_labeled_kmers(
    words: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return occurrence-labeled word k-mers and their offsets. Texts are padded so that short ones also have k-mers."""
    if k > 1:
        words = np.insert(words, np.repeat(offsets, 2 * k - 2)[k - 1 : 1 - k], 0)
        offsets = offsets + np.arange(len(offsets)) * (2 * k - 2)
    hashes, offsets = hash_shingles(words, offsets, k)
    return mix64(hashes + cumcount_per_row(hashes, offsets)), offsets


def _find_min_kmer_positions(
    kmers: np.ndarray, starts: np.ndarray, multipliers: np.ndarray, picks: int
) -> np.ndarray:
    """Return the positions of the smallest k-mers, with shape (picks, texts, hashes). Texts begin at ``starts``."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    selected = np.empty((picks, len(starts), len(multipliers)), int)
    ranks = np.empty_like(positions)
    for hash_index, multiplier in enumerate(multipliers):
        # Pack each k-mer's position into the low bits of its rank, so the minimum also gives the argmin.
        np.multiply(kmers, multiplier, out=ranks)
        ranks &= ~_POSITION_MASK
        ranks |= positions
        for min_positions in selected[:, :, hash_index]:
            min_positions[:] = np.minimum.reduceat(ranks, starts) & _POSITION_MASK
            ranks[min_positions] |= ~_POSITION_MASK
    return selected


@dataclass(frozen=True)
class EditSimilarity:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near-duplicates if their edit similarity, ``1 - word edits / words in the longer text``, is at least
    ``threshold``. In scripts without spaces, each character counts as a word.

    Each of the ``sketches`` holds one shingle and ``picks`` - 1 single words. With the defaults, a pair with 20% of its
    words replaced at random shares a sketch with probability above 90%, and a pair with 10% replaced almost always
    does. A pair is missed if its edits are so evenly spaced that no run of ``shingle_words`` words is left intact.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    sketches: int = 64
    seed: int = 0

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the sketch hashes of each text, or an empty list for a text without words."""
        words, all_offsets = _tokenize_words(texts)
        has_words = np.diff(all_offsets) > 0
        offsets = np.unique(all_offsets)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.sketches, dtype=np.uint64
            )
            | 1
        )
        kmers, positions = [], []
        for k, picks in ((self.shingle_words, 1), (1, self.picks - 1)):
            labeled_kmers, bounds = _build_labeled_kmers(words, offsets, k)
            min_positions = _find_min_kmer_positions(
                labeled_kmers, bounds[:-1], multipliers, picks
            )
            kmers.append(labeled_kmers[min_positions])
            positions.append(min_positions - bounds[:-1, None])
        text_order = np.argsort(np.concatenate(positions), axis=0, kind="stable")
        keys = np.tile(multipliers, (len(offsets) - 1, 1))
        for selected_kmers in np.take_along_axis(
            np.concatenate(kmers), text_order, axis=0
        ):
            keys = mix64(keys * GOLDEN_RATIO_64 + selected_kmers)
        bounds = lengths_to_offsets(has_words * self.sketches).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, keys.view(np.int64).ravel())

    def allowed_edits(self, longer_length: np.ndarray) -> np.ndarray:
        return ((1 - self.threshold) * longer_length + _ROUNDING_TOLERANCE).astype(
            np.int64
        )


def _encode_candidate_words(batches: Batches, bitmap: IdBitmap) -> Batches:
    for batch in batches:
        candidates = batch.filter(bitmap.passes(batch["spot"]))
        for row_slice in slices(candidates["text"]):
            words, offsets = _tokenize_words(candidates["text"][row_slice])
            encoded_words = to_binary(words.astype(np.uint32), offsets)
            yield pa.record_batch(
                {"doc_id": candidates["doc_id"][row_slice], "words": encoded_words}
            )
    release_memory()


def _tokenize_candidates(docs: DataFrame, bitmap: IdBitmap) -> DataFrame:
    """Return ``words`` and ``weight`` for documents that pass the bitmap filter. False positives are harmless."""
    indexed_docs = docs.select("doc_id", bitmap.spot(), sanitize_text().alias("text"))
    texts = map_batches(
        indexed_docs,
        partial(_encode_candidate_words, bitmap=bitmap),
        "doc_id long, words binary",
    )
    weight = greatest(expr("length(words) div 4"), lit(MIN_WEIGHT))
    return materialize(texts.distinct().withColumn("weight", weight), "words")


def _count_shared_kmers(words: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Count the labeled k-mers that each text shares with each later text.

    Frequent k-mers are counted by matrix multiplication, and rare ones pair by pair.
    """
    kmers, kmer_offsets = _build_labeled_kmers(words, offsets, k)
    order = stable_argsort(kmers)
    num_texts = len(offsets) - 1
    text_ids = offsets_to_row_indices(kmer_offsets)[order]
    run_offsets = runs(kmers[order])
    doc_freq = np.diff(run_offsets)
    shared_counts = np.zeros((num_texts, num_texts), np.int32)
    frequent = np.flatnonzero(doc_freq > _FEW_TEXTS)
    for chunk in (
        frequent[start : start + _COLUMNS]
        for start in range(0, len(frequent), _COLUMNS)
    ):
        incidence = np.zeros((num_texts, len(chunk)), np.float32)
        incidence[
            text_ids[concat_ranges(run_offsets[chunk], doc_freq[chunk])],
            offsets_to_row_indices(lengths_to_offsets(doc_freq[chunk])),
        ] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    rare = np.flatnonzero((doc_freq > 1) & (doc_freq <= _FEW_TEXTS))
    for step in range(1, doc_freq[rare].max(initial=0)):
        rare = rare[doc_freq[rare] > step]
        left_indices = concat_ranges(run_offsets[rare], doc_freq[rare] - step)
        np.add.at(
            shared_counts.ravel(),
            text_ids[left_indices] * num_texts + text_ids[left_indices + step],
            np.int32(1),
        )
    return shared_counts


def _meets_min_overlap(
    overlap: np.ndarray, min_overlap: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each pair meets the minimum overlap required by its longer text."""
    return np.where(
        lengths[:, None] >= lengths,
        overlap >= min_overlap[:, None],
        overlap >= min_overlap,
    )


def _verify_tile(tile: pa.Table, similarity: EditSimilarity) -> pa.Table:
    """Return just enough edges to connect all near-duplicates in a tile, skipping pairs with the same ``label``.

    One edit changes at most k k-mers (Jokinen and Ukkonen, 1991), so pairs that share too few are pruned before
    alignment.
    """
    labels = tile["label"].to_numpy().copy()
    words, offsets = from_binary(tile["words"], np.uint32)
    lengths = np.diff(offsets)
    max_edits = similarity.allowed_edits(lengths)
    is_candidate = np.triu((labels[:, None] != labels) & (lengths > 0))
    for k in (1, 2):
        if is_candidate.any():
            is_candidate &= _meets_min_overlap(
                _count_shared_kmers(words, offsets, k),
                lengths + k - 1 - k * max_edits,
                lengths,
            )
    if len(tile) > _LARGE_TILE_SIZE:
        release_memory()

    texts = np.split(words, offsets[1:-1])
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
            if labels[j] == labels[i]:
                continue
            if (
                bounded_edit_distance(
                    texts[i], texts[j], max(max_edits[i], max_edits[j])
                )
                is not None
            ):
                labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    edges = pa.table({"label": tile["label"], "merged_into": labels})
    return edges.filter(labels != tile["label"].to_numpy())


def _build_candidate_groups(
    sketched_docs: DataFrame, distinct_docs: DataFrame
) -> DataFrame:
    """Pair each ``leader``, the minimum document id of a bucket, with every ``doc_id`` in the buckets it leads."""
    bucket = explode("sketches").alias("bucket")
    entries = distinct_docs.select("doc_id", bucket)
    all_entries = sketched_docs.select(bucket)
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    members = skew_aware_join(
        entries,
        buckets.filter("size > 1"),
        "bucket",
        spread_by=["doc_id"],
        skewed_like=all_entries,
    )
    return materialize(members.select("leader", "doc_id").distinct(), "neighbours")


def _build_exact_duplicate_edges(
    sketched_docs: DataFrame, distinct_docs: DataFrame
) -> DataFrame:
    originals = distinct_docs.filter("copies > 1").select(
        "digest", col("doc_id").alias("original")
    )
    duplicates = skew_aware_join(
        sketched_docs.select("digest", "doc_id"),
        originals,
        "digest",
        spread_by=["doc_id"],
    )
    return duplicates.select("doc_id", "original")


class _CandidateVerifier:
    """Finds near-duplicate edges within candidate groups, given each document's ``words`` and ``weight``."""

    def __init__(
        self,
        members: DataFrame,
        texts: DataFrame,
        similarity: EditSimilarity,
        block_words: int,
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._block_words = block_words
        weighted_members = members.join(texts.drop("words"), "doc_id")
        group_sizes = weighted_members.groupBy("leader").agg(
            self._blocks_for(F.sum("weight")).alias("blocks")
        )
        self._large = materialize(group_sizes.filter("blocks > 1"), "large")
        self._members = members

    def within_blocks(self) -> DataFrame:
        """Find edges within blocks. The leader is replicated to every block so that a large cluster stays connected."""
        members = self._with_words(self._members, self._large, "left").fillna(
            {"blocks": 1}
        )
        all_blocks = sequence(lit(0), col("blocks") - 1)
        assigned_block = array(self._block_among("blocks"))
        block_id = explode(
            when(col("doc_id") == col("leader"), all_blocks).otherwise(assigned_block)
        )
        return self._verified(
            members.withColumn("low", block_id).selectExpr(
                "*", "low AS high", "doc_id AS label"
            )
        )

    def across_blocks(self, components: DataFrame) -> DataFrame | None:
        """Find edges across blocks for outliers, the documents outside their group's largest cluster.

        Outlier blocks are compared with each other and with the blocks of the largest cluster. Returns ``None`` if no
        multi-block group has outliers.
        """
        if self._large.isEmpty():
            return None
        members = skew_aware_join(
            self._members, self._large, "leader", "semi", spread_by=["doc_id"]
        )
        doc_labels = self._texts.drop("words").unionByName(
            components.toDF("doc_id", "label"), allowMissingColumns=True
        )
        doc_labels = doc_labels.groupBy("doc_id").agg(
            F.sum("weight").alias("weight"),
            coalesce(F.min("label"), "doc_id").alias("label"),
        )
        members = materialize(
            members.join(doc_labels.hint("merge"), "doc_id"), "labelled"
        )
        cluster_weights = members.groupBy("leader", "label").agg(
            F.sum("weight").alias("weight")
        )
        group_sizes = cluster_weights.groupBy("leader").agg(
            F.max(struct("weight", "label"))["label"].alias("main_label"),
            self._blocks_for(F.max("weight")).alias("main_blocks"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        group_sizes = materialize(group_sizes.filter("stray_blocks > 0"), "unsettled")
        if group_sizes.isEmpty():
            return None
        is_outlier = col("label") != col("main_label")
        outlier_blocks = col("stray_blocks")
        block_id = when(is_outlier, self._block_among("stray_blocks")).otherwise(
            outlier_blocks + self._block_among("main_blocks")
        )
        num_paired_blocks = when(
            is_outlier, outlier_blocks + col("main_blocks")
        ).otherwise(outlier_blocks)
        return self._verified(
            replicate_to_tiles(
                self._with_words(members, group_sizes), block_id, num_paired_blocks
            )
        )

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self._block_words).cast("int")

    @staticmethod
    def _block_among(num_blocks_col: str) -> Column:
        return pmod(F.hash("leader", "doc_id"), num_blocks_col)

    def _with_words(
        self, members: DataFrame, group_sizes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the materialized ``members`` first: Spark knows their size and avoids shuffling words if it is small."""
        with_words = members.join(self._texts.select("doc_id", "words"), "doc_id")
        return skew_aware_join(
            with_words,
            group_sizes,
            "leader",
            how,
            spread_by=["doc_id"],
            skewed_like=members,
        )

    def _verified(self, tiled_docs: DataFrame) -> DataFrame:
        tile_keys = ["leader", "low", "high"]
        verify = partial(_verify_tile, similarity=self._similarity)
        return map_groups(
            tiled_docs.select(*tile_keys, "label", "words"),
            tile_keys,
            verify,
            "label long, merged_into long",
        )


def _select_valid_docs(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text").dropna()


def _compute_sketches(docs: DataFrame, similarity: EditSimilarity) -> DataFrame:
    sketches = map_texts(docs.sparkSession, similarity.sketch, "array<long>").alias(
        "sketches"
    )
    return materialize(
        _select_valid_docs(docs).select(
            "doc_id", text_digest().alias("digest"), sketches
        ),
        "sketches",
    )


def _find_duplicates(
    docs: DataFrame,
    sketched_docs: DataFrame,
    similarity: EditSimilarity,
    block_words: int,
) -> DataFrame:
    """Return each ``doc_id`` that is not the minimum of its cluster, with that minimum as ``class_id``."""
    distinct_docs = sketched_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("sketches").alias("sketches"),
    )
    members = _build_candidate_groups(sketched_docs, distinct_docs)
    bitmap = IdBitmap(members)
    verifier = _CandidateVerifier(
        members,
        _tokenize_candidates(_select_valid_docs(docs), bitmap),
        similarity,
        block_words,
    )

    max_edges = bitmap.rows + sketched_docs.count()
    components = connected_components(
        verifier.within_blocks().union(
            _build_exact_duplicate_edges(sketched_docs, distinct_docs)
        ),
        max_edges,
    )
    if (cross_block_edges := verifier.across_blocks(components)) is not None:
        components = connected_components(
            components.union(cross_block_edges), max_edges
        )
    return components.toDF("doc_id", "class_id")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    *,
    block_words: int = 2**18,
) -> DataFrame:
    """Cluster near-duplicate documents transitively and return one row per ``doc_id``.

    ``class_id`` is the minimum id in the document's cluster, and ``kept`` is true for the document with that id.

    Identical texts are always in the same cluster. An empty or blank text matches only its exact duplicates, and a null
    text matches nothing. Rows with the same id are treated as one document, which can match on any of its texts. Rows
    with a null id collapse into one kept row with a null ``class_id``. Empty input returns no rows, and other columns
    are ignored. A tile holds about twice ``block_words`` words, and task memory is proportional to the longest text.
    """
    doc_ids = docs.select(col("doc_id").cast("long")).distinct()
    duplicates = _find_duplicates(
        docs, _compute_sketches(docs, similarity), similarity, block_words
    )
    return doc_ids.join(duplicates, "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        col("class_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    *,
    block_words: int = 2**18,
) -> DataFrame:
    """Return the rows of the documents that :func:`cluster_near_duplicates` keeps, with their columns unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id get only this exact deduplication. Only rows
    that might be dropped are shuffled; all others pass straight through.
    """
    sketched_docs = _compute_sketches(docs, similarity)
    dedup_keys = ["doc_id", "digest"]
    duplicates = _find_duplicates(docs, sketched_docs, similarity, block_words).select(
        "doc_id"
    )
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    maybe_duplicate = IdBitmap(
        materialize(duplicates.union(repeated_ids), "doubtful")
    ).may_hold()
    wrapped_docs = wrap_columns(
        docs,
        doc_id=col("doc_id").cast("long"),
        digest=text_digest(),
        in_doubt=maybe_duplicate,
    )
    deduplicated = (
        wrapped_docs.filter("in_doubt")
        .dropDuplicates(dedup_keys)
        .join(sketched_docs.join(duplicates, "doc_id", "semi"), dedup_keys, "anti")
    )
    return unwrap_columns(wrapped_docs.filter("NOT in_doubt").unionByName(deduplicated))
