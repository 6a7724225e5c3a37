"""Importance resampling toward a target distribution (Xie et al., 2023), with weights from bit-sliced arithmetic.

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its target and corpus probabilities, quantized
to an integer, and a document's weight is the sum of the gains of its features. Counts and gains are both stored as bit
planes with one bit per bucket (O'Neil and Quass, 1997), so the sum is exact: it adds the popcounts of the planes'
intersections, each scaled by a power of two. Seeded Gumbel noise turns the weights into a sample without replacement.

Texts are read twice and never shuffled. Only the bucket totals are collected, and only the gains are broadcast.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from cliplake.llm.arrays import (
    SparseRows,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    slices,
    to_binary,
)
from cliplake.llm.frames import unwrap_columns, wrap_columns
from cliplake.llm.tasks import sum_to_vector, map_texts, sanitize_text
from cliplake.llm.texts import pad_texts
from cliplake.operators.ranking import with_prefix_sum
from cliplake.session import materialize

# Fixed-point scale: gains and noise are stored in thousandths of a nat.
STEPS_PER_NAT = 1000

# Lookup table of word bytes, applied after ASCII lowercasing: ASCII digits and letters, and all non-ASCII bytes.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])


def hash_ngram_features(
    texts: pa.Array, longest: int, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each n-gram of 1 to ``longest`` words, and each text's word count."""
    utf8, byte_offsets = from_binary(
        pc.ascii_lower(pad_texts(texts, " ", " ")), np.uint8
    )
    in_word = _IS_WORD_BYTE[utf8]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    words = to_binary(
        utf8[in_word], lengths_to_offsets(boundaries[1::2] - boundaries[::2])
    )
    word_offsets = np.searchsorted(boundaries[::2] + 1, byte_offsets)
    text_indices = offsets_to_row_indices(word_offsets)
    ngrams = words
    rows = []
    columns = []
    for shift in range(longest):
        if shift:
            ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], b" ")
        encoded = ngrams.dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        in_same_text = text_indices[: len(ngrams)] == text_indices[shift:]
        rows.append(text_indices[shift:][in_same_text])
        columns.append((checksums % buckets)[encoded.indices.to_numpy()[in_same_text]])
    return np.concatenate(rows), np.concatenate(columns), np.diff(word_offsets)


def build_bit_planes(
    planes: np.ndarray, buckets: np.ndarray, num_planes: int, width: int
) -> np.ndarray:
    """Build ``num_planes`` planes of ``width`` bits, packed in 64-bit words, with each (plane, bucket) bit set."""
    words = np.zeros((num_planes, -(-width // 64)), np.uint64)
    np.add.at(
        words.ravel(),
        planes * words.shape[1] + (buckets >> 6),
        np.uint64(1) << (buckets & 63).astype(np.uint64),
    )
    return words


@dataclass(frozen=True)
class ImportanceModel:
    """Integer gains (quantized log ratios) per hash bucket, for n-grams of 1 to ``longest`` words."""

    gains: np.ndarray
    longest: int

    @cached_property
    def signed_planes(self) -> list[tuple[int, np.ndarray]]:
        """The gains as two's complement (place value, bit plane) pairs. The sign plane has a negative place value."""
        sign_bit = int(np.abs(self.gains).max()).bit_length()
        bits, buckets = np.nonzero(self.gains >> np.arange(sign_bit + 1)[:, None] & 1)
        place_values = [*(2**bit for bit in range(sign_bit)), -(2**sign_bit)]
        return list(
            zip(
                place_values,
                build_bit_planes(bits, buckets, sign_bit + 1, len(self.gains)),
                strict=True,
            )
        )

    def weights(self, counts: SparseRows) -> np.ndarray:
        """Return the dot product of each row of bucket counts with the gains. Only non-empty count planes are built."""
        rows = offsets_to_row_indices(counts.offsets)
        weights = np.zeros(len(counts.offsets) - 1, np.int64)
        for bit in range(int(counts.values.max(initial=0)).bit_length()):
            entries = np.flatnonzero(counts.values >> bit & 1)
            active_rows, plane_indices = np.unique(rows[entries], return_inverse=True)
            planes = build_bit_planes(
                plane_indices,
                counts.columns[entries],
                len(active_rows),
                len(self.gains),
            )
            for place_value, gain_plane in self.signed_planes:
                popcounts = np.bitwise_count(planes & gain_plane).sum(
                    axis=1, dtype=np.int64
                )
                weights[active_rows] += popcounts * (place_value << bit)
        return weights

    def weigh(self, texts: pa.Array) -> pa.Array:
        rows, columns, word_counts = hash_ngram_features(
            texts, self.longest, len(self.gains)
        )
        counts = SparseRows.counted(
            rows, columns, len(texts), len(self.gains).bit_length()
        )
        results = [
            word_counts,
            np.bincount(rows, minlength=len(texts)),
            self.weights(counts),
        ]
        return pa.StructArray.from_arrays(results, ["n_words", "n_features", "weight"])


def _count_buckets(
    batch: pa.RecordBatch, longest: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in slices(batch["text"]):
        _, columns, _ = hash_ngram_features(batch["text"][chunk], longest, buckets)
        yield np.arange(buckets), np.bincount(columns, minlength=buckets)


def fit_importance(
    docs: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = 10_000
) -> ImportanceModel:
    """Fit bucket gains from the ``text`` columns of ``target`` and the corpus, with add-one smoothing on both sides.

    A feature's bucket is the CRC-32 of its space-joined words, modulo ``buckets``. Null texts have no features, every
    duplicate row is counted, and an empty table gives a uniform distribution over the buckets.
    """
    if longest < 1 or buckets < 1:
        raise ValueError("features need at least one word and one bucket")
    count_fn = partial(_count_buckets, longest=longest, buckets=buckets)
    corpus_counts, target_counts = (
        sum_to_vector(df.select(sanitize_text().alias("text")), count_fn, buckets) + 1
        for df in (docs, target)
    )
    gains = np.floor(
        STEPS_PER_NAT
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    )
    return ImportanceModel(gains.astype(np.int64), longest)


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hash_value = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return floor(-STEPS_PER_NAT * ln(-ln((hash_value + 0.5) / 2**32)))


def _score_documents(docs: DataFrame, model: ImportanceModel, seed: int) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "n_words long, n_features long, weight long"
    stats = map_texts(
        docs.sparkSession, lambda texts: broadcast_model.value.weigh(texts), schema
    )
    weighted = wrap_columns(
        docs, doc_id=col("doc_id").cast("long"), found=stats
    ).select("row", "doc_id", "found.*")
    return weighted.withColumn("score", col("weight") + _gumbel_noise(seed)).withColumn(
        "cost", -col("score")
    )


def compute_sample_ranks(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and ``rank`` (null if not sampled).

    Samples the top ``percent`` percent, rounded down, of the texts with at least ``min_words`` words, ordered by
    descending score and then ascending id. Null and empty texts have weight 0. Duplicate rows get distinct ranks. A
    null id gets the same noise as an empty id and wins ties. Empty input gives an empty result, and other columns are
    ignored. Task memory is proportional to the longest text in the task.
    """
    scored = _score_documents(docs, model, seed).drop("row")
    # Include a materialized unique row id in the range partitioning key, so that even duplicate rows cannot cause skew.
    scored = materialize(
        scored.withColumn("lot", monotonically_increasing_id()), "scores"
    )
    is_eligible = col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    ranked = with_prefix_sum(
        scored.filter(is_eligible), [], ["cost", "doc_id", "lot"], lit(1), "ahead"
    )
    rank = when(col("ahead") < sample_size, col("ahead") + 1).alias("rank")
    combined = ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    return combined.select("doc_id", "n_features", "weight", "score", rank)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return the rows sampled by :func:`compute_sample_ranks`, unchanged, plus any duplicates of the last-ranked row.

    Rows are rescored and filtered against that cutoff row, because a join would shuffle their texts.
    """
    sampled = compute_sample_ranks(
        docs, model, percent=percent, min_words=min_words, seed=seed
    ).dropna(subset="rank")
    last_row = sampled.orderBy(desc("rank")).first()
    if last_row is None:
        return docs.limit(0)
    cutoff = struct(
        lit(-last_row.score).cast("long").alias("cost"),
        lit(last_row.doc_id).cast("long").alias("doc_id"),
    )
    scored = _score_documents(docs, model, seed)
    return unwrap_columns(
        scored.filter(
            (col("n_words") >= min_words) & (struct("cost", "doc_id") <= cutoff)
        )
    )
