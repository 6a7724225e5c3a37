"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of non-letter characters is collapsed to one space. Training counts the n-grams of
all labelled texts in one pass; scoring multiplies sparse counts by the broadcast log-probabilities.
"""

from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cliplake.llm.arrays import (
    SparseRows,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    slices,
)
from cliplake.llm.frames import unwrap_columns, wrap_columns
from cliplake.llm.saved import load_arrays, save_arrays
from cliplake.llm.tasks import sum_to_vector, map_texts, sanitize_text
from cliplake.llm.texts import (
    LETTER,
    MARK,
    build_char_class_table,
    decode_code_points,
    pad_texts,
)

UNDETERMINED_LANG = "und"

# Caps the broadcast matrix at 256 MB (four bytes per cell), which fits 256 languages at the default bucket count.
MAX_CELLS = 2**26

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    letters_and_marks = np.flatnonzero(build_char_class_table() & (LETTER | MARK))
    table = np.full(len(build_char_class_table()), _SPACE, np.uint32)
    table[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks
    ]
    return table


def count_ngrams(
    texts: pa.Array, longest: int, bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's hashed 1- to ``longest``-gram counts and whether it has a letter. Bucket 0 is for padding."""
    padded = pad_texts(texts, " ", " " * longest)
    code_points = decode_code_points(from_binary(padded, np.uint8)[0])
    offsets = lengths_to_offsets(np.asarray(pc.utf8_length(padded)))
    has_letter = (
        np.bitwise_or.reduceat(build_char_class_table().take(code_points), offsets[:-1])
        & LETTER
        > 0
    )

    characters = _build_normalization_table().take(code_points)
    keep_mask = characters != _SPACE
    keep_mask[:-1] |= keep_mask[1:]
    padding = np.arange(1, longest + 1)[:, None]
    keep_mask[offsets[1:] - padding] = True
    characters = characters[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    buckets = np.empty((longest, len(characters)), np.uint32)
    hashes = np.zeros(len(characters), np.uint32)
    for step in range(longest):
        hashes[: len(hashes) - step] += characters[step:]
        hashes *= _HASH_MULTIPLIER
        np.right_shift(hashes, 32 - bits, out=buckets[step])
        hashes ^= buckets[step]
    buckets[:, offsets[1:] - padding] = 0
    return (
        SparseRows.counted(
            offsets_to_row_indices(offsets, np.uint32), buckets, len(texts), bits
        ),
        has_letter,
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int

    @cached_property
    def entropies(self) -> np.ndarray:
        """The entropy of each language's n-gram distribution, in nats."""
        return np.array(
            [
                -np.exp(row[1:], dtype=np.float64) @ row[1:]
                for row in self.log_probabilities
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        counts, has_letter = count_ngrams(texts, self.longest, self.bits)
        best, (posterior, surprise) = np.zeros(len(texts), np.int64), np.zeros(
            (2, len(texts))
        )
        if self.languages:
            log_joint = self.log_priors + np.column_stack(
                [counts.times(row) for row in self.log_probabilities]
            )
            best = log_joint.argmax(axis=1)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            num_ngrams = np.maximum(
                row_sums(counts.values * (counts.columns > 0), counts.offsets), 1
            )
            surprise = (
                self.log_priors[best] - log_joint.max(axis=1)
            ) / num_ngrams - self.entropies[best]
        labels = pa.array([*self.languages, UNDETERMINED_LANG]).take(
            np.where(has_letter, best, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [labels, posterior * has_letter, surprise],
            ["lang_pred", "score", "surprise"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, "language", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, path, "language")
        return cls(
            **arrays
            | {name: arrays[name].tolist() for name in ("languages", "longest", "bits")}
        )


def _count_ngrams_by_language(
    batch: pa.RecordBatch, languages: list[str], longest: int, bits: int
):
    labels = np.asarray(pc.index_in(batch["lang"], pa.array(languages))).astype(
        np.int64
    )
    for chunk in slices(batch["text"], 2**18):
        counts, _ = count_ngrams(batch["text"][chunk], longest, bits)
        yield np.repeat(
            labels[chunk] << bits, np.diff(counts.offsets)
        ) + counts.columns, counts.values


def fit_language_model(
    docs: DataFrame, *, longest: int = 3, bits: int = 18, smoothing: float = 0.01
) -> LanguageModel:
    """Train on the full ``text`` of every row labelled with a ``lang``, skipping rows where either is null.

    Every duplicate row is counted. With no labelled rows, the model has no languages. Raises ``ValueError`` if the
    languages, at ``2 ** bits`` buckets each, would exceed ``MAX_CELLS``.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    max_languages = MAX_CELLS >> bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(languages := list(doc_counts)) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer bits than {bits}"
        )
    count_fn = partial(
        _count_ngrams_by_language, languages=languages, longest=longest, bits=bits
    )
    counts = sum_to_vector(
        labelled.withColumn("text", sanitize_text()), count_fn, len(languages) << bits
    ).reshape(-1, 2**bits)
    log_probabilities = np.zeros(counts.shape, np.float32)
    for row, lang_counts in zip(log_probabilities, counts, strict=True):
        row[1:] = np.log(
            (lang_counts[1:] + smoothing) / (lang_counts[1:] + smoothing).sum()
        )
    return LanguageModel(
        languages, np.log(list(doc_counts.values())), log_probabilities, longest, bits
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, surprise double"
    return map_texts(spark, lambda texts: broadcast_model.value.predict(texts), schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its posterior probability, ``score``, based on the text alone.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages. There is no shuffle, duplicate rows are preserved, and empty input gives an
    empty result. Existing ``lang_pred`` and ``score`` columns are overwritten; other columns are kept. Task memory is
    proportional to the longest text in the task.
    """
    predictions = wrap_columns(docs, found=_predict_language(docs.sparkSession, model))
    return unwrap_columns(predictions.select("row", "found.*"), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: list[str] | None = None,
    min_score: float = 0.9,
    max_surprise: float = 4.0,
) -> DataFrame:
    """Keep rows confidently classified as one of ``allowed_languages``, with their columns unchanged.

    By default, all of the model's languages are allowed. The posterior only compares known languages, so it can be
    just as high for a text in an unknown one. A text's cross-entropy must therefore also exceed its predicted
    language's entropy by at most ``max_surprise`` nats per n-gram. A model with no languages cannot classify texts, so
    by default it only drops those without letters.
    """
    if not model.languages and allowed_languages is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = wrap_columns(docs, found=_predict_language(docs.sparkSession, model))
    is_allowed = col("found.lang_pred").isin(
        model.languages if allowed_languages is None else allowed_languages
    )
    is_confident = (col("found.score") >= min_score) & (
        col("found.surprise") <= max_surprise
    )
    return unwrap_columns(predictions.filter(is_allowed & is_confident))
