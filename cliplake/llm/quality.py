"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labeling functions vote on every document. Expectation-maximization (Dawid and Skene, 1979) estimates each
function's accuracy from their agreement, and converts the votes into the probability that a document is good. These
soft labels train a logistic regression on hashed features, which can also score texts on which every function abstains.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from cliplake.llm.arrays import SparseRows, from_binary, to_binary
from cliplake.llm.heuristics import (
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    LabelingFunction,
    WordProfile,
    apply_labeling_functions,
)
from cliplake.llm.saved import load_arrays, save_arrays
from cliplake.llm.tasks import map_texts
from cliplake.session import materialize

# Bounds on a labeling function's accuracy on bad and on good texts. Each one detects only some kinds of low-quality
# text. Without these bounds, EM would split a clean corpus into two classes on its most common irregularity.
_ACCURACY_FLOOR = np.array([[0.25], [0.5]])
_ACCURACY_CEILING = 0.99


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model. ``accuracies`` holds each labeling function's accuracy on bad (row 0) and good (row 1) texts."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        specificity, sensitivity = self.accuracies
        log_likelihood_ratio = (votes == GOOD) @ np.log(
            sensitivity / (1 - specificity)
        ) + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        return _sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + log_likelihood_ratio
        )

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
    ) -> "LabelModel":
        """Run EM on the distinct vote patterns, weighted by their document counts."""
        model = cls(0.5, np.full((2, patterns.shape[1]), [[0.4], [0.95]]))
        while True:
            posterior = model.posterior(patterns)
            expected_counts = counts * np.stack([1 - posterior, posterior])
            correct_votes = np.stack(
                [
                    expected_counts[0] @ (patterns == BAD),
                    expected_counts[1] @ (patterns == GOOD),
                ]
            )
            accuracies = np.clip(
                (correct_votes + 1) / (expected_counts @ np.abs(patterns) + 2),
                _ACCURACY_FLOOR,
                _ACCURACY_CEILING,
            )
            previous = model
            model = cls((expected_counts[1].sum() + 1) / (counts.sum() + 2), accuracies)
            if (
                max(
                    abs(model.good_share - previous.good_share),
                    np.abs(accuracies - previous.accuracies).max(),
                )
                < tolerance
            ):
                return model


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    bias: float
    examples: int

    def score(self, texts: pa.Array) -> pa.Array:
        profile = WordProfile(texts)
        logits = (
            profile.features(len(self.weights).bit_length() - 1).times(self.weights)
            + self.bias
        )
        return pa.array(_sigmoid(logits) * (profile.sizes > 0))

    def save(self, spark: SparkSession, path: str) -> None:
        classifier_params = {
            "weights": self.weights,
            "bias": self.bias,
            "examples": self.examples,
        }
        save_arrays(spark, path, "quality", **vars(self.labels), **classifier_params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = load_arrays(spark, path, "quality")
        label_model = LabelModel(float(arrays["good_share"]), arrays["accuracies"])
        return cls(
            label_model,
            arrays["weights"],
            float(arrays["bias"]),
            int(arrays["examples"]),
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strongly convex objective that returns its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=8)
    value, gradient = objective(params)
    while np.linalg.norm(gradient) > 1e-5:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _fit_logistic(
    features: SparseRows, labels: np.ndarray, width: int, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft labels, and return the weights followed by the bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params) + params[-1]
        num_examples = max(len(labels), 1)
        errors = (_sigmoid(logits) - labels) / num_examples
        loss = (np.logaddexp(0, logits) - labels * logits).sum() / num_examples
        gradient = np.append(features.transposed_times(errors, width), errors.sum())
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    return _minimize_lbfgs(objective, width + 1)


def _compute_votes(
    texts: pa.Array, labellers: tuple[LabelingFunction, ...]
) -> pa.Array:
    profile = WordProfile(texts)
    votes = to_binary(
        apply_labeling_functions(profile, labellers),
        np.arange(len(texts) + 1) * len(labellers),
    )
    return pa.StructArray.from_arrays([votes, profile.sizes], ["votes", "words"])


def _build_training_examples(
    texts: pa.Array,
    labellers: tuple[LabelingFunction, ...],
    labels: LabelModel,
    bits: int,
) -> pa.Array:
    profile = WordProfile(texts)
    votes, (offsets, columns, values) = apply_labeling_functions(
        profile, labellers
    ), profile.features(bits)
    soft_labels = pa.array(labels.posterior(votes), mask=~votes.any(axis=1))
    fields = (
        soft_labels,
        to_binary(columns.astype(np.int32), offsets),
        to_binary(values, offsets),
    )
    return pa.StructArray.from_arrays(fields, ["label", "columns", "values"])


def _is_sampled(
    doc_votes: DataFrame, max_examples: int, max_words: int, bits: int
) -> Column:
    """Return a predicate that selects rows in order of their sampling hash, ``lot``, until a limit would be exceeded.

    Each text's word count is capped at the size of the hash space, since it cannot have more features than that.
    """
    candidates = (
        doc_votes.orderBy("lot")
        .limit(max_examples + 1)
        .select("lot", "words")
        .toArrow()
    )
    cumulative_words = np.minimum(candidates["words"].to_numpy(), 2**bits).cumsum()
    sample_size = min(
        int(np.searchsorted(cumulative_words, max_words, "right")), max_examples
    )
    return (
        col("lot") < candidates["lot"][sample_size].as_py()
        if sample_size < len(candidates)
        else lit(True)
    )


def fit_quality_model(
    docs: DataFrame,
    labellers: tuple[LabelingFunction, ...] = LABELING_FUNCTIONS,
    *,
    max_examples: int = 10_000,
    max_words: int = 3_000_000,
    bits: int = 18,
    penalty: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on the votes of all documents, then train the classifier on a bounded sample it labels.

    The driver collects one row per vote pattern, at most ``3 ** len(labellers)``, and the features of the sample.
    Whole texts are sampled by hash, up to ``max_examples`` texts and ``max_words`` words in total. Duplicate rows
    count once per occurrence. Texts without any votes, such as null and empty ones, do not contribute to training; if
    there are no others, the classifier scores every text that has words 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(xxhash64(lit(seed), "doc_id", "text").alias("lot"), "text")
    votes_col = map_texts(
        spark, partial(_compute_votes, labellers=labellers), "votes binary, words long"
    )
    doc_votes = materialize(
        texts.select("lot", votes_col.alias("ballot")).select("lot", "ballot.*"),
        "ballots",
    )
    pattern_counts = doc_votes.groupBy("votes").count().toArrow().sort_by("votes")
    patterns = from_binary(pattern_counts["votes"], np.int8)[0].reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(
        patterns, pattern_counts["count"].to_numpy() * patterns.any(axis=1)
    )

    build_examples = partial(
        _build_training_examples, labellers=labellers, labels=label_model, bits=bits
    )
    example_col = map_texts(
        spark, build_examples, "label double, columns binary, values binary"
    ).alias("example")
    sampled_texts = texts.filter(_is_sampled(doc_votes, max_examples, max_words, bits))
    examples = (
        sampled_texts.select("lot", example_col)
        .select("lot", "example.*")
        .toArrow()
        .drop_null()
        .sort_by("lot")
    )
    columns, offsets = from_binary(examples["columns"], np.int32)
    features = SparseRows(
        offsets, columns.astype(np.intp), from_binary(examples["values"], np.float32)[0]
    )
    params = _fit_logistic(features, examples["label"].to_numpy(), 2**bits, penalty)
    return QualityModel(label_model, params[:-1], float(params[-1]), len(examples))


def _predict_quality(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_texts(spark, lambda texts: broadcast_model.value.score(texts), "double")


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that a text is good, and ``kept``, whether the score is at least ``threshold``.

    A null, empty or blank text scores 0. No shuffle is needed; duplicate rows are preserved and empty input returns no
    rows. Other columns are preserved, but existing ``score`` and ``kept`` columns are overwritten, so rename them first
    if needed. Task memory is proportional to the longest text.
    """
    return docs.withColumn(
        "score", _predict_quality(docs.sparkSession, model)
    ).withColumn("kept", col("score") >= threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with their columns unchanged."""
    return docs.filter(_predict_quality(docs.sparkSession, model) >= threshold)
