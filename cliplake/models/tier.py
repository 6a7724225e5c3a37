"""Engagement-tier classifier: an SVM with a low-rank approximation of the RBF kernel.

An exact kernel SVM compares every pair of rows. The Nystroem method (Williams and Seeger, 2001) instead compares each
row with a few landmark rows, mapping it to a space where inner products approximate the kernel. One-vs-rest linear SVMs
are fitted there with hinge loss, and logistic regression calibrates their margins into probabilities (Platt, 1999).
"""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    get,
    lit,
    log1p,
    signum,
    xxhash64,
)

from cliplake.models.descent import Descent
from cliplake.models.inputs import (
    MAX_TRAINING_ROWS,
    NUMERIC_FEATURES,
    ROWS_AT_ONCE,
    SEED,
    TrainingSet,
    balanced,
    feature_array,
    on_matrix,
)
from cliplake.models.shelf import Model
from cliplake.models.split import bounded_sample
from cliplake.operators.ranking import top_per_key

TIERS = ("low", "medium", "high", "viral")
C = 2.0
NUM_LANDMARKS = 256
SGD_CONFIG = Descent(passes=16, batch_size=32, rate=0.05)
MIN_SPREAD = 1e-9

# Eigenvalues of the landmark kernel matrix this small come from duplicate landmarks, so their components are dropped.
_FLAT_TOLERANCE = 1e-8


def _log_transform_features(df: DataFrame, features: Sequence[str]) -> Column:
    return F.transform(
        feature_array(df, features), lambda value: signum(value) * log1p(F.abs(value))
    )


def _make_affine_kernel_fn(
    settings: dict[str, Any], weights: np.ndarray, intercepts: np.ndarray | float = 0.0
) -> Callable:
    """Return a function that applies an affine map to the RBF kernel between log features and the landmarks."""
    means, stds, landmarks = (
        np.array(settings[name]) for name in ("means", "deviations", "landmarks")
    )
    gamma = settings["hyperparameters"]["gamma"]

    def transform_batch(features: np.ndarray) -> np.ndarray:
        scaled = (features - means) / stds
        # Unlike a BLAS product, einsum gives bitwise-identical results for equal rows at any position in a batch.
        dot_products = np.einsum("ij,kj->ik", scaled, landmarks)
        sq_distances = (
            np.square(scaled).sum(axis=1, keepdims=True)
            - 2 * dot_products
            + np.square(landmarks).sum(axis=1)
        )
        return (
            np.einsum("ij,kj->ik", np.exp(-gamma * sq_distances), weights) + intercepts
        )

    def transform(features: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                transform_batch(batch)
                for batch in np.split(
                    features, range(ROWS_AT_ONCE, len(features), ROWS_AT_ONCE)
                )
            ]
        )

    return transform


def _sample_landmarks(training_set: TrainingSet, features: Column) -> np.ndarray:
    """Sample an equal number of feature vectors per class by seeded hash. Smaller classes contribute all their rows."""
    rows_per_class = max(NUM_LANDMARKS // len(training_set.classes), 1)
    order_by = [xxhash64(lit(SEED), "video_id"), "video_id"]
    sample_df = top_per_key(
        training_set.rows.withColumn("point", features),
        ["label"],
        order_by,
        rows_per_class,
    )
    return np.array(sorted(point for (point,) in sample_df.select("point").collect()))


def _fit_one_vs_rest(
    training_set: TrainingSet, features: Column, settings: dict[str, Any]
) -> dict[str, list]:
    """Fit one-vs-rest SVMs and return their ``weights`` on the landmark kernel values and their ``intercepts``."""
    landmarks = np.array(settings["landmarks"])
    sq_distances = np.square(landmarks[:, None] - landmarks).sum(axis=2)
    eigvals, eigvecs = np.linalg.eigh(
        np.exp(-settings["hyperparameters"]["gamma"] * sq_distances)
    )
    whitening = np.ascontiguousarray(
        (
            eigvecs[:, eigvals > _FLAT_TOLERANCE]
            / np.sqrt(eigvals[eigvals > _FLAT_TOLERANCE])
        ).T
    )
    num_classes = len(training_set.classes)
    l2_penalty = 1 / (C * training_set.size)

    def hinge_loss(params: np.ndarray, batch: np.ndarray) -> tuple[float, np.ndarray]:
        (labels, sample_weights, inputs), class_params = np.split(
            batch, [1, 2], axis=1
        ), params.reshape(num_classes, -1)
        targets = np.where(labels == np.arange(num_classes), 1, -1)
        weights = class_params[:, :-1]
        hinge_losses = np.maximum(
            1 - targets * (inputs @ weights.T + class_params[:, -1]), 0
        )
        margin_grads = -targets * (hinge_losses > 0) * sample_weights / len(inputs)
        loss = (
            np.sum(hinge_losses * sample_weights) / len(inputs)
            + l2_penalty * np.sum(weights**2) / 2
        )
        return (
            loss,
            np.column_stack(
                [
                    margin_grads.T @ inputs + l2_penalty * weights,
                    margin_grads.sum(axis=0),
                ]
            ).ravel(),
        )

    train_df = training_set.rows.select(
        "video_id", "label", "weight", features.alias("features")
    )
    example = concat(
        array("label", "weight"),
        on_matrix(_make_affine_kernel_fn(settings, whitening), col("features")),
    )
    initial_params = np.zeros(num_classes * (len(whitening) + 1))
    *_, (_, fitted_params) = SGD_CONFIG.minimise(
        hinge_loss, initial_params, train_df, example, training_set.size
    )
    class_params = fitted_params.reshape(num_classes, -1)
    return {
        "weights": (class_params[:, :-1] @ whitening).tolist(),
        "intercepts": class_params[:, -1].tolist(),
    }


def _make_margin_fn(settings: dict[str, Any]) -> Callable:
    return _make_affine_kernel_fn(
        settings, np.array(settings["weights"]), np.array(settings["intercepts"])
    )


def _fit_calibration(
    training_set: TrainingSet, features: Column, settings: dict[str, Any]
) -> list[list[float]]:
    """Fit a logistic regression on the SVM margins and return each class's coefficients followed by its intercept."""
    margins_df = training_set.rows.withColumn(
        "features", array_to_vector(on_matrix(_make_margin_fn(settings), features))
    )
    lr_model = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1 / training_set.size
    ).fit(margins_df)
    return np.column_stack(
        [lr_model.coefficientMatrix.toArray(), lr_model.interceptVector.toArray()]
    ).tolist()


class TierModel(Model):
    name = "svm_engagement_tier"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = NUMERIC_FEATURES,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "TierModel":
        """Learn ``label_engagement_tier`` from at most ``max_rows``, with all classes weighted equally.

        Counts such as followers span many orders of magnitude, so features are standardised on a log scale.
        """
        df = bounded_sample(df, "label_engagement_tier", max_rows)
        training_set = balanced(df, "label_engagement_tier")
        log_features = _log_transform_features(df, features)
        summary = Summarizer.metrics("mean", "std").summary(
            array_to_vector(log_features)
        )
        means, stds = (vector.toArray() for vector in df.agg(summary).first()[0])
        safe_stds = np.where(stds > MIN_SPREAD, stds, 1.0)
        # Exclude constant features from gamma: they add nothing to any distance, so they must not widen the kernel.
        gamma = 1 / max(np.count_nonzero(stds > MIN_SPREAD), 1)
        settings = {
            "model_type": "svm",
            "hyperparameters": {
                "C": C,
                "kernel": "rbf",
                "gamma": gamma,
                "landmarks": NUM_LANDMARKS,
                "loss": "hinge",
            },
            "feature_columns": list(features),
            "training_data_size": training_set.size,
            "classes": training_set.classes,
            "means": means.tolist(),
            "deviations": safe_stds.tolist(),
            "landmarks": (
                (_sample_landmarks(training_set, log_features) - means) / safe_stds
            ).tolist(),
        }
        if len(training_set.classes) == 1:
            constant_params = {
                "weights": [[0.0] * len(settings["landmarks"])],
                "intercepts": [1.0],
                "calibration": [[0.0, 0.0]],
            }
            return cls(settings | constant_params)
        settings |= _fit_one_vs_rest(training_set, log_features, settings)
        return cls(
            settings
            | {"calibration": _fit_calibration(training_set, log_features, settings)}
        )

    def margins(self, df: DataFrame) -> Column:
        """Return the one-vs-rest margin for each class, in the order of the ``classes`` setting."""
        return on_matrix(
            _make_margin_fn(self.settings),
            _log_transform_features(df, self.settings["feature_columns"]),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``engagement_tier``, ``engagement_confidence`` and ``p_<tier>`` (0 for tiers not seen in training)."""
        classes = self.settings["classes"]
        calibration = np.array(self.settings["calibration"])
        margin_fn = _make_margin_fn(self.settings)

        def predict_proba(features: np.ndarray) -> np.ndarray:
            logits = (
                np.einsum("ij,kj->ik", margin_fn(features), calibration[:, :-1])
                + calibration[:, -1]
            )
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return np.round(exp_logits / exp_logits.sum(axis=1, keepdims=True), 6)

        probabilities = on_matrix(
            predict_proba, _log_transform_features(df, self.settings["feature_columns"])
        )
        max_probability = array_max("shares")
        probability_by_tier = {
            tier: get("shares", index) for index, tier in enumerate(classes)
        }
        return df.withColumn("shares", probabilities).select(
            *df.columns,
            element_at(
                lit(classes), array_position("shares", max_probability).cast("int")
            ).alias("engagement_tier"),
            max_probability.alias("engagement_confidence"),
            *(
                probability_by_tier.get(tier, lit(0.0)).alias(f"p_{tier}")
                for tier in TIERS
            ),
        )
