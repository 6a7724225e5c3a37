"""Content clustering with k-means over scaled numeric features and caption terms."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, get

from cliplake.models.inputs import (
    NUMERIC_FEATURES,
    SEED,
    feature_array,
    on_vectors,
    spread_for_models,
)
from cliplake.models.shelf import Model
from cliplake.models.terms import fit_tf_idf, with_terms
from cliplake.operators.predictions import cluster_label

NUM_CLUSTERS = 5
VOCABULARY_SIZE = 500

# K-means occasionally ends with an empty cluster. Restarting with a new seed and more initialization steps fixes it.
NUM_RESTARTS = 5


def _prepare_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_terms(df, "nlp_text").withColumn(
        "numbers", array_to_vector(feature_array(df, features))
    )


def _fit_kmeans(vectors: DataFrame) -> tuple[KMeansModel, list[Row]]:
    """Fit k-means and return the model with the count, mean and variance of each cluster's members."""
    moments = (
        Summarizer.metrics("count", "mean", "variance")
        .summary(col("vector"))
        .alias("members")
    )
    for attempt in range(NUM_RESTARTS):
        init_params = {"seed": SEED + attempt, "initSteps": 2 + attempt}
        model = KMeans(
            featuresCol="vector",
            predictionCol="cluster_id",
            k=NUM_CLUSTERS,
            **init_params,
        ).fit(vectors)
        cluster_stats = (
            model.transform(vectors)
            .groupBy("cluster_id")
            .agg(moments)
            .select("cluster_id", "members.*")
            .collect()
        )
        if len(cluster_stats) == NUM_CLUSTERS:
            break
    return model, cluster_stats


class ClusterModel(Model):
    name = "kmeans_content_cluster"

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> "ClusterModel":
        row_count = df.count()
        if not row_count:
            raise ValueError("clustering needs at least one video")
        prepared = _prepare_features(spread_for_models(df, row_count), features)
        stages = [
            *fit_tf_idf(prepared, VOCABULARY_SIZE),
            StandardScaler(inputCol="numbers", outputCol="scaled").fit(prepared),
            VectorAssembler(inputCols=["scaled", "tf_idf"], outputCol="vector"),
        ]
        vectors = PipelineModel(stages).transform(prepared).select("vector").persist()
        try:
            kmeans_model, cluster_stats = _fit_kmeans(vectors)
        finally:
            vectors.unpersist()
        settings = {
            "model_type": "kmeans",
            "hyperparameters": {
                "clusters": NUM_CLUSTERS,
                "vocabulary_size": VOCABULARY_SIZE,
            },
            "feature_columns": list(features),
            "training_data_size": row_count,
            "clusters": [
                {
                    "id": cluster.cluster_id,
                    "size": cluster["count"],
                    "mean": cluster.mean.toArray().tolist(),
                    "scatter": float(cluster.variance.toArray().sum())
                    * (1 - 1 / cluster["count"]),
                }
                for cluster in cluster_stats
            ],
        }
        return cls(settings, PipelineModel([*stages, kmeans_model]))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_id``, ``cluster_label`` and three goodness-of-fit metrics.

        ``distance`` is measured to the cluster centroid, and ``baseline_distance`` to the mean of all training videos.
        ``silhouette`` is exact for a training video under squared Euclidean distance, and needs no pairwise distances:
        the mean squared distance to a cluster's members is the squared distance to their mean plus their scatter.
        """
        centroids = np.array(self.pipeline.stages[-1].clusterCenters())
        ids, sizes, means, scatters = (
            np.array([cluster[name] for cluster in self.settings["clusters"]])
            for name in ("id", "size", "mean", "scatter")
        )
        overall_mean = sizes @ means / sizes.sum()

        def compute_metrics(
            assigned_ids: np.ndarray, vectors: np.ndarray
        ) -> np.ndarray:
            def squared_distance(points: np.ndarray) -> np.ndarray:
                deltas = vectors - points
                return np.einsum("ij,ij->i", deltas, deltas)

            mean_sq_distances = (
                np.column_stack([squared_distance(mean) for mean in means]) + scatters
            )
            is_own_cluster = assigned_ids[:, None] == ids
            cluster_size = is_own_cluster @ sizes
            intra_dist = (
                (mean_sq_distances * is_own_cluster).sum(axis=1)
                * cluster_size
                / np.maximum(cluster_size - 1, 1)
            )
            nearest_dist = np.where(is_own_cluster, np.inf, mean_sq_distances).min(
                axis=1
            )
            is_defined = (cluster_size > 1) & np.isfinite(nearest_dist)
            silhouette = np.divide(
                nearest_dist - intra_dist,
                np.maximum(nearest_dist, intra_dist),
                np.zeros(len(intra_dist)),
                where=is_defined,
            )
            distances = np.sqrt(
                [
                    squared_distance(centroids[assigned_ids]),
                    squared_distance(overall_mean),
                ]
            )
            return np.column_stack([*distances, silhouette])

        assignments = self.pipeline.transform(
            _prepare_features(df, self.settings["feature_columns"])
        )
        metrics = on_vectors(
            compute_metrics, col("cluster_id"), col("vector"), centroids.shape[1]
        )
        metric_names = ("distance", "baseline_distance", "silhouette")
        return assignments.withColumn("measures", metrics).select(
            *df.columns,
            "cluster_id",
            cluster_label(),
            *(
                get("measures", index).alias(name)
                for index, name in enumerate(metric_names)
            ),
        )


def build_silhouette_report(assignments: DataFrame) -> DataFrame:
    """Return ``video_count`` and mean ``silhouette_score`` per ``cluster_label``, plus an ``all`` rollup row."""
    return (
        assignments.rollup("cluster_label")
        .agg(
            count("*").alias("video_count"), avg("silhouette").alias("silhouette_score")
        )
        .fillna("all", "cluster_label")
    )
