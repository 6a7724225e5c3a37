"""Random forests trained as several concurrent sub-forests.

MLlib trains a forest in many passes, and in each pass every task shuffles the statistics of all active nodes, however
few rows it holds. Splitting a small training set into more tasks therefore adds work instead of distributing it. Trees
are independent, so training is parallelized over trees instead, and every tree of every sub-forest has an equal vote.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from cliplake.models.inputs import MAX_ROWS_PER_TASK, SEED, on_matrix
from cliplake.session import run_concurrently, create_scratch_folder, scratch_scope

# Target number of tasks per pass across all sub-forests. Each sub-forest holds its own binned copy of the rows.
TASKS_PER_PASS = 8

# MLlib's memory budget for the node statistics of one forest, divided among the sub-forests.
STATISTICS_MB = 256

# Per-task budget for binned rows, which each pass reads twice. They take four bytes per feature, even for sparse input.
BINNED_MB = 150


def _compute_min_tasks(size: int) -> int:
    return math.ceil(size / MAX_ROWS_PER_TASK)


def compute_forest_tasks(size: int, width: int, cores: int) -> int:
    """Return the tasks per pass for ``size`` rows of ``width`` features. An unsplit forest fills its last task wave."""
    required_tasks = max(
        _compute_min_tasks(size), math.ceil(4 * size * width / (BINNED_MB * 1e6))
    )
    return (
        required_tasks
        if 2 * required_tasks <= TASKS_PER_PASS
        else min(math.ceil(required_tasks / cores) * cores, 2 * required_tasks)
    )


@contextmanager
def cache_training_data(rows: DataFrame, size: int) -> Iterator[DataFrame]:
    """Coalesce ``size`` training rows into the fewest partitions that fit them, cached until the context exits."""
    cached = rows.coalesce(_compute_min_tasks(size)).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def strip_training_summary(model: Transformer) -> Transformer:
    """Return a copy of a fitted forest or linear SVM without its training summary.

    The summary references the session, which Spark can no longer serialize for a task once it has observed a metric.
    """
    return model.copy()


def fit_forest(
    rows: DataFrame, size: int, features_col: str, params: Mapping[str, Any]
) -> list[Transformer]:
    """Fit sub-forests with ``numTrees`` trees in total on ``size`` rows with ``label`` and ``weight`` columns."""
    num_trees = params["numTrees"]
    num_tasks = compute_forest_tasks(
        size,
        len(rows.first()[features_col]),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    num_subforests = min(max(TASKS_PER_PASS // num_tasks, 1), num_trees)
    partitioned = (
        rows if num_tasks == _compute_min_tasks(size) else rows.repartition(num_tasks)
    )

    def fit_subforest(index: int) -> Transformer:
        classifier = RandomForestClassifier(
            featuresCol=features_col,
            weightCol="weight",
            seed=SEED + 1000 * index,
            cacheNodeIds=True,
            maxMemoryInMB=STATISTICS_MB // num_subforests,
            **{**params, "numTrees": len(range(index, num_trees, num_subforests))},
        )
        model = strip_training_summary(classifier.fit(partitioned))
        return (
            model.setProbabilityCol(f"grove_{index}")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )

    return run_concurrently(
        rows.sparkSession,
        *(partial(fit_subforest, index) for index in range(num_subforests)),
    )


def predict_forest_probability(pipeline: PipelineModel, class_index: int) -> Column:
    """Return the probability of one class averaged over all trees, for rows already transformed by ``pipeline``."""
    subforests = [
        stage
        for stage in pipeline.stages
        if isinstance(stage, RandomForestClassificationModel)
    ]
    votes = sum(
        vector_to_array(col(subforest.getProbabilityCol()))[class_index]
        * subforest.getNumTrees
        for subforest in subforests
    )
    return votes / sum(subforest.getNumTrees for subforest in subforests)


def broadcast_flat_trees(
    spark: SparkSession,
    subforests: Sequence[RandomForestClassificationModel],
    class_index: int,
) -> Broadcast:
    """Flatten the sub-forests' trees into node-indexed arrays and broadcast them. Features must be continuous.

    Each tree holds its nodes' split features, thresholds, two children and probabilities of one class. A leaf is its
    own child.
    """

    def flatten_trees(
        subforest: RandomForestClassificationModel,
    ) -> list[tuple[np.ndarray, ...]]:
        path = f"{create_scratch_folder(spark, 'nodes')}/grove"
        subforest.write().session(spark).save(path)
        node_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        total_expr = "aggregate(impurityStats, 0D, (so_far, one) -> so_far + one)"
        nodes = node_data.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "if(leftChild < 0, id, leftChild) AS low",
            "if(rightChild < 0, id, rightChild) AS high",
            f"coalesce(try_divide(impurityStats[{class_index}], {total_expr}), 0D) AS share",
        )
        sorted_nodes = nodes.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        _, ids, features, thresholds, left, right, probabilities = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        node_arrays = (
            features,
            thresholds,
            np.column_stack([left, right]),
            probabilities,
        )
        roots = np.flatnonzero(ids == 0)
        return list(
            zip(*(np.split(array, roots[1:]) for array in node_arrays), strict=True)
        )

    with scratch_scope(spark):
        trees_by_subforest = run_concurrently(
            spark, *(partial(flatten_trees, subforest) for subforest in subforests)
        )
    return spark.sparkContext.broadcast(
        [tree for trees in trees_by_subforest for tree in trees]
    )


def predict_flat_probability(trees: Broadcast, features: Column) -> Column:
    """Compute :func:`predict_forest_probability` from :func:`broadcast_flat_trees` output, for short feature arrays.

    MLlib traverses all trees for each row, and every task first deserializes them node by node. Here a whole batch
    traverses one tree at a time, so that tree stays in the CPU cache however large the forest is.
    """

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        values = batch.ravel()
        row_offsets = np.arange(len(batch)) * batch.shape[1]
        votes = np.zeros(len(batch))
        for split_features, thresholds, children, probabilities in trees.value:
            node_ids = np.zeros(len(batch), np.intp)
            previous_ids = None
            while not np.array_equal(node_ids, previous_ids):
                goes_right = values.take(
                    row_offsets + split_features.take(node_ids)
                ) > thresholds.take(node_ids)
                node_ids, previous_ids = (
                    children.take(2 * node_ids + goes_right).astype(np.intp),
                    node_ids,
                )
            votes += probabilities.take(node_ids)
        return votes[:, None] / len(trees.value)

    return get(on_matrix(predict_batch, features), 0)
