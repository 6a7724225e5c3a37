"""Test that a random forest trained as several sub-forests behaves as a single model."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, spark_partition_id
from cliplake.models.forests import (
    cache_training_data,
    fit_forest,
    predict_forest_probability,
    compute_forest_tasks,
)
from cliplake.models.viral import ViralModel
from cliplake.plans.buckets import Buckets
from cliplake.session import run_concurrently


def test_subforests_contain_all_trees_with_equal_weight(spark):
    features = array_to_vector(expr("array(sin(id), cos(3 * id))")).alias("features")
    label = expr("double(sin(id) + hash(id) / pow(2, 31) > 0)").alias("label")
    train_df = spark.range(200).select(features, label, lit(1.0).alias("weight"))
    with cache_training_data(train_df, 200) as cached_df:
        forest = PipelineModel(
            fit_forest(cached_df, 200, "features", {"numTrees": 19, "maxDepth": 3})
        )
    trees = [tree for subforest in forest.stages for tree in subforest.trees]
    assert (
        len(forest.stages) > 1
        and len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 19
    )
    for vector, probability in (
        forest.transform(train_df)
        .select("features", predict_forest_probability(forest, 1))
        .take(3)
    ):
        assert probability == pytest.approx(
            np.mean([tree.predictProbability(vector)[1] for tree in trees])
        )


def test_fits_all_wide_rows_with_bounded_partition_size(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    partition_sizes = []

    def spy_fit(estimator, df):
        partition_sizes.append(
            [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    terms_df = spark.range(20_000).selectExpr(
        "array(id % 2) AS terms", "double(id % 2) AS label", "1D AS weight"
    )
    train_df = HashingTF(
        numFeatures=2500, inputCol="terms", outputCol="features"
    ).transform(terms_df)
    with cache_training_data(train_df, 20_000) as cached_df:
        fit_forest(cached_df, 20_000, "features", {"numTrees": 1, "maxDepth": 1})
    assert (
        sum(partition_sizes[0]) == 20_000
        and max(partition_sizes[0]) * 2500 * 4 <= 150e6
    )


@pytest.mark.parametrize("size", [1, 50_000, 500_000, 50_000_000])
@pytest.mark.parametrize("cores", [1, 12, 1000])
def test_binned_data_per_task_is_bounded_for_any_training_set_size(size, cores):
    assert size / compute_forest_tasks(size, 2500, cores) * 2500 * 4 <= 150e6


def test_vectorized_virality_scores_match_mllib(spark):
    label = "int(sin(id % 7) + hash(id) / pow(2, 31) > 0.5) AS label_is_viral"
    train_df = spark.range(300).selectExpr(
        "string(id) AS video_id", "id % 7 AS x", "id % 11 AS y", label
    )
    model = ViralModel.fit(train_df, ["x", "y"])
    # Half-integer feature values fall exactly on the split thresholds.
    scored_df = model.score(
        spark.range(500).selectExpr("id % 17 / 2 - 1 AS x", "id % 25 / 2 - 1 AS y")
    )
    assert (
        "ArrowEvalPython" in scored_df._jdf.queryExecution().executedPlan().toString()
    )
    comparison_df = model.pipeline.transform(
        scored_df.withColumn("features", array_to_vector(array("x", "y")))
    )
    actual, expected = np.array(
        comparison_df.select(
            "viral_probability", predict_forest_probability(model.pipeline, 1)
        ).collect()
    ).T
    assert len(set(actual)) > 20 and np.array_equal(actual, expected.round(6))


def test_forest_scoring_works_after_table_load_in_same_session(spark, store):
    with store.change() as transaction:
        assert Buckets(transaction, "creators").replace(
            spark.range(3).toDF("influencer_id"), F.count("*")
        ) == [3]
    train_df = spark.range(40).selectExpr("double(id % 2) AS label", "1D AS weight")
    train_df = train_df.withColumn("features", array_to_vector(array("label")))
    forest = PipelineModel(
        fit_forest(train_df, 40, "features", {"numTrees": 2, "maxDepth": 1})
    )
    assert (
        forest.transform(train_df)
        .filter(predict_forest_probability(forest, 1) == col("label"))
        .count()
        == 40
    )
