"""Virality classifier: a random forest trained on the numeric features."""

from collections.abc import Sequence
from functools import cached_property

from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cliplake.models.forests import (
    cache_training_data,
    fit_forest,
    predict_flat_probability,
    broadcast_flat_trees,
)
from cliplake.models.inputs import (
    MAX_TRAINING_ROWS,
    NUMERIC_FEATURES,
    balanced,
    feature_array,
)
from cliplake.models.shelf import Model
from cliplake.models.split import bounded_sample

FOREST_PARAMS = {"numTrees": 200, "maxDepth": 12, "minInstancesPerNode": 2}


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(feature_array(df, features)))


class ViralModel(Model):
    name = "rf_viral_prediction"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = NUMERIC_FEATURES,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "ViralModel":
        """Train on at most ``max_rows`` rows to predict ``label_is_viral``, using balanced class weights."""
        training_set = balanced(
            bounded_sample(df, "label_is_viral", max_rows), "label_is_viral"
        )
        train_df = _with_feature_vector(training_set.rows, features).select(
            "features", "label", "weight"
        )
        with cache_training_data(train_df, training_set.size) as cached_df:
            sub_forests = fit_forest(
                cached_df, training_set.size, "features", FOREST_PARAMS
            )
        settings = {
            "model_type": "random_forest",
            "hyperparameters": FOREST_PARAMS,
            "feature_columns": list(features),
            "training_data_size": training_set.size,
            "classes": training_set.classes,
        }
        return cls(settings, PipelineModel(sub_forests))

    @cached_property
    def _trees(self) -> Broadcast:
        return broadcast_flat_trees(
            SparkSession.active(),
            self.pipeline.stages,
            self.settings["classes"].index(1),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``viral_probability`` and ``viral_prediction``."""
        features = feature_array(df, self.settings["feature_columns"])
        probability = (
            predict_flat_probability(self._trees, features)
            if 1 in self.settings["classes"]
            else lit(0.0)
        )
        scored_df = df.select(
            *df.columns, F.round(probability, 6).alias("viral_probability")
        )
        return scored_df.withColumn(
            "viral_prediction", (col("viral_probability") > 0.5).cast("int")
        )
