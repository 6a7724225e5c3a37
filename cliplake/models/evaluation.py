"""Classifier precision, recall and F1, computed from the confusion matrix."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, when

from cliplake.functions.numbers import coalesce_zero, safe_divide

COUNT_COLUMNS = ("support", "predicted", "correct")
SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def build_classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row of scope ``class`` per actual or predicted class, and one overall row of scope ``weighted``.

    The weighted scores are support-weighted averages of the per-class scores, so weighted recall equals accuracy.
    """
    class_cols = (col(name).cast("string") for name in (label_col, prediction_col))
    confusion = df.groupBy(*class_cols).count().toDF("truth", "prediction", "count")
    is_actual = col("category") == col("truth")
    is_predicted = col("category") == col("prediction")
    conditions = dict(
        zip(
            COUNT_COLUMNS,
            (is_actual, is_predicted, is_actual & is_predicted),
            strict=True,
        )
    )
    support, predicted, correct = map(col, COUNT_COLUMNS)
    scores = (
        safe_divide(correct, predicted),
        safe_divide(correct, support),
        safe_divide(correct * 2, support + predicted),
    )
    per_class = (
        confusion.withColumn(
            "category", explode(array_distinct(array("truth", "prediction")))
        )
        .groupBy(lit("class").alias("scope"), "category")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumns(dict(zip(SCORE_COLUMNS, scores, strict=True)))
    )
    weighted = per_class.agg(
        lit("weighted").alias("scope"),
        lit("all").alias("category"),
        *(coalesce_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
        *(
            safe_divide(F.sum(col(name) * support), F.sum(support)).alias(name)
            for name in SCORE_COLUMNS
        ),
    )
    return per_class.unionByName(weighted)


def extract_manifest_metrics(
    report: list[Row], of_class: str | None = None
) -> dict[str, float]:
    """Return the accuracy from a collected report, with its weighted scores or, if given, those of ``of_class``."""
    overall = next(row for row in report if row.scope == "weighted")
    by_class = {row.category: row for row in report if row.scope == "class"}
    scores = (
        overall
        if of_class is None
        else by_class.get(of_class, dict.fromkeys(SCORE_COLUMNS, 0.0))
    )
    return {
        "accuracy_score": overall.recall_score,
        **{name: scores[name] for name in SCORE_COLUMNS},
    }
