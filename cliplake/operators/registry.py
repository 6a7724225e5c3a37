"""The model registry: an SCD Type 2 history in which each new entry supersedes the model's previous one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lead, struct, when

METRIC_COLUMNS = (
    "accuracy_score",
    "precision_score",
    "recall_score",
    "f1_score",
    "silhouette_score",
    "rouge_score",
)

_ENTRY_SCHEMA = f"""struct<
    model_name string, model_type string, version string, artifact_path string, artifact_size_bytes bigint,
    training_data_size bigint, hyperparameters string, feature_columns array<string>,
    metrics struct<{", ".join(f"{metric} double" for metric in METRIC_COLUMNS)}>>"""

_STATUS_COLUMNS = ("deprecated_at", "is_active")


def parse_manifest_entries(elements_df: DataFrame) -> DataFrame:
    """Parse manifest elements into one row per named model entry, using the file's landing time as ``deployed_at``."""
    return (
        elements_df.withColumn("entry", col("element").try_cast(_ENTRY_SCHEMA))
        .select("path", "position", "entry.*", col("landed_at").alias("deployed_at"))
        .select("*", "metrics.*")
        .drop("metrics")
        .filter(isnotnull("model_name"))
    )


def with_status(entries_df: DataFrame) -> DataFrame:
    """Add ``deprecated_at``, the deployment time of the model's next entry, and flag its latest entry as ``is_active``.

    Entries are ordered by time, path and position. Only the last entry per timestamp needs a lookahead, which checks
    the same day and then the model's next deployment day, so no window partition contains a model's full history.
    """
    deployments_df = (
        entries_df.groupBy("model_name", "deployed_at")
        .agg(F.max(struct("path", "position")).alias("last"))
        .withColumn("day", col("deployed_at").cast("date"))
    )
    next_days_df = (
        deployments_df.groupBy("model_name", "day")
        .agg(F.min("deployed_at").alias("opens"))
        .withColumn(
            "next_day_opens",
            lead("opens").over(Window.partitionBy("model_name").orderBy("day")),
        )
    )
    next_same_day = lead("deployed_at").over(
        Window.partitionBy("model_name", "day").orderBy("deployed_at")
    )
    successors_df = deployments_df.join(next_days_df, ["model_name", "day"]).select(
        "last.*",
        struct(coalesce(next_same_day, "next_day_opens").alias("at")).alias(
            "successor"
        ),
    )
    deprecated_at = when(isnull("successor"), col("deployed_at")).otherwise(
        col("successor.at")
    )
    return (
        entries_df.join(successors_df, ["path", "position"], "left")
        .withColumns(
            {
                "deprecated_at": deprecated_at,
                "is_active": isnull(deprecated_at).cast("int"),
            }
        )
        .drop("successor")
    )


def register_entries(
    registry_df: DataFrame | None,
    entries_df: DataFrame,
    dedup_keys: tuple[str, ...] = ("path",),
) -> DataFrame:
    """Return the registry with new entries appended, skipping any that match an existing entry on ``dedup_keys``."""
    if registry_df is None:
        return with_status(entries_df)
    new_entries_df = entries_df.join(
        registry_df.select(*dedup_keys).distinct(), list(dedup_keys), "anti"
    )
    return with_status(registry_df.drop(*_STATUS_COLUMNS).unionByName(new_entries_df))
