"""Jobs that export datasets for model training and other tools.

Exports are written as plain Parquet or CSV directly in the given folder. A previous export by the same application
is replaced only after the new one is complete. The library never deletes files that it did not create, so it rejects
a folder that contains any other file. Scheduled jobs should therefore write to a :func:`new_timestamped_folder` under
a fixed root path, and consumers should locate it with :func:`find_latest_export`.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cliplake.plans import views
from cliplake.session import materialize
from cliplake.sources.files import Folder
from cliplake.sources.store import CSV, PARQUET, FileFormat
from cliplake.sources.tables import Tables

CATEGORY_DATASET_SCHEMA = "video_id string, combined_text string, core_category string"


class EmptyExportError(ValueError):
    """Raised when no rows qualify for an export that must not be empty."""


def new_timestamped_folder(root: str) -> str:
    """Return a subfolder path for a new export, named with the current UTC time so exports sort chronologically."""
    return f"{root.rstrip('/')}/exported={datetime.now(UTC):%Y-%m-%dT%H%M%S.%f}"


def find_latest_export(spark: SparkSession, root: str) -> str:
    """Return the path of the latest complete timestamped export, skipping failed and in-progress ones."""
    folder = Folder(spark, root)
    for name in reversed(folder.names()):
        if name.startswith("exported=") and folder.has(f"{name}/_SUCCESS"):
            return f"{folder.path}/{name}"
    raise FileNotFoundError(f"{folder.path} holds no complete export")


def _write_export(df: DataFrame, path: str, file_format: FileFormat) -> None:
    folder = Folder(df.sparkSession, path)
    existing_files = set(folder.names())
    if not all(map(folder.is_own, existing_files)):
        raise FileExistsError(
            f"{folder.path} holds files that this application did not write"
        )
    df.write.save(folder.path, file_format.name, "append", **file_format.options)
    for name in folder.names():
        if name in existing_files:
            folder.release(name)
        elif name.startswith("part-"):
            folder.note_own(name)


def export_features(tables: Tables, as_of: datetime, path: str) -> DataFrame:
    """Write the full feature view as Parquet, and return a DataFrame over the exported files."""
    view = views.feature_view(tables, as_of)
    _write_export(view, path, PARQUET)
    return view.sparkSession.read.schema(view.schema).parquet(path)


def export_category_dataset(tables: Tables, path: str) -> DataFrame:
    """Write the rule-tagged live videos as UTF-8 CSV with a header, and return a DataFrame over the exported files."""
    dataset = materialize(views.category_dataset(tables), "category-dataset")
    if dataset.isEmpty():
        raise EmptyExportError("no live video has a rule-based category")
    _write_export(dataset, path, CSV)
    return read_category_dataset(dataset.sparkSession, path)


def read_category_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported CSV with its declared schema. The export has no nulls, so parsed nulls become empty strings."""
    return spark.read.load(
        path, CSV.name, CATEGORY_DATASET_SCHEMA, **CSV.options
    ).fillna("")
