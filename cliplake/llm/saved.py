"""Persist a fitted model's arrays as a small Parquet table, so it can be fitted once and reused on other corpora.

Each row stores one named array in NumPy's ``.npy`` format. Pickling is disabled, so loading cannot execute code.
"""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from cliplake.sources.tables import create_local_table

ARRAYS_SCHEMA = "model string, name string, content binary"


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(
    spark: SparkSession, path: str, model_type: str, **arrays: ArrayLike
) -> None:
    """Write the named arrays, tagged with ``model_type``. Fails if ``path`` already contains a model."""
    rows = [
        (model_type, name, _serialize_array(values)) for name, values in arrays.items()
    ]
    create_local_table(spark, rows, ARRAYS_SCHEMA).write.parquet(f"{path}/arrays")


def load_arrays(
    spark: SparkSession, path: str, model_type: str
) -> dict[str, np.ndarray]:
    rows = spark.read.schema(ARRAYS_SCHEMA).parquet(f"{path}/arrays").collect()
    if {row.model for row in rows} != {model_type}:
        raise ValueError(f"{path} holds no {model_type} model")
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }
