"""Helpers for running this package's NumPy code in Spark tasks."""

import ctypes
import io
import math
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from cliplake.llm.arrays import slices
from cliplake.session import get_shared_folder
from cliplake.sources.files import Folder

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Ship this package to the executors once, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_name = f"{package_dir.name}-tasks.zip"
    if not package_dir.is_dir() or any(
        path.endswith(archive_name) for path in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    # Avoid scratch space, which may be cleaned up when a scope exits: executors that start later also need the archive.
    spark = SparkSession.active()
    folder = Folder(spark, get_shared_folder(spark)).make_temporary(
        f"code-{uuid.uuid4().hex}"
    )
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{archive_name}")
    with closing(
        path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    ) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(path.toString())


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise a worker stays at its peak usage while idle between stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def compute_num_partitions(
    spark: SparkSession, num_items: float, max_per_task: int
) -> int:
    """Return the session's shuffle partition count, increased if a task would exceed ``max_per_task`` items."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_items / max_per_task),
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. A whole group is loaded into memory, so the caller must bound its size."""
    _ship_library(df.sparkSession.sparkContext)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to one column as an Arrow UDF returning ``return_type``. No other column leaves the JVM."""
    _ship_library(spark.sparkContext)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        results = func(values)
        release_memory()
        return results

    return arrow_udf(apply_to_batch, return_type)(column)


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column in slices of about one megabyte."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[part]) for part in slices(texts)])

    return map_column(spark, apply_to_slices, sanitize_text(), return_type)


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced. Spark tolerates them, but Python does not."""
    return make_valid_utf8(col("text").cast("string"))


def sum_to_vector(
    df: DataFrame,
    increments_fn: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
    size: int,
) -> np.ndarray:
    """Sum all rows into a vector of length ``size``. ``increments_fn`` yields (indices, increments) for each batch.

    Each task emits one row per nonzero partial sum, and at most ``size`` rows are collected to the driver.
    """

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(size)
        for batch in batches:
            for indices, increments in increments_fn(batch):
                np.add.at(sums, indices, increments.astype(np.float64, copy=False))
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": sums[nonzero_indices]}
        )

    sparse_totals = (
        map_batches(df, sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    totals = np.zeros(size)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return totals
