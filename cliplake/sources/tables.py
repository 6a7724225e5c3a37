"""Named input tables."""

from collections.abc import Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from cliplake import schemas
from cliplake.sources.files import Folder


class Tables(Protocol):
    """Interface for looking up tables by name, such as a :class:`TableFolder`, a table store or a plain dict."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


class TableFolder:
    """A read-only folder with one ``<name>.parquet`` file or dataset for each table in :mod:`cliplake.schemas`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return name in schemas.TABLES and self._folder.has(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.location(name))


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it needs no Python worker and has a known size."""
    struct_type = create_empty_table(spark, schema).schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
