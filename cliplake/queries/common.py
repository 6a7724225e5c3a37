"""Shared query helpers: default as-of dates, table access and scratch storage for job output."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from cliplake.models.shelf import ModelShelf
from cliplake.plans.warehouse import create_warehouse
from cliplake.session import create_scratch_folder
from cliplake.sources.store import StoreVersion, TableStore
from cliplake.sources.tables import TableFolder

DEFAULT_AS_OF_DATE = date(2026, 5, 24)
DEFAULT_AS_OF_TIME = datetime.combine(DEFAULT_AS_OF_DATE, time())


def select_columns(df: DataFrame, columns: str) -> DataFrame:
    """Select the columns named in a whitespace-separated string."""
    return df.selectExpr(*columns.split())


def open_tables(spark: SparkSession, data_dir: str) -> TableFolder | StoreVersion:
    """Open the latest version of the warehouse in ``data_dir``, or its Parquet files if it is not a warehouse."""
    current_version = TableStore(spark, data_dir).current()
    return current_version if current_version.number else TableFolder(spark, data_dir)


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, label))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch warehouse initialized from the tables in ``data_dir`` without copying their data."""
    store = create_scratch_store(spark, "warehouse")
    tables = open_tables(spark, data_dir)
    if isinstance(tables, TableFolder):
        return create_warehouse(store, tables)
    with store.change() as transaction:
        transaction.clone(tables)
    return store


def create_scratch_model_store(spark: SparkSession) -> ModelShelf:
    return ModelShelf(spark, create_scratch_folder(spark, "models"))
