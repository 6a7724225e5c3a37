"""DataFrame helpers shared by several operators. None of them uses Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    md5,
    sequence,
    struct,
    unhex,
)


def wrap_columns(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``helper_columns`` next to it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items())
    )


def unwrap_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace any fields of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the ``text`` column, for use where only equality matters."""
    return unhex(md5(col("text").cast("string")))


def replicate_to_tiles(
    df: DataFrame, block: Column, num_paired_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with blocks 0 to ``num_paired_blocks`` - 1.

    Adds a ``block`` column, and the tile's two block ids as ``low`` and ``high``.
    """
    replicated = df.withColumn("block", block).withColumn(
        "high", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    return replicated.withColumns(
        {"low": least("block", "high"), "high": greatest("block", "high")}
    )
