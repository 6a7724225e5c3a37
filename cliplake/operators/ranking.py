"""Skew-resistant ranking, prefix sums and top-N per group that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    named_struct,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from cliplake.session import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the first row per key. With partial aggregation, each task shuffles one row per key."""
    first_row = min_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("chosen")).select(*keys, "chosen.*")


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the last row per key. With partial aggregation, each task shuffles one row per key."""
    last_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("chosen")).select(*keys, "chosen.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``rank_position``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_position", rank).filter(col("rank_position") <= limit)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank_position``. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank_position", row_number().over(Window.orderBy(*order_by)))
    )


def collect_in_rank_order(value: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``rank_position``. Use only on small groups, after a limit."""
    entry = named_struct(lit("rank"), "rank_position", lit("value"), value)
    return sort_array(collect_list(entry))["value"]


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each key. An amount of 1 gives a 0-based rank.

    A window partitioned by key would send a whole key to one task, so the rows are range-partitioned instead. Only a
    partition's first key can continue from an earlier partition, so at most one offset per partition is broadcast.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumns(
        {"_range": spark_partition_id(), "_amount": amount}
    )
    partitioned_df = materialize(partitioned_df, "ranges").withColumn(
        "_key", struct(lit(0), *keys)
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("_amount").over(window), lit(0))

    totals_df = partitioned_df.groupBy("_key", "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = totals_df.select(
        "_key", "_range", sum_preceding(["_key"], ["_range"]).alias("_carried")
    ).filter("_carried != 0")
    local_sums_df = partitioned_df.repartitionById(num_partitions, "_range").withColumn(
        output_col, sum_preceding(["_range", *keys], order_by)
    )
    joined_df = local_sums_df.join(broadcast(offsets_df), ["_key", "_range"], "left")
    return joined_df.select(
        *df.columns, (col(output_col) + coalesce("_carried", lit(0))).alias(output_col)
    )
