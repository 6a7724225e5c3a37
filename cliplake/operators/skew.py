"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
downstream reuses its partitioning. Joins that follow or precede an aggregation do not qualify, so they are salted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from cliplake.session import materialize

# Keys are counted by hash bucket, so detecting hot keys takes only a single-column scan and a small shuffle.
NUM_BUCKETS = 2**14

# Upper bound on the number of equal-sized splits that a table is divided into when computing salt counts.
MAX_SALTS = 1000

# Hot-bucket salt counts, keyed by query plan. A stale entry can unbalance a join but never changes its result.
_salt_cache: dict[tuple[int, int, int], dict[int, int]] = {}
_MAX_CACHED_PLANS = 256


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the inputs to ``rows``, before any pruning."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a result reduced from large inputs before it is reused or joined. Small inputs stay lazy.

    Otherwise each consumer would execute its own, differently pruned copy of the plan. Materializing also gives Spark
    the actual size, so it does not shuffle the other side of a join when it could have broadcast this one.
    """
    return rows if is_broadcastable(rows) else materialize(rows, "reused")


def _bucket(key: str) -> Column:
    # Cast to string so that matching int and bigint join keys hash to the same bucket.
    return pmod(F.hash(col(key).cast("string")), lit(NUM_BUCKETS))


def compute_salt_counts(rows: DataFrame, key: str) -> dict[int, int]:
    """Return the salt count for each hash bucket of ``key`` that exceeds the target size of half a shuffle partition.

    There are fewer than ``MAX_SALTS`` such buckets, and none for a small input. Results are cached, so the same
    input and key are counted only once across all joins in a job.
    """
    if is_broadcastable(rows):
        return {}
    num_splits = min(
        2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    bucket_counts_df = rows.groupBy(_bucket(key)).count()
    cache_key = bucket_counts_df.semanticHash(), estimate_input_bytes(rows), num_splits
    salts = _salt_cache.get(cache_key)
    if salts is None:
        counts = dict(bucket_counts_df.collect())
        target_size = sum(counts.values()) / num_splits
        salts = {
            bucket: math.ceil(size / target_size)
            for bucket, size in counts.items()
            if size > max(target_size, 1)
        }
        if len(_salt_cache) >= _MAX_CACHED_PLANS:
            _salt_cache.clear()
        _salt_cache[cache_key] = salts
    return salts


def _num_salts_for_key(key: str, salts: Mapping[int, int]) -> Column:
    entries = ", ".join(f"{bucket}, {count}" for bucket, count in sorted(salts.items()))
    return (
        coalesce(try_element_at(expr(f"map({entries})"), _bucket(key)), lit(1))
        if salts
        else lit(1)
    )


def _assign_salt(num_salts: Column, spread_by: Sequence[str]) -> Column:
    """Derive the salt from a hash rather than a random number, so task retries are deterministic."""
    return pmod(xxhash64(*spread_by), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: Mapping[int, int],
) -> DataFrame:
    """Join on ``keys``, salting ``rows`` in each hot bucket of the first key according to its count in ``salts``.

    The salt is a hash of the ``spread_by`` columns, and only the hot-bucket rows of ``other`` are replicated.
    ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if not salts:
        return rows.join(other, list(keys), how)
    num_salts = _num_salts_for_key(keys[0], salts)
    salted_df = rows.withColumn("_salt", _assign_salt(num_salts, spread_by))
    replicated_df = other.withColumn("_salt", _explode_salts(num_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the first column of ``on``, with ``other``.

    If ``other`` is small, Spark broadcasts it and no salting is needed. Otherwise hot keys are detected and salted.
    Pass ``skewed_like`` to detect them from a DataFrame that has the same hot keys but is cheaper to compute.
    """
    keys = [on] if isinstance(on, str) else on
    salts = (
        {}
        if is_broadcastable(other)
        else compute_salt_counts(rows if skewed_like is None else skewed_like, keys[0])
    )
    return salted_join(rows, other, keys, how, spread_by=spread_by, salts=salts)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may be skewed on either or both sides.

    Each side is salted by its own id and replicated across the other's salts, splitting a hot key's output into a grid.
    """
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, key)
    num_left_salts = _num_salts_for_key(key, compute_salt_counts(left, key))
    num_right_salts = _num_salts_for_key(key, compute_salt_counts(right, key))
    salted_left_df = left.withColumn(
        "_row", _assign_salt(num_left_salts, [left_id])
    ).withColumn("_column", _explode_salts(num_right_salts))
    salted_right_df = right.withColumn(
        "_column", _assign_salt(num_right_salts, [right_id])
    ).withColumn("_row", _explode_salts(num_left_salts))
    return salted_left_df.join(salted_right_df, [key, "_row", "_column"]).drop(
        "_row", "_column"
    )
