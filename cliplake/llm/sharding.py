"""Size-balanced sharding with longest-processing-time scheduling (Graham, 1969).

Groups are assigned in descending size order, each to the currently least-loaded shard. Groups of equal size are
interchangeable, so the heap only needs a histogram of group sizes. That histogram has fewer than
``sqrt(2 * total size)`` rows, because the distinct sizes sum to at most the total. Groups are never collected to
the driver, yet the shard loads exactly match those of the sequential algorithm.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, lit

from cliplake.llm.frames import unwrap_columns, wrap_columns
from cliplake.operators.ranking import with_prefix_sum
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize
from cliplake.sources.tables import create_local_table


def allocate_largest_first(
    histogram: Iterable[tuple[int, int]], shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield each size in a (size, group count) histogram, largest first, with its number of groups per shard.

    Shards whose loads differ by less than one group are filled round-robin, so whole rounds are allocated in bulk.
    Groups of size 0 are distributed evenly.
    """
    heap = [(0, shard) for shard in range(shards)]
    for size, remaining in sorted(histogram, reverse=True):
        shard_counts = Counter()
        while remaining:
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and len(least_loaded) < remaining
                and (heap[0][0] < least_loaded[0][0] + size or size == 0)
            ):
                least_loaded.append(heapq.heappop(heap))
            rounds = remaining // len(least_loaded)
            if heap and size:
                rounds = max(1, min(rounds, (heap[0][0] - least_loaded[-1][0]) // size))
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + rounds * size, shard))
                shard_counts[shard] += rounds
            remaining -= rounds * len(least_loaded)
        yield size, shard_counts


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Map each ``group`` to a ``shard`` by looking up its rank among equal-sized groups in that size's allocation."""
    histogram = groups.groupBy("size").count().collect()
    allocations = allocate_largest_first(histogram, shards)
    plan_rows = [
        (size, list(counts), list(accumulate(counts.values())))
        for size, counts in allocations
    ]
    plan = create_local_table(
        groups.sparkSession, plan_rows, "size long, takers array<int>, ends array<long>"
    )
    ranked = with_prefix_sum(groups, ["size"], ["group"], lit(1), "rank")
    joined = skew_aware_join(
        ranked, plan, "size", spread_by=["rank"], skewed_like=groups
    )
    return joined.select(
        "group", expr("takers[size(filter(ends, end -> end <= rank))]").alias("shard")
    )


def assign_shards(
    df: DataFrame, shards: int, *, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add a ``shard`` from 0 to ``shards`` - 1 and a ``slot``, the zero-based row number in the shard by ``order``.

    Rows with the same ``group`` share a shard; null is treated as a regular group. The largest shard is at most 4/3
    of its size in an optimal assignment. A null or negative ``size`` counts as 0. Equal-sized groups are assigned in
    group key order, so the result is deterministic. Duplicate rows get distinct slots, and a null ``order`` sorts
    first. All columns of ``df`` are shuffled, so select only those you need; existing ``shard`` or ``slot`` columns
    are replaced. An empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    items = wrap_columns(
        df, group=array(group), size=greatest(size.cast("long"), lit(0)), order=order
    )
    items = materialize(items, "items")
    groups = materialize(
        items.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    group_shards = materialize(_assign_groups_to_shards(groups, shards), "homes")
    assigned = skew_aware_join(
        items, group_shards, "group", spread_by=["order"]
    ).select("row", "shard", "order", "group")
    return unwrap_columns(
        with_prefix_sum(assigned, ["shard"], ["order", "group"], lit(1), "slot"),
        "shard",
        "slot",
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Reading a shard's files in name order gives slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
