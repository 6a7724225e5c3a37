"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and candidates into shards, and each (block, shard) pair forms a tile. Each tile
multiplies its two matrices and keeps the top ``k`` per query. A tree aggregation merges those lists, so no task holds
more than ``fan_in`` lists per query. Nothing is broadcast, so the query set can be as large as the candidate set.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from cliplake.llm.arrays import lengths_to_offsets, concat_ranges
from cliplake.llm.tasks import map_groups
from cliplake.llm.vectors import is_finite, to_matrix
from cliplake.session import materialize

_MAX_SCORES_PER_CHUNK = 2**20
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to the long range, or null unless all are finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _compute_exact_inner_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    candidates_f64: np.ndarray,
    max_abs: float,
) -> np.ndarray:
    """Multiply in float64, which is exact below 2 ** 53. The rare products that may exceed it use Python integers."""
    queries_f64 = queries.astype(np.float64)
    products = queries_f64 @ candidates_f64.T
    if np.abs(queries_f64).sum(axis=1).max() * max_abs < 2**52:
        return products.astype(np.int64)
    maybe_inexact = np.abs(queries_f64) @ np.abs(candidates_f64).T >= 2**52
    scores = np.where(maybe_inexact, 0, products).astype(np.int64)
    for row, columns in enumerate(map(np.flatnonzero, maybe_inexact)):
        exact_scores = candidates[columns].astype(object) @ queries[row].astype(object)
        scores[row, columns] = [
            min(max(score, _INT64_INFO.min), _INT64_INFO.max) for score in exact_scores
        ]
    return scores


def _select_top_k(
    scores: np.ndarray, is_self_match: np.ndarray, candidate_ids: np.ndarray, k: int
) -> pa.Array:
    """Return each row's top ``k`` columns by partial selection. Columns are in id order, so ties go to the lower id."""
    scores[is_self_match] = _INT64_INFO.min
    kth = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, kth, axis=1)[:, [kth]]) & ~is_self_match
    )
    # Bitwise NOT reverses the sort order of longs and, unlike negation, cannot overflow.
    costs = ~scores[rows, columns]
    counts = np.bincount(rows, minlength=len(scores))
    top_indices = np.lexsort((costs, rows))[
        concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
    ]
    entries = pa.StructArray.from_arrays(
        [costs[top_indices], candidate_ids[columns[top_indices]]], ["cost", "vec_id"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.minimum(counts, k)).astype(np.int32), entries
    )


def _search_tile(tile: pa.Table, width: int, k: int, skip_own: bool) -> pa.Table:
    query_rows = tile.filter(tile["asks"])
    candidate_rows = tile.filter(pc.invert(tile["asks"])).sort_by("vec_id")
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    if not len(query_ids) or not len(candidate_ids):
        return pa.table({})
    queries = to_matrix(query_rows["embedding"], width)
    candidates = to_matrix(candidate_rows["embedding"], width)
    candidates_f64 = candidates.astype(np.float64)
    max_abs = np.abs(candidates_f64).max(initial=0)
    step = math.ceil(_MAX_SCORES_PER_CHUNK / len(candidate_ids))
    top_k_lists = []
    for start in range(0, len(queries), step):
        scores = _compute_exact_inner_products(
            queries[start : start + step], candidates, candidates_f64, max_abs
        )
        top_k_lists.append(
            _select_top_k(
                scores,
                (query_ids[start : start + step, None] == candidate_ids) & skip_own,
                candidate_ids,
                k,
            )
        )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": query_rows["shard"],
            "best": pa.concat_arrays(top_k_lists),
        }
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    if vectors.schema["embedding"].dataType.elementType.simpleString() not in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        raise TypeError(
            "the search is exact on integers only; quantize the embeddings first"
        )
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    return df.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: x.isNotNull())
    )


def search_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    tile_values: int = 2**21,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Ties go to the smaller id. ``skip_own`` excludes
    candidates with the query's own id. Each side of a tile holds at most about ``tile_values`` components.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores are clamped to the
    long range. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the smallest
    vector. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    unique_queries = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    vectors = unique_queries.withColumn("asks", lit(True)).union(
        _select_valid_vectors(candidates).withColumn("asks", lit(False))
    )
    # Partition by a materialized unique row id, so that even duplicate rows cannot skew a tile.
    vectors = materialize(
        vectors.withColumn("lot", monotonically_increasing_id()), "vectors"
    )
    num_queries, num_candidates, width = vectors.agg(
        count_if("asks"), count_if(~col("asks")), F.max(size("embedding"))
    ).first()
    rows_per_side = math.ceil(tile_values / (width or 1))
    num_blocks = max(math.ceil(num_queries / rows_per_side), 1)
    num_shards = max(
        math.ceil(num_candidates / rows_per_side),
        math.ceil(
            2 * vectors.sparkSession.sparkContext.defaultParallelism / num_blocks
        ),
    )

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            partition_col, pmod(F.hash("lot"), lit(num_partitions))
        ).drop("lot")
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    tiles = assign_tiles(
        vectors.filter("asks"), "block", num_blocks, "shard", num_shards
    )
    tiles = tiles.unionByName(
        assign_tiles(
            vectors.filter("NOT asks"), "shard", num_shards, "block", num_blocks
        )
    )
    search_fn = partial(_search_tile, width=width or 1, k=k, skip_own=skip_own)
    schema = "query_id long, shard int, best array<struct<cost: long, vec_id: long>>"
    top_k_lists = map_groups(tiles, ["block", "shard"], search_fn, schema)
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        top_k_lists = top_k_lists.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged_top_k)
        num_shards = math.ceil(num_shards / fan_in)
    matches = top_k_lists.select("query_id", posexplode("best"))
    return matches.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id AS vec_id", "~col.cost AS score"
    )
