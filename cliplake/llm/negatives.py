"""Hard negatives for contrastive training, by branch and bound on vertically decomposed data (de Vries et al., 2002).

Each shard of vectors is stored as one column per dimension. For each anchor, the columns are scanned in descending
order of the magnitude of its components. Per-column minima and maxima bound the contribution of the unscanned columns,
and a candidate is pruned once its bounds show that, for every score window, it is either outside the window or
outranked by enough candidates guaranteed to be inside. Candidates remaining after the last column have exact scores.

Every anchor block is paired with every candidate shard in one tile, once for positives and once for negatives. Nothing
is broadcast, and rows are hash-partitioned independently of their labels, so large labels do not cause skew.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from cliplake.llm.tasks import map_groups
from cliplake.llm.vectors import to_matrix
from cliplake.operators.ranking import top_per_key
from cliplake.session import materialize

# Number of columns scanned between pruning passes.
COLUMNS_PER_STEP = 8

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_INPUT_COLUMN_TYPES = {"vec_id": "long", "label": "string", "embedding": "array<long>"}
_MATCH_COLUMNS = ("lot", "window", "vec_id", "score")

ScoreWindows = list[list[int]]


def _may_qualify(
    lower: np.ndarray, upper: np.ndarray, windows: ScoreWindows, k: int
) -> np.ndarray:
    """Return a mask of the candidates whose score bounds still allow them into the top ``k`` of some window."""
    keep_mask = np.zeros(len(lower), bool)
    for min_score, max_score in windows:
        lower_in_window = lower[(lower >= min_score) & (upper <= max_score)]
        threshold = (
            min_score
            if len(lower_in_window) < k
            else np.partition(lower_in_window, -k)[-k]
        )
        keep_mask |= (upper >= threshold) & (lower <= max_score)
    return keep_mask


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores
        if scores.dtype == np.int64
        else np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64)
    )


class Columns(NamedTuple):
    """A shard's vectors in columnar layout: one row of ``values`` per dimension, plus each dimension's min and max."""

    values: np.ndarray
    extremes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Columns":
        return cls(
            np.ascontiguousarray(vectors.T),
            np.stack([vectors.min(axis=0), vectors.max(axis=0)]),
        )

    def scan(
        self, anchor: np.ndarray, bitmap: np.ndarray, windows: ScoreWindows, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the ``bitmap`` candidates in any window's top ``k``, including ties."""
        magnitudes = np.abs(anchor.astype(np.float64))
        if magnitudes @ np.abs(self.extremes.astype(np.float64)).max(axis=0) >= 2**61:
            anchor = anchor.astype(object)
        order = np.argsort(-magnitudes, kind="stable")
        contribution_bounds = np.sort(self.extremes[:, order] * anchor[order], axis=0)
        rows = np.flatnonzero(bitmap)
        sums = np.zeros(len(rows), anchor.dtype)
        for end in range(
            COLUMNS_PER_STEP, len(order) + COLUMNS_PER_STEP, COLUMNS_PER_STEP
        ):
            for dimension in order[end - COLUMNS_PER_STEP : end]:
                sums += (
                    self.values[dimension].take(rows).astype(anchor.dtype, copy=False)
                    * anchor[dimension]
                )
            min_remaining, max_remaining = contribution_bounds[:, end:].sum(axis=1)
            bitmap = _may_qualify(
                _clip_to_int64(sums + min_remaining),
                _clip_to_int64(sums + max_remaining),
                windows,
                k,
            )
            rows, sums = rows[bitmap], sums[bitmap]
        return rows, _clip_to_int64(sums)


def _scan_tile(tile: pa.Table, width: int, k: int, same_label: bool) -> pa.Table:
    """Return the tile's top ``k`` candidates per anchor and window. Candidates are the rows with null ``windows``."""
    tile = tile.sort_by("vec_id").combine_chunks()
    is_anchor = tile["windows"].is_valid().to_numpy()
    anchors = np.flatnonzero(is_anchor)
    candidates = np.flatnonzero(~is_anchor)
    matches = [np.zeros((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(anchors) and len(candidates):
        row_ids = tile["lot"].to_numpy()
        vec_ids = tile["vec_id"].to_numpy()
        vectors = to_matrix(tile["embedding"], width)
        labels = tile["label"].chunk(0).dictionary_encode().indices.to_numpy()
        columns = Columns.of(vectors[candidates])
        candidate_ids = vec_ids[candidates]
        candidate_labels = labels[candidates]
        for anchor, windows in zip(
            anchors, tile["windows"].take(anchors).to_pylist(), strict=True
        ):
            bitmap = ((candidate_labels == labels[anchor]) == same_label) & (
                candidate_ids != vec_ids[anchor]
            )
            rows, scores = columns.scan(vectors[anchor], bitmap, windows, k)
            # Sort descending via bitwise complement, which unlike negation cannot overflow int64.
            ranked = np.argsort(~scores, kind="stable")
            for window_idx, (min_score, max_score) in enumerate(windows):
                top_k = ranked[
                    (scores[ranked] >= min_score) & (scores[ranked] <= max_score)
                ][:k]
                matches.append(
                    np.stack(
                        np.broadcast_arrays(
                            row_ids[anchor],
                            window_idx,
                            candidate_ids[rows[top_k]],
                            scores[top_k],
                        )
                    )
                )
    return pa.table(list(np.hstack(matches)), names=_MATCH_COLUMNS)


class _TileGrid:
    """Materialized anchors and candidates with unique row ids (``lot``), and the block-by-shard grid pairing them."""

    def __init__(
        self, anchors: DataFrame, candidates: DataFrame, tile_values: int
    ) -> None:
        combined = anchors.withColumn("asks", lit(True)).union(
            candidates.withColumn("asks", lit(False))
        )
        combined = materialize(
            combined.withColumn("lot", monotonically_increasing_id()), "vectors"
        )
        self.anchors = combined.filter("asks")
        self._candidates = combined.filter("NOT asks")
        num_anchors, num_rows, width = combined.agg(
            count_if("asks"), count("*"), F.max(size("embedding"))
        ).first()
        self._width = width or 1
        rows_per_side = math.ceil(tile_values / self._width)
        parallelism = combined.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(num_anchors / rows_per_side), 1)
        self._counts = {
            "block": num_blocks,
            "shard": max(
                math.ceil((num_rows - num_anchors) / rows_per_side),
                math.ceil(parallelism / num_blocks),
            ),
        }

    def _dealt(self, rows: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        rows = rows.withColumn(
            hash_axis, pmod(F.hash("lot"), lit(self._counts[hash_axis]))
        ).drop("asks")
        return rows.withColumn(
            replica_axis, explode(sequence(lit(0), lit(self._counts[replica_axis] - 1)))
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` candidates across all shards for each anchor row id (``lot``) and ``window`` index."""
        tiles = self._dealt(anchors, "block", "shard")
        tiles = tiles.unionByName(
            self._dealt(self._candidates, "shard", "block"), allowMissingColumns=True
        )
        scan_fn = partial(_scan_tile, width=self._width, k=k, same_label=same_label)
        matches = map_groups(
            tiles,
            ["block", "shard"],
            scan_fn,
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
        return top_per_key(matches, ["lot", "window"], [desc("score"), "vec_id"], k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    if vectors.schema["embedding"].dataType.elementType.simpleString() not in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        raise TypeError(
            "the scan is exact on integers only; quantize the embeddings first"
        )
    rows = vectors.select(
        *(col(name).cast(dtype) for name, dtype in _INPUT_COLUMN_TYPES.items())
    ).dropna()
    return rows.filter(forall("embedding", lambda x: x.isNotNull()))


def _compute_score_window(score: Column, percents: tuple[int, int]) -> Column:
    """Return the inclusive integer bounds of the range between two percentages of ``score``."""
    min_score, max_score = (
        score.cast("decimal(19,0)") * percent / 100 for percent in percents
    )
    return array(ceil(min_score).cast("long"), floor(max_score).cast("long"))


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    tile_values: int = 2**21,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Both inputs need ``vec_id``, ``label`` and an integer ``embedding``; other columns are ignored. Candidates are
    scored by dot product with the anchor and ranked by descending score, then ascending id. Each anchor gets its top
    ``positives`` candidates with the same label. Each positive gets the top ``negatives`` candidates with a different
    label that score between the two ``percents`` of the positive's score, inclusive. This selects hard negatives while
    excluding likely false negatives, and means that a positive scoring below 0 gets none. Each side of a tile holds
    about ``tile_values`` vector components.

    Rows with a null id, label, vector or component are dropped, and shorter vectors are zero-padded. Scores are clamped
    to the range of a long. Rows are not deduplicated, but an anchor is never matched with its own id. If either input
    is empty, the result is empty.
    """
    if min(positives, negatives) < 1 or not 0 <= percents[0] < percents[1] <= 100:
        raise ValueError(
            "mining needs a positive, a negative, and two rising percentages from 0 to 100"
        )
    grid = _TileGrid(
        _select_valid_vectors(anchors), _select_valid_vectors(candidates), tile_values
    )
    unbounded_window = array(array(lit(_LOWEST), lit(_HIGHEST)))
    top_positives = grid.best(
        grid.anchors.withColumn("windows", unbounded_window), positives, same_label=True
    )
    sorted_positives = sort_array(
        collect_list(struct("rank_position", "vec_id", "score"))
    ).alias("positives")
    paired = materialize(
        grid.anchors.join(top_positives.groupBy("lot").agg(sorted_positives), "lot"),
        "positives",
    )

    windows = transform(
        "positives.score", lambda score: _compute_score_window(score, percents)
    )
    hard_negatives = grid.best(
        paired.withColumn("windows", windows).drop("positives"),
        negatives,
        same_label=False,
    )
    return hard_negatives.join(
        paired.selectExpr("lot", "vec_id AS anchor_id", "positives"), "lot"
    ).selectExpr(
        "anchor_id",
        "positives[window].vec_id AS positive_id",
        "rank_position AS rank",
        "vec_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )
