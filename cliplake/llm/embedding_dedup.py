"""Near-duplicate vector detection with a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree node splits its vectors with its own random hyperplane, and vectors close to the plane go to both children.
All planes pass through one centre, so the probability that a pair shares a leaf depends only on its angle at that
centre. The number of trees is derived from this probability and the target recall. If the vectors share a dominant
direction, planes through the origin barely split them, so the centre is shifted toward their mean by the amount that
minimises the search cost on a bounded sample. If they cluster around several directions, no centre gives balanced
splits, and the depth is increased as long as the leaves are oversized and smaller ones offset the cost of more trees.

Pairs are never materialised. Each pair is counted in the first leaf that contains both vectors, and a leaf emits one
row per linked vector. An oversized leaf is split into tiles that cover all its pairs except those within a clique
(:mod:`cliplake.llm.cliques`), which are known to be linked. A huge cluster of near-duplicates thus takes linear work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from cliplake.llm.arrays import lengths_to_offsets, runs, mix64
from cliplake.llm.cliques import (
    NO_CLIQUE,
    Cliques,
    build_clique_edges,
    sample_unit_vectors,
)
from cliplake.llm.components import connected_components, find_local_roots
from cliplake.llm.frames import replicate_to_tiles
from cliplake.llm.tasks import Batches, map_batches, map_groups
from cliplake.llm.vectors import is_finite, to_scaled_matrix, to_unit_vectors
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize, create_scratch_folder, scratch_scope

MIN_DEPTH = 3

# Candidate numbers of levels to add to the depth that balanced splits would need.
EXTRA_DEPTHS = range(0, 17, 2)

# A leaf is oversized if it exceeds the target leaf size by more than this factor.
OVERSIZED_LEAF_FACTOR = 2

# Nodes pick their normal vector from a pool of this size, so trees never have to be stored or broadcast.
NUM_HYPERPLANES = 2**12

# Candidate centres, as fractions of the distance from the origin to the mean.
SHIFTS = (0.5, 0.75, 0.9, 1.0)

# Approximate cost of replicating a vector to one more leaf, measured in pair comparisons.
PAIRS_PER_COPY = 256


@lru_cache(maxsize=1)
def _generate_hyperplanes(width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((NUM_HYPERPLANES, width))


def _separation_probability(cosine: float, margin: float) -> float:
    """Return the probability that two projections with correlation ``cosine`` fall beyond opposite margins."""
    normal, num_steps = NormalDist(), 2000
    tail_prob = normal.cdf(-margin)
    conditional_std = math.sqrt(max(1 - cosine**2, 1e-12))
    tail_quantiles = (
        normal.inv_cdf(1 - tail_prob * (step + 0.5) / num_steps)
        for step in range(num_steps)
    )
    return (
        2
        * tail_prob
        * fmean(
            normal.cdf((-margin - cosine * x) / conditional_std) for x in tail_quantiles
        )
    )


@dataclass(frozen=True)
class Forest:
    """A forest of spill trees that share one heap numbering: the children of node ``n`` are ``2n`` and ``2n + 1``."""

    width: int
    depth: int
    trees: int
    margin: float
    seed: int
    centre: np.ndarray | float = 0.0

    @classmethod
    def sized_for(
        cls,
        count: int,
        width: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
        extra_depth: int = 0,
    ) -> "Forest":
        depth = (
            max(
                MIN_DEPTH,
                math.ceil(math.log(max(count, 1) / leaf_size, 2 / (1 + spill))),
            )
            + extra_depth
        )
        margin = NormalDist().inv_cdf(0.5 + spill / 2)
        tree_miss_prob = max(
            1 - (1 - _separation_probability(threshold, margin)) ** depth, 1e-12
        )
        return cls(
            width, depth, math.ceil(math.log(1 - recall, tree_miss_prob)), margin, seed
        )

    @classmethod
    def fitted(
        cls, sample: np.ndarray, count: int, threshold: float, **sizing_params: float
    ) -> "Forest":
        """Return the lowest-cost forest for ``count`` vectors distributed like the unit vectors in ``sample``.

        The closer the centre is to a linked pair, the wider the pair's angle at the centre. The number of trees is
        chosen for the widest such angle at the 1st percentile of the sample's distances from the centre.
        """
        build_forest = partial(cls.sized_for, count, sample.shape[1], **sizing_params)
        if count <= sizing_params["leaf_size"] or len(sample) < 2:
            return build_forest(threshold)

        def tune_depth(
            cosine: float, centre: np.ndarray | float
        ) -> tuple[float, "Forest"]:
            best_cost, best_forest = math.inf, None
            for extra_depth in EXTRA_DEPTHS:
                forest = replace(
                    build_forest(cosine, extra_depth=extra_depth), centre=centre
                )
                comparisons_per_vector = forest.share_of_pairs(sample) * count
                cost = comparisons_per_vector / 2 + forest.copies * PAIRS_PER_COPY
                if cost >= best_cost or not forest.fits_a_long:
                    break
                best_cost, best_forest = cost, forest
                if (
                    comparisons_per_vector / forest.copies
                    <= OVERSIZED_LEAF_FACTOR * sizing_params["leaf_size"]
                ):
                    break
            return best_cost, best_forest

        candidates = [tune_depth(threshold, 0.0)]
        for centre in np.outer(SHIFTS, sample.mean(axis=0)):
            squared_radius = np.quantile(np.square(sample - centre).sum(axis=1), 0.01)
            if squared_radius > 2 - 2 * threshold:
                candidates.append(
                    tune_depth(1 - (1 - threshold) / squared_radius, centre)
                )
        return min(candidates, key=lambda candidate: candidate[0])[1]

    @property
    def fits_a_long(self) -> bool:
        """Whether every leaf id fits in a signed 64-bit integer."""
        return 2 * self.trees << self.depth <= 2**63

    @property
    def copies(self) -> float:
        """The replication factor: the expected number of leaves that a vector is assigned to."""
        return self.trees * (2 * NormalDist().cdf(self.margin)) ** self.depth

    def share_of_pairs(self, unit_vectors: np.ndarray, max_trees: int = 8) -> float:
        """Estimate the number of comparisons as a fraction of all pairs, using the first ``max_trees`` trees."""
        leaf_sizes = (
            np.unique_counts(self.descend(unit_vectors, tree)[1]).counts
            for tree in range(min(max_trees, self.trees))
        )
        return (
            self.trees
            * fmean(sizes @ (sizes - 1) for sizes in leaf_sizes)
            / (len(unit_vectors) * (len(unit_vectors) - 1))
        )

    def passes(self, count: int, pass_values: int) -> Iterator[range]:
        """Group the trees into passes that each shuffle up to about ``pass_values`` elements of ``count`` vectors."""
        trees_per_pass = max(
            int(pass_values * self.trees / (max(count, 1) * self.width * self.copies)),
            1,
        )
        return (
            range(self.trees)[start : start + trees_per_pass]
            for start in range(0, self.trees, trees_per_pass)
        )

    def tree_of(self, leaf: int) -> int:
        return (leaf >> self.depth) - self.trees

    def descend(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors through one tree and return their row indices and leaf ids, repeating rows that spill."""
        unit_vectors = unit_vectors - self.centre
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=1, keepdims=True), 1e-300
        )
        rows = np.arange(len(unit_vectors))
        nodes = np.full(len(unit_vectors), self.trees + tree, np.uint64)
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                _generate_hyperplanes(self.width, self.seed)[
                    mix64(nodes) % NUM_HYPERPLANES
                ],
            )
            left = projections < self.margin
            right = projections >= -self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes.astype(np.int64)


def _assign_leaves(batches: Batches, forest: Forest, trees: range) -> Batches:
    for batch in batches:
        unit_vectors = to_unit_vectors(batch["embedding"], forest.width)
        rows, leaves = np.concatenate(
            [forest.descend(unit_vectors, tree) for tree in trees], axis=1
        )
        offsets = lengths_to_offsets(np.bincount(rows)).astype(np.int32)
        yield batch.append_column(
            "leaves", pa.ListArray.from_arrays(offsets, leaves[np.argsort(rows)])
        )


def _mask_duplicate_pairs(
    adjacency: np.ndarray, unit_vectors: np.ndarray, leaf: int, forest: Forest
) -> None:
    """Clear, in place, the edges between vectors that also share a leaf with a smaller id."""
    for tree in range(forest.tree_of(leaf) + 1):
        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        if not len(linked_rows):
            return
        rows, leaves = forest.descend(unit_vectors[linked_rows], tree)
        order = np.argsort(leaves)[: np.count_nonzero(leaves < leaf)]
        for leaf_members in np.split(
            linked_rows[rows[order]], runs(leaves[order])[1:-1]
        ):
            if len(leaf_members) > 1:
                adjacency[leaf_members[:, None], leaf_members] = False


def _compare_tile(tile: pa.Table, forest: Forest, threshold: float) -> pa.Table:
    """Return, for each linked point, the number of links first found in this tile and its local component's root."""
    tile = tile.sort_by("point")
    points, copies, blocks, cliques = (
        tile[name].to_numpy() for name in ("point", "copies", "block", "clique")
    )
    matrix, squared_norms = to_scaled_matrix(tile["embedding"], forest.width)
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    cosines = matrix[left] @ matrix[right].T
    cosines /= np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    same_clique = (cliques[left, None] == cliques[right]) & (
        cliques[right] != NO_CLIQUE
    )
    rows, cols = np.nonzero((cosines >= threshold) & ~same_clique)
    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[left[rows], right[cols]] = adjacency[right[cols], left[rows]] = True
    np.fill_diagonal(adjacency, False)
    _mask_duplicate_pairs(
        adjacency,
        matrix / np.sqrt(squared_norms)[:, None],
        tile["leaf"][0].as_py(),
        forest,
    )

    src, dst = np.nonzero(adjacency)
    link_counts = np.bincount(src, copies[dst], len(points)).astype(np.int64)
    edges = pa.table(
        {
            "point": points,
            "root": points[find_local_roots(src, dst, len(points))],
            "links": link_counts,
        }
    )
    return edges.filter(link_counts > 0)


def build_leaf_tiles(points: DataFrame, block_size: int) -> DataFrame:
    """Replicate points to the comparison tiles of their ``leaves``.

    In an oversized leaf, blocks of points outside the largest clique are paired with each other and with that clique's
    blocks. The clique's blocks are not paired with each other.
    """
    members = points.select(
        "point", "copies", "clique", "embedding", explode("leaves").alias("leaf")
    )
    clique_size = when(col("clique") != NO_CLIQUE, col("count"))
    main_clique_size = coalesce(F.max(clique_size), lit(0))
    leaf_stats = members.groupBy("leaf", "clique").count().groupBy("leaf")
    leaf_stats = leaf_stats.agg(
        max_by("clique", clique_size).alias("main_clique"),
        ceil(main_clique_size / block_size).cast("int").alias("main_blocks"),
        ceil((F.sum("count") - main_clique_size) / block_size)
        .cast("int")
        .alias("stray_blocks"),
        F.sum("count").alias("size"),
    )
    oversized_leaves = materialize(
        leaf_stats.filter(col("size") > block_size), "crowded"
    )
    members = skew_aware_join(
        members, oversized_leaves, "leaf", "left", spread_by=["point"]
    ).fillna({"stray_blocks": 1})

    in_main_clique = col("clique") == col("main_clique")
    num_other_blocks = col("stray_blocks")
    point_hash = F.hash("point")
    block = when(
        in_main_clique, num_other_blocks + pmod(point_hash, "main_blocks")
    ).otherwise(pmod(point_hash, num_other_blocks))
    num_paired_blocks = when(in_main_clique, num_other_blocks).otherwise(
        num_other_blocks + coalesce("main_blocks", lit(0))
    )
    return replicate_to_tiles(
        members.filter(num_other_blocks > 0), block, num_paired_blocks
    ).drop(*oversized_leaves.columns[1:])


def _compute_leaf_edges(
    points: DataFrame,
    forest: Forest,
    threshold: float,
    block_size: int,
    pass_values: int,
) -> DataFrame:
    """Compute the edges within all leaves. Each pass finishes and frees its scratch files before the next starts."""
    spark = points.sparkSession
    edge_schema = "point long, root long, links long"
    path = create_scratch_folder(spark, "neighbours")
    routed_schema = f"{points.schema.toDDL()}, leaves array<long>"
    compare = partial(_compare_tile, forest=forest, threshold=threshold)
    for trees in forest.passes(points.count(), pass_values):
        with scratch_scope(spark):
            routed_points = map_batches(
                points,
                partial(_assign_leaves, forest=forest, trees=trees),
                routed_schema,
            )
            tiles = build_leaf_tiles(materialize(routed_points, "leaves"), block_size)
            map_groups(tiles, ["leaf", "low", "high"], compare, edge_schema).write.mode(
                "append"
            ).parquet(path)
    return spark.read.schema(edge_schema).parquet(path)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    leaf_size: int = 512,
    spill: float = 0.08,
    pass_values: int = 2**34,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, and keep each component's smallest ``vec_id``.

    Returns, for each ``vec_id``, the number of directly linked vectors (``n_links``), the smallest id in its connected
    component (``component_id``), and a ``kept`` flag. Every link is verified in double precision. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability. ``spill`` is the
    fraction of vectors that a split sends to both children, and ``leaf_size`` bounds the average leaf size. The trees
    are searched in passes that each shuffle about ``pass_values`` vector elements, with at least one tree per pass.
    The number of passes does not affect the result.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Shorter vectors are
    zero-padded. Identical rows are deduplicated; different vectors with the same id are each compared and each get an
    output row. Rows with a null id collapse into one kept row with no links and a null component. Empty input gives
    empty output, and other columns are ignored.
    """
    masked_embedding = when(col("vec_id").isNotNull(), col("embedding")).alias(
        "embedding"
    )
    rows = materialize(vectors.select("vec_id", masked_embedding).distinct(), "vectors")
    rows = rows.withColumn("digest", xxhash64("embedding"))
    valid_rows = rows.filter(
        is_finite("embedding") & exists("embedding", lambda x: x != 0)
    )
    count, width = valid_rows.agg(F.count("*"), F.max(size("embedding"))).first()
    sample = sample_unit_vectors(valid_rows, count, width or 1)
    forest = Forest.fitted(
        sample,
        count,
        threshold,
        recall=recall,
        leaf_size=leaf_size,
        spill=spill,
        seed=seed,
    )

    duplicate_aggs = F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    unique_vectors = Cliques.around_crowds(sample, threshold).assign(
        valid_rows.groupBy("digest", "embedding").agg(*duplicate_aggs)
    )
    points = materialize(
        unique_vectors.withColumn("point", monotonically_increasing_id()), "points"
    )
    edges = _compute_leaf_edges(
        points, forest, threshold, OVERSIZED_LEAF_FACTOR * leaf_size, pass_values
    ).union(build_clique_edges(points))

    roots = connected_components(edges.select("point", "root")).toDF("point", "root")
    link_counts = edges.groupBy("point").agg(F.sum("links").alias("links"))
    linked = (
        points.join(link_counts, "point", "left")
        .filter("links > 0 OR copies > 1")
        .join(roots, "point", "left")
    )
    result_exprs = (
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(root, point) AS root",
    )
    linked = materialize(
        linked.selectExpr("digest", "embedding", "first_id", *result_exprs), "linked"
    )
    component_ids = linked.groupBy("root").agg(
        F.min("first_id").cast("long").alias("smallest_id")
    )
    linked = materialize(
        skew_aware_join(linked, component_ids, "root", spread_by=["digest"]), "grouped"
    )
    return skew_aware_join(
        rows, linked, ["digest", "embedding"], "left", spread_by=["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(smallest_id, vec_id) AS component_id",
        "smallest_id IS NULL OR smallest_id = vec_id AS kept",
    )
