"""Test near-duplicate detection and exact vector search against brute-force all-pairs results."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from cliplake.llm import embedding_dedup, queries, queries_sql
from cliplake.llm.cliques import NO_CLIQUE, Cliques
from cliplake.llm.embedding_dedup import (
    Forest,
    build_leaf_tiles,
    find_near_duplicate_vectors,
)
from cliplake.llm.search import quantize, search_top_inner_products
from tests.llm.corpus import make_embeddings, connected_component_ids
from tests.support import data_dir, values

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_links_and_components_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(300, 24)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    cluster = rotate_to_cosine(np.repeat(base[1:2], 200, axis=0), 0.99, rng)
    duplicates = np.repeat(base[1:3], 40, axis=0)
    edge_cases = [
        rotate_to_cosine(base[10:50], 0.905, rng),
        rotate_to_cosine(base[50:90], 0.895, rng),
        3 * base[90:95],
    ]
    matrix = rng.permutation(
        np.concatenate([base, *chain[1:], cluster, duplicates, *edge_cases])
    )

    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = connected_component_ids(range(len(matrix)), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(matrix.tolist())), recall=0.99999, leaf_size=40
    )
    assert values(result_df, *result_df.columns) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_cliques_and_multiple_passes_preserve_links(spark):
    rng = np.random.default_rng(7)
    base = normalize_rows(rng.normal(size=(100, 24)))
    centroids = np.repeat(
        np.concatenate([base[:1], rotate_to_cosine(base[:1], 0.9, rng)]), 60, axis=0
    )
    neighbours = [
        rotate_to_cosine(centroids, cosine, rng)
        for cosine in (0.999, 0.99, 0.976, 0.973, 0.95, 0.9)
    ]
    matrix = rng.permutation(np.concatenate([base, centroids, *neighbours]))

    adjacency = (matrix @ matrix.T >= 0.901) & ~np.eye(len(matrix), dtype=bool)
    roots = connected_component_ids(range(len(matrix)), np.argwhere(adjacency).tolist())
    forest = Forest.sized_for(
        len(matrix), 24, 0.901, recall=1 - 1e-8, leaf_size=100, spill=0.08, seed=0
    )
    assert len(list(forest.passes(len(np.unique(matrix, axis=0)), 300_000))) > 1
    vectors_df = make_embeddings(spark, enumerate(matrix.tolist()))
    result_df = find_near_duplicate_vectors(
        vectors_df, 0.901, recall=1 - 1e-8, leaf_size=100, pass_values=300_000
    )
    assert values(result_df, *result_df.columns) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_clique_includes_dense_cluster_and_no_pair_below_threshold(spark):
    rng = np.random.default_rng(3)
    centroid = np.repeat(normalize_rows(rng.normal(size=(1, 3))), 200, axis=0)
    matrix = np.concatenate(
        [rotate_to_cosine(centroid, cosine, rng) for cosine in (0.995, 0.976, 0.973)]
    )
    assigned_df = Cliques.around_crowds(matrix, 0.9).assign(
        make_embeddings(spark, enumerate(matrix.tolist()))
    )
    members = values(assigned_df.filter("clique = 0"), "vec_id")
    assert members[:200] == list(range(200)) and 200 < len(members) < 600
    assert (matrix[members] @ matrix[members].T).min() >= 0.9


def test_large_clique_members_are_compared_only_with_non_members(spark):
    clique_expr = f"IF(id < 10, {NO_CLIQUE}, 0) AS clique"
    leaves_expr = "IF(id < 10, array(1L), array(1L, 2L)) AS leaves"
    points_df = spark.range(5010).selectExpr(
        "id AS point",
        "1L AS copies",
        clique_expr,
        "array(1D) AS embedding",
        leaves_expr,
    )
    counts_df = (
        build_leaf_tiles(points_df, block_size=100).groupBy("leaf", "clique").count()
    )
    # Each non-member is paired with its own block and the clique's 50 blocks. A leaf without non-members needs no tile.
    assert values(counts_df, *counts_df.columns) == [
        (1, NO_CLIQUE, 10 * 51),
        (1, 0, 5000),
    ]


def test_passes_cover_every_tree_once():
    forest = Forest.sized_for(
        10**9, 64, 0.9, recall=0.999, leaf_size=512, spill=0.08, seed=0
    )
    for pass_values, max_trees_per_pass in [
        (1, 1),
        (2 * 10**12, 4),
        (10**18, forest.trees),
    ]:
        passes = list(forest.passes(10**9, pass_values))
        assert [tree for trees in passes for tree in trees] == list(range(forest.trees))
        assert max(map(len, passes)) == max_trees_per_pass


def test_forest_reaches_target_recall_at_threshold():
    rng = np.random.default_rng(1)
    left = normalize_rows(rng.normal(size=(2000, 32)))
    right = rotate_to_cosine(left, 0.9, rng)
    forest = Forest.sized_for(
        10**6, 32, 0.9, recall=0.95, leaf_size=512, spill=0.08, seed=0
    )
    matched = set()
    for tree in range(forest.trees):
        left_leaves, right_leaves = (
            set(zip(*forest.descend(side, tree), strict=True)) for side in (left, right)
        )
        matched |= {row for row, _ in left_leaves & right_leaves}
    assert 0.94 <= len(matched) / len(left) < 0.99


def make_correlated_vectors(count, mean_cosine, rng):
    noise = normalize_rows(rng.normal(size=(count, 64)))
    return normalize_rows(
        math.sqrt(mean_cosine) * normalize_rows(rng.normal(size=(1, 64)))
        + math.sqrt(1 - mean_cosine) * noise
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_fitting_correlated_vectors_shrinks_leaves_and_preserves_recall(mean_cosine):
    rng = np.random.default_rng(2)
    params = {"recall": 0.95, "leaf_size": 512, "spill": 0.08, "seed": 0}
    sample, left, orthogonal = np.split(
        make_correlated_vectors(3000, mean_cosine, rng), 3
    )
    baseline = Forest.sized_for(10**6, 64, 0.9, **params)
    forest = Forest.fitted(sample, 10**6, 0.9, **params)
    assert forest.share_of_pairs(left) < min(0.2, baseline.share_of_pairs(left) / 3)

    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = 0.9 * left + math.sqrt(0.19) * orthogonal
    matched = set()
    for tree in range(forest.trees):
        left_leaves, right_leaves = (
            set(zip(*forest.descend(side, tree), strict=True)) for side in (left, right)
        )
        matched |= {row for row, _ in left_leaves & right_leaves}
    assert len(matched) / len(left) >= 0.95


def make_clustered_vectors(count, rng):
    return rng.permutation(
        np.concatenate(
            [make_correlated_vectors(count // 6, 0.6, rng) for _ in range(6)]
        )
    )


def test_extra_depth_splits_clustered_vectors_and_preserves_recall(monkeypatch):
    rng = np.random.default_rng(6)
    params = {"recall": 0.95, "leaf_size": 512, "spill": 0.08, "seed": 0}
    sample, left = np.split(make_clustered_vectors(3000, rng), 2)
    forest = Forest.fitted(sample, 10**7, 0.9, **params)
    monkeypatch.setattr(embedding_dedup, "EXTRA_DEPTHS", [0])
    assert (
        forest.share_of_pairs(left)
        < Forest.fitted(sample, 10**7, 0.9, **params).share_of_pairs(left) / 3
    )

    right = rotate_to_cosine(left, 0.9, rng)
    matched = set()
    for tree in range(forest.trees):
        left_leaves, right_leaves = (
            set(zip(*forest.descend(side, tree), strict=True)) for side in (left, right)
        )
        matched |= {row for row, _ in left_leaves & right_leaves}
    assert len(matched) / len(left) >= 0.94


def test_deeper_trees_count_each_same_leaf_link_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "EXTRA_DEPTHS", [6])
    rng = np.random.default_rng(8)
    params = {"recall": 0.9999, "leaf_size": 30, "spill": 0.08, "seed": 0}
    base = make_clustered_vectors(480, rng)
    matrix = np.concatenate([base, rotate_to_cosine(base[:100], 0.901, rng)])
    forest = Forest.fitted(matrix, len(matrix), 0.9, **params)
    assert forest.depth > Forest.sized_for(len(matrix), 64, 0.9, **params).depth

    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    same_leaf = np.zeros_like(adjacency)
    for rows, leaves in (forest.descend(matrix, tree) for tree in range(forest.trees)):
        left_indices, right_indices = np.nonzero(leaves[:, None] == leaves)
        same_leaf[rows[left_indices], rows[right_indices]] = True
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(matrix.tolist())), **params
    )
    assert values(result_df, "vec_id", "n_links") == list(
        enumerate((adjacency & same_leaf).sum(axis=1))
    )
    assert same_leaf[adjacency].mean() >= 0.99


def test_links_with_shifted_centre_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PAIRS_PER_COPY", 0)
    rng = np.random.default_rng(4)
    base = make_correlated_vectors(500, 0.5, rng)
    matrix = np.concatenate([base, rotate_to_cosine(base[:100], 0.901, rng)])
    assert np.any(
        Forest.fitted(
            matrix, len(matrix), 0.9, recall=0.9999, leaf_size=30, spill=0.08, seed=0
        ).centre
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(matrix.tolist())), recall=0.9999, leaf_size=30
    )
    assert values(result_df, "vec_id", "n_links") == list(
        enumerate((matrix @ matrix.T >= 0.9).sum(axis=1) - 1)
    )


def test_distinct_vectors_with_same_id_are_all_compared(spark):
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, [(1, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1])])
    )
    assert values(result_df, *result_df.columns) == [
        (1, 0, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_edge_case_vectors_and_ids(spark):
    at_threshold = [
        (1, [3.0, 1.0]),
        (2, [3.0, 0.0, 1.0]),
        (2, [3.0, 0.0, 1.0]),
        (None, [3.0, 1.0]),
    ]
    extreme = [(3, [-1e300, 0.0]), (4, [-1e-300])]
    singletons = list(
        enumerate([*INVALID_VECTORS, *INVALID_VECTORS, [], [0.0], [0.0]], 10)
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, at_threshold + extreme + singletons)
    )
    expected = [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert values(result_df, *result_df.columns) == expected + [
        (vec_id, 0, vec_id, True) for vec_id, _ in singletons
    ]


def brute_force_top_k(query_rows, candidates, k):
    def score(left, right):
        return min(
            max(sum(a * b for a, b in zip(left, right, strict=False)), -(2**63)),
            2**63 - 1,
        )

    rows = []
    for query_id, query_vector in query_rows:
        ranked = sorted(
            (-score(query_vector, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def test_search_is_exact_with_many_tiles_and_ties(spark):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-2, 3, (400, 4)).tolist(), -200)
    )
    vectors_df = make_embeddings(spark, rows, "int")
    result_df = search_top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, tile_values=100, fan_in=3
    )
    assert values(result_df, *result_df.columns) == brute_force_top_k(
        rows[::5], rows, 7
    )


def test_search_handles_overflow_and_short_duplicate_or_null_vectors(spark):
    rows = [
        (1, [2**31 + 1, 3]),
        (2, [2**31 - 1]),
        (3, [-(2**63), 5]),
        (4, []),
        (5, [1, 1]),
        (5, [1, 1]),
        (6, [2**62]),
    ]
    vectors_df = make_embeddings(
        spark, [*rows, (7, None), (8, [1, None]), (None, [9, 9])], "long"
    )
    result_df = search_top_inner_products(vectors_df, vectors_df, 10)
    assert values(result_df, *result_df.columns) == brute_force_top_k(
        dict(rows).items(), rows, 10
    )


def test_search_ranks_every_duplicate_of_hot_row(spark):
    rows = [(vec_id, [vec_id, 1]) for vec_id in range(200)] + [(500, [197, 1])] * 100
    vectors_df = make_embeddings(spark, rows, "int")
    result_df = search_top_inner_products(
        vectors_df.filter("vec_id IN (1, 500)"), vectors_df, 6, tile_values=40
    )
    assert values(result_df, *result_df.columns) == brute_force_top_k(
        [rows[1], rows[-1]], rows, 6
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors_df = make_embeddings(
        spark, enumerate([[0.5, -0.001, 1e30], *INVALID_VECTORS]), "float"
    )
    quantized_df = vectors_df.select(
        "vec_id", quantize(col("embedding"), 256).alias("steps")
    )
    assert [steps for _, steps in values(quantized_df, "vec_id", "steps")] == [
        [128, -1, 2**63 - 1],
        *[None] * 4,
    ]
    with pytest.raises(TypeError, match="quantize"):
        search_top_inner_products(vectors_df, vectors_df, 1)


def test_nearest_vectors_matches_reference_sql(spark):
    result_df = queries.nearest_vectors(spark, data_dir("sf0.1"))
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir('sf0.1')}/embeddings.parquet'"
        )
        assert values(result_df, *result_df.columns) == sorted(
            conn.execute(queries_sql.NEAREST_VECTORS_SQL).fetchall()
        )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).isEmpty()
    assert search_top_inner_products(
        make_embeddings(spark, [], "long"), make_embeddings(spark, [], "long"), 5
    ).isEmpty()
