"""Tests for hard-negative mining against a brute-force all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cliplake.llm import negatives, queries
from cliplake.llm.negatives import Columns, mine_hard_negatives
from tests.llm.corpus import COLLIDING_COLUMNS
from tests.support import table, values


def make_labelled_embeddings(spark, rows, element_type="long"):
    records = (
        dict(zip(("vec_id", "label", "embedding"), row, strict=True)) for row in rows
    )
    embeddings = table(
        spark, f"vec_id long, label int, embedding array<{element_type}>", *records
    )
    colliding_cols = (
        lit("mine").alias(name)
        for name in [*COLLIDING_COLUMNS, "windows", "asks"]
        if name != "label"
    )
    return embeddings.select("*", *colliding_cols)


def brute_force_triples(anchors, rows, max_positives=5, max_negatives=10):
    def clamped_dot_product(left, right):
        return min(
            max(sum(a * b for a, b in zip(left, right, strict=False)), -(2**63)),
            2**63 - 1,
        )

    triples = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        ranked = sorted(
            (-clamped_dot_product(anchor_vector, vector), vec_id, label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for negated_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:max_positives]:
            hard_negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and -30 * negated_score <= -100 * row[0] <= -90 * negated_score
            ]
            triples += [
                (anchor_id, positive_id, rank, row[1], -negated_score, -row[0])
                for rank, row in enumerate(hard_negatives[:max_negatives], 1)
            ]
    return sorted(triples)


@pytest.mark.parametrize(
    ("spread", "tile_values"),
    [(100, 2**21), (2, 400)],
    ids=["one block", "ties, many tiles"],
)
def test_triples_match_brute_force(spark, no_broadcast, spread, tile_values):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, 21)).tolist()
    labels = rng.choice(6, 400, p=[0.5, 0.2, 0.15, 0.13, 0.015, 0.005]).tolist()
    rows = list(zip(rng.permutation(400).tolist(), labels, vectors, strict=True))
    triples = mine_hard_negatives(
        make_labelled_embeddings(spark, rows[:60]),
        make_labelled_embeddings(spark, rows),
        tile_values=tile_values,
    )
    expected = brute_force_triples(rows[:60], rows)
    assert len(expected) > 2500 and values(triples, *triples.columns) == expected


def test_score_window_is_inclusive_and_empty_for_positive_scoring_below_zero(spark):
    candidates = [(100 + score, 1, [score]) for score in (-5, 0, 29, 30, 90, 91)]
    rows = [(1, 0, [1]), (2, 0, [100]), (3, 0, [0]), (4, 0, [-10]), *candidates]
    triples = mine_hard_negatives(
        make_labelled_embeddings(spark, rows[:1]), make_labelled_embeddings(spark, rows)
    )
    assert values(triples, "positive_id", "rank", "negative_score") == [
        (2, 1, 90),
        (2, 2, 30),
        (3, 1, 0),
    ]


def test_mining_handles_edge_cases(spark):
    overflow_rows = [
        (1, 0, [2**40, 2**62]),
        (2, 0, [2**40, 1]),
        (3, 1, [2**22, 0]),
        (4, 1, [-(2**63), 2**41 + 1]),
    ]
    ragged_rows = [
        (5, 0, [3]),
        (6, 1, [2, 0, 7]),
        (6, 1, [2, 0, 7]),
        (5, 1, [1, 0, 1]),
        (7, 0, []),
        (8, 1, [0]),
    ]
    invalid_rows = [(None, 0, [3]), (9, None, [3]), (10, 1, None), (11, 1, [2, None])]
    embeddings = make_labelled_embeddings(
        spark, overflow_rows + ragged_rows + invalid_rows
    )
    triples = mine_hard_negatives(embeddings, embeddings)
    assert values(triples, *triples.columns) == brute_force_triples(
        overflow_rows + ragged_rows, overflow_rows + ragged_rows
    )
    assert mine_hard_negatives(embeddings.limit(0), embeddings).isEmpty()
    assert mine_hard_negatives(embeddings, embeddings.limit(0)).isEmpty()


def test_candidates_are_pruned_before_all_columns_are_scanned(monkeypatch):
    vectors = (
        np.random.default_rng(0).normal(size=(5000, 64)) * 1000 * 0.85 ** np.arange(64)
    ).astype(np.int64)
    candidate_counts = []
    original_may_qualify = negatives._may_qualify

    def may_qualify_spy(lower_bounds, *args):
        candidate_counts.append(len(lower_bounds))
        return original_may_qualify(lower_bounds, *args)

    monkeypatch.setattr(negatives, "_may_qualify", may_qualify_spy)
    rows, scores = Columns.of(vectors).scan(
        vectors[0], np.ones(5000, bool), [[100_000, 300_000]], 10
    )
    exact_scores = vectors @ vectors[0]
    assert (
        sorted(scores) == sorted(exact_scores[exact_scores <= 300_000])[-10:]
        and (exact_scores[rows] == scores).all()
    )
    assert candidate_counts[0] == 5000 and candidate_counts[3] < 100


def test_non_finite_vectors_are_excluded(spark):
    rows = [
        (0, 0, [1.0]),
        (1, 0, [0.999]),
        (2, 1, [0.5]),
        (3, 1, [float("nan")]),
        (100, 0, [float("inf")]),
    ]
    triples = queries.training_triples(make_labelled_embeddings(spark, rows, "float"))
    assert values(triples, *triples.columns) == [(0, 1, 1, 2, 256 * 255, 256 * 128)]
    with pytest.raises(TypeError, match="quantize"):
        mine_hard_negatives(
            make_labelled_embeddings(spark, rows, "float"),
            make_labelled_embeddings(spark, rows, "float"),
        )
