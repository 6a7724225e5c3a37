"""Model tests: exact computations against NumPy, held-out accuracy of fitted models, and the daily scoring job."""

import tracemalloc
from datetime import date

import numpy as np
import pytest

from cliplake.models import clusters, evaluation, terms
from cliplake.models.tier import TierModel, _make_affine_kernel_fn
from cliplake.models.viral import ViralModel
from cliplake.plans.outputs import ScoringRun
from cliplake.queries import content
from cliplake.queries.common import DEFAULT_AS_OF_DATE
from cliplake.session import run_concurrently
from cliplake.sources.tables import TableFolder
from tests.support import data_dir, table, values

SCORING_RUN = ScoringRun(DEFAULT_AS_OF_DATE)


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, data_dir("sf0.01"))


def test_terms_are_unigrams_and_bigrams(spark):
    df = terms.with_terms(
        table(spark, "text string", {"text": "One, two É"}, {"text": None}), "text"
    )
    assert values(df, "terms") == [[], ["one", "two", "é", "one two", "two é"]]


def test_classification_report(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")]
    df = table(
        spark,
        "truth string, category string",
        *({"truth": label, "category": pred} for label, pred in pairs),
    )
    report_df = evaluation.build_classification_report(df, "truth", "category")
    assert values(report_df, *report_df.columns) == [
        ("class", "a", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3),
        ("class", "b", 1, 0, 0, 0, 0, 0),
        ("class", "c", 0, 1, 0, 0, 0, 0),
        ("weighted", "all", 4, 4, 2, 0.5, 0.5, 0.5),
    ]
    empty_report_df = evaluation.build_classification_report(
        df.limit(0), "truth", "category"
    )
    assert values(empty_report_df, *empty_report_df.columns) == [
        ("weighted", "all", 0, 0, 0, 0, 0, 0)
    ]


def test_tier_model_learns_xor_and_assigns_zero_probability_to_unseen_tiers(spark):
    xor_label = "if(id % 2 = id DIV 100, 'high', 'low') AS label_engagement_tier"
    df = spark.range(200).selectExpr(
        "string(id) AS video_id", "id % 2 AS x", "id DIV 100 AS y", xor_label
    )
    scored_df = TierModel.fit(df, ["x", "y", "absent"]).score(df)
    assert (
        scored_df.filter(
            "engagement_tier = label_engagement_tier AND p_medium + p_viral = 0"
        ).count()
        == 200
    )


def test_tier_model_signed_margins_are_between_one_and_two(spark):
    label = "if(id % 3 = 1, 'high', 'low') AS label_engagement_tier"
    df = spark.range(300).selectExpr("string(id) AS video_id", "id % 3 AS x", label)
    margins_df = df.select(
        "x", TierModel.fit(df, ["x"]).margins(df).alias("margins")
    ).distinct()
    signed_margins = np.multiply(
        [margins for _, margins in values(margins_df, "x", "margins")],
        [[-1, 1], [1, -1], [-1, 1]],
    )
    assert 1 <= signed_margins.min() and signed_margins.max() < 2


def test_full_kernel_matrix_is_never_materialized():
    rng = np.random.default_rng(3)
    points, landmarks, weights = (
        rng.normal(size=shape) for shape in ((10_001, 3), (256, 3), (4, 256))
    )
    settings = {
        "means": [0] * 3,
        "deviations": [1] * 3,
        "landmarks": landmarks,
        "hyperparameters": {"gamma": 0.5},
    }
    tracemalloc.start()
    margins, (_, peak_bytes) = (
        _make_affine_kernel_fn(settings, weights)(points),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    kernel = np.exp(-0.5 * np.square(points[:, None] - landmarks).sum(axis=2))
    assert np.allclose(margins, kernel @ weights.T) and peak_bytes < kernel.nbytes / 4


def test_models_fit_single_class_data(spark):
    df = spark.range(5).selectExpr(
        "string(id) AS video_id",
        "0 AS label_is_viral",
        "'low' AS label_engagement_tier",
    )
    assert set(values(ViralModel.fit(df).score(df), "viral_probability")) == {0}
    assert set(values(TierModel.fit(df).score(df), "engagement_tier", "p_low")) == {
        ("low", 1)
    }
