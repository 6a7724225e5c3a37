"""Tests that a saved and reloaded model scores unseen texts exactly as the original does."""

import pytest
from pyspark.errors import AnalysisException

from cliplake.llm.language import LanguageModel, fit_language_model, identify_languages
from cliplake.llm.quality import QualityModel, fit_quality_model, score_quality
from cliplake.llm.suffix_tree import SuffixTreeModel, fit_suffix_tree, score_texts
from cliplake.session import scratch_scope
from tests.llm.corpus import make_documents, generate_text
from tests.support import values


def make_corpus(spark, doc_ids):
    languages = ("north", "south")
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 40, languages[doc_id % 2]),
            languages[doc_id % 2],
        )
        for doc_id in doc_ids
    ]
    # The junk text is synthetic test data.
    return make_documents(
        spark, [*clean_rows, (-1, "BUY!!! NOW### " * 20, "north"), (-2, None)]
    )


@pytest.mark.parametrize(
    ("kind", "fit", "apply", "verdict"),
    [
        (LanguageModel, fit_language_model, identify_languages, "lang_pred"),
        (QualityModel, fit_quality_model, score_quality, "kept"),
        (SuffixTreeModel, fit_suffix_tree, score_texts, "base_score"),
    ],
)
def test_saved_model_round_trips_after_scratch_cleanup(
    spark, tmp_path, kind, fit, apply, verdict
):
    unseen_docs = make_corpus(spark, range(100, 110))
    with scratch_scope(spark):
        model = fit(make_corpus(spark, range(30)))
        expected = values(apply(unseen_docs, model), "doc_id", verdict, "score")
        model.save(spark, str(tmp_path))
    assert (
        values(
            apply(unseen_docs, kind.load(spark, str(tmp_path))),
            "doc_id",
            verdict,
            "score",
        )
        == expected
    )


def test_saved_model_cannot_be_overwritten_or_loaded_as_wrong_type(spark, tmp_path):
    model = fit_language_model(make_documents(spark, []))
    model.save(spark, str(tmp_path))
    assert LanguageModel.load(spark, str(tmp_path)).languages == []
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no quality model"):
        QualityModel.load(spark, str(tmp_path))
