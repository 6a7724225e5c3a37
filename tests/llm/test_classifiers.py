"""Tests for the language and quality classifiers: held-out accuracy and edge cases."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cliplake.llm import language, quality, queries
from cliplake.llm.heuristics import BAD, GOOD, WordProfile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import data_dir, values


def make_multilingual_rows(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def languages(spark):
    return language.fit_language_model(
        make_documents(spark, make_multilingual_rows(range(20), 100) + EDGE_CASE_ROWS)
    )


def test_ngrams_are_counted_within_each_text():
    counts, has_letter = language.count_ngrams(
        pa.array(["Abab, 12 AB", None, "7", "ÉЖ"]), 3, 18
    )
    assert has_letter.tolist() == [True, False, False, True]
    for row, normalized in ((0, " abab ab"), (3, " éж")):
        expected = Counter(
            f"{normalized}  "[start : start + n]
            for start in range(len(normalized))
            for n in (1, 2, 3)
        )
        row_slice = slice(*counts.offsets[row : row + 2])
        assert sorted(
            counts.values[row_slice][counts.columns[row_slice] > 0]
        ) == sorted(expected.values())


def test_identifies_language_of_short_unseen_texts(spark, languages):
    docs = make_documents(spark, make_multilingual_rows(range(100, 150), 4))
    predictions = language.identify_languages(docs, languages)
    assert (
        predictions.where(
            "lang = lang_pred AND score BETWEEN 0.9 AND 1 AND label = 'mine'"
        ).count()
        == 150
    )


def test_language_identification_handles_edge_cases(spark, languages):
    mixed_language_row = (
        1,
        f"{generate_text(1, 3000, 'east')} {generate_text(2, 9000, 'south')}",
    )
    docs = make_documents(spark, [*EDGE_CASE_ROWS[:-1], mixed_language_row])
    predictions = language.identify_languages(docs, languages)
    assert values(predictions.where("lang_pred = 'und' AND score = 0"), "doc_id") == [
        9000,
        9001,
        9002,
        9005,
    ]
    assert values(predictions.where("lang_pred = 'south'"), "doc_id") == [1]
    filtered = language.filter_by_language(docs, languages, ["north"])
    assert filtered.columns == docs.columns and values(filtered, "doc_id") == [
        None,
        9003,
        9004,
        9004,
        9005,
    ]


def test_identical_languages_tie_and_empty_model_predicts_undetermined(spark):
    docs = make_documents(spark, [(1, "abc", "y"), (2, "abc", "x"), (3, "42", None)])
    tied = language.identify_languages(
        docs.where("doc_id = 1"), language.fit_language_model(docs)
    )
    assert values(tied, "lang_pred", "score") == [("x", 0.5)]
    empty_model = language.fit_language_model(make_documents(spark, []))
    assert set(
        values(language.identify_languages(docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert values(language.filter_by_language(docs, empty_model), "doc_id") == [1, 2]
    assert language.identify_languages(make_documents(spark, []), empty_model).isEmpty()


def test_posteriors_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        normalized = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower()))
        return Counter(
            f"{normalized}  "[start : start + n]
            for start in range(len(normalized))
            for n in (1, 2, 3)
        )

    train_rows = [(1, "Abba cab", "x"), (2, "cabbac", "x"), (3, "bad, dab", "y")]
    test_texts = ["ab", "da cb", "b"]
    counts = {
        label: sum(
            (count_ngrams(text) for _, text, lang in train_rows if lang == label),
            Counter(),
        )
        for label in "xy"
    }
    model = language.fit_language_model(
        make_documents(spark, train_rows), smoothing=0.5
    )
    predictions = language.identify_languages(
        make_documents(spark, enumerate(test_texts)), model
    )
    for text, predicted, score in values(predictions, "text", "lang_pred", "score"):
        joint = {"x": 2.0, "y": 1.0}
        for label, ngram in product(joint, count_ngrams(text).elements()):
            joint[label] *= (counts[label][ngram] + 0.5) / (
                counts[label].total() + 0.5 * (2**18 - 1)
            )
        best_label = max(joint, key=joint.get)
        assert (predicted, score) == (
            best_label,
            pytest.approx(joint[best_label] / sum(joint.values()), rel=1e-4),
        )


def test_requested_bucket_count_is_preserved_with_many_languages(spark):
    docs = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS lang", "'abc' AS text"
    )
    assert language.fit_language_model(docs, bits=18).log_probabilities.shape == (
        40,
        2**18,
    )
    with pytest.raises(ValueError, match="fewer bits"):
        language.fit_language_model(docs, bits=22)


def test_rejects_unknown_language_and_gibberish_despite_high_posterior(spark):
    train_rows = [
        row for row in make_multilingual_rows(range(20), 100) if row[2] != "east"
    ]
    consonants = " ".join(
        "".join(random.Random(seed).choices("bcdfghjklmnpqrstvwxz", k=6))
        for seed in range(80)
    )
    docs = make_documents(
        spark,
        enumerate(
            [
                generate_text(901),
                generate_text(902, 3, "south"),
                generate_text(903, 120, "east"),
                consonants,
            ],
            1,
        ),
    )
    model = language.fit_language_model(make_documents(spark, train_rows))
    assert values(
        language.identify_languages(docs, model).where("score > 0.9"), "doc_id"
    ) == [1, 2, 3, 4]
    assert values(language.filter_by_language(docs, model), "doc_id") == [1, 2]


def test_language_identification_tolerates_invalid_utf8(spark, languages):
    docs = spark.range(1).selectExpr(
        "concat('the thing ', CAST(X'FFC3' AS string)) AS text"
    )
    assert values(language.identify_languages(docs, languages), "lang_pred") == [
        "north"
    ]


def test_language_accuracy_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    predictions = queries.predicted_languages(spark, folder).join(
        queries.read_documents(spark, folder), "doc_id"
    )
    is_correct = values(
        predictions.where("held_out").selectExpr("lang = lang_pred AS hit"), "hit"
    )
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.9, 0.6, 0.4, 0.75, 0.5], [0.95, 0.9, 0.97, 0.7, 0.85]])
    is_good = rng.random(100_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies[is_good.astype(int)]
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01) and np.allclose(
        model.accuracies, accuracies, atol=0.02
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def generate_junk_text(seed):
    words = generate_text(seed).split()
    variants = [
        [word + random.Random(word).choice("#$%") * 3 for word in words],
        [word.upper() + "!!" for word in words[:20]] * 6,
        [word for word in words[:3] for _ in range(40)],
    ]
    return " ".join(variants[seed % 3])


def test_heuristic_metrics_match_python_reference():
    def compute_metrics(words):
        lowered = split_words(" ".join(words))
        trigrams = list(zip(lowered, lowered[1:], lowered[2:], strict=False))
        is_repeat = [
            word == previous
            for word, previous in zip(lowered, [None, *lowered], strict=False)
        ]
        totals = {
            "word_length": sum(map(len, words)),
            "plain_words": sum(map(str.isalpha, words)),
            "short_plain_words": sum(
                w.isalpha() and len(w) <= 3 and not is_repeat[i]
                for i, w in enumerate(words)
            ),
            "words_with_symbols": sum(bool(set(word) & set("#$%")) for word in words),
            "words_without_letters": sum(
                not any(map(str.isalpha, word)) for word in words
            ),
            "words_in_capitals": sum(
                word.isupper() and len(word) > 1 for word in words
            ),
            "sentence_ends": sum(bool(set(word) & set(".!?")) for word in words),
            "stutters": sum(is_repeat),
            "repeated_triples": len(trigrams) - len(set(trigrams)),
        }
        return {name: total / max(len(words), 1) for name, total in totals.items()}

    texts = [
        *map(generate_junk_text, range(3)),
        *(generate_text(1, 200, lang) for lang in SYLLABLES),
        "",
        "12 345 ... !!!",
        "a A",
    ]
    actual = WordProfile(pa.array(texts)).measures()
    for i, text in enumerate(texts):
        assert {name: metric[i] for name, metric in actual.items()} == pytest.approx(
            compute_metrics(text.split())
        )


def test_quality_model_trains_on_bounded_sample_and_scores_edge_cases(spark):
    corpus = [
        (seed, generate_junk_text(seed) if seed % 5 == 0 else generate_text(seed))
        for seed in range(400)
    ]
    model = quality.fit_quality_model(
        make_documents(spark, corpus + EDGE_CASE_ROWS), max_examples=150
    )
    assert 140 <= model.examples <= 150 and model.labels.good_share == pytest.approx(
        0.8, abs=0.02
    )

    docs = make_documents(
        spark,
        [(seed, generate_junk_text(seed)) for seed in range(1000, 1030)]
        + EDGE_CASE_ROWS[:-1],
    )
    scored = quality.score_quality(docs, model)
    assert values(scored.where("kept"), "doc_id") == [None, 9003, 9004, 9004, 9005]
    assert values(scored.where("score = 0"), "doc_id") == [9000, 9001, 9002]
    filtered = quality.filter_by_quality(docs, model)
    assert (
        filtered.columns == docs.columns
        and filtered.where("score = 'mine'").count() == 5
    )


def generate_cjk_text(seed):
    rng = random.Random(seed)
    characters = [chr(0x4E00 + offset) for offset in range(3000)]
    return "".join(
        "".join(rng.choices(characters, k=rng.randint(5, 14))) + punctuation
        for punctuation in "，，。" * 10
    )


@pytest.mark.parametrize("in_training", [0, 50])
def test_cjk_text_is_not_classified_as_junk(spark, in_training):
    corpus = [
        (seed, generate_junk_text(seed) if seed % 5 == 0 else generate_text(seed))
        for seed in range(300)
    ]
    model = quality.fit_quality_model(
        make_documents(
            spark,
            corpus + [(seed, generate_cjk_text(seed)) for seed in range(in_training)],
        )
    )
    docs = make_documents(
        spark,
        [(seed, generate_cjk_text(seed)) for seed in range(100, 200)]
        + [(0, "买买买###" * 50)],
    )
    assert values(quality.filter_by_quality(docs, model), "doc_id") == list(
        range(100, 200)
    )


def test_quality_filter_retains_entire_clean_corpus(spark):
    docs = make_documents(
        spark,
        [
            (seed, generate_text(seed).replace(".", "" if seed % 4 == 0 else "."))
            for seed in range(200)
        ],
    )
    model = quality.fit_quality_model(docs, max_words=6000)
    assert (
        model.examples == 50 and quality.filter_by_quality(docs, model).count() == 200
    )


def test_empty_training_set_gives_neutral_quality_score(spark):
    model = quality.fit_quality_model(make_documents(spark, []))
    assert quality.score_quality(make_documents(spark, []), model).isEmpty()
    assert values(
        quality.score_quality(make_documents(spark, [(1, "word")]), model),
        "score",
        "kept",
    ) == [(0.5, True)]


def test_quality_predictions_agree_with_unseen_labels(spark):
    folder = data_dir("sf0.01")
    scored = queries.quality_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    retention_rate = scored.toPandas().groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.1
