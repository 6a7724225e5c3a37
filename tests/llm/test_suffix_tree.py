"""Test the suffix-tree language model against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cliplake.llm import queries, suffix_tree
from cliplake.llm.contexts import CANDIDATE_WEIGHTS
from cliplake.llm.suffix_tree import fit_and_score, fit_suffix_tree, score_texts
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, split_words
from tests.support import data_dir, values

END_TOKEN = " "
SETTINGS = {"max_depth": 3, "min_divergence": 3.3}


def tokens_with_contexts(text):
    """Yield each token with its contexts (suffixes of the preceding tokens), shortest first."""
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    for position in range(1, len(tokens)):
        depths = range(min(SETTINGS["max_depth"], position) + 1)
        yield tokens[position], [
            tuple(tokens[position - depth : position]) for depth in depths
        ]


class ReferenceModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for token, contexts in (
            pair for text in texts for pair in tokens_with_contexts(text)
        ):
            for context in contexts:
                self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.weights = {}
        for context in self.totals:
            if context:
                gain, weight = max(
                    (self.gain(context, weight), weight) for weight in CANDIDATE_WEIGHTS
                )
                if gain >= SETTINGS["min_divergence"]:
                    self.weights[context] = weight

    def gain(self, context, weight):
        def leave_one_out(context, token):
            return (self.after[context][token] - 1) / max(self.totals[context] - 1, 1)

        def ratio(token):
            return leave_one_out(context, token) and leave_one_out(
                context, token
            ) / leave_one_out(context[1:], token)

        return sum(
            count * math.log(1 - weight + weight * ratio(token))
            for token, count in self.after[context].items()
        )

    def score(self, text):
        in_vocab, base_log_prob, log_prob = [], 0, 0
        for token, contexts in tokens_with_contexts(text):
            in_vocab.append(token in self.after[()])
            prob = (self.after[()][token] + 1) / (
                self.totals[()] + len(self.after[()]) + 1
            )
            base_log_prob += math.log10(prob)
            for context in filter(self.weights.__contains__, contexts):
                prob += self.weights[context] * (
                    self.after[context][token] / self.totals[context] - prob
                )
            log_prob += math.log10(prob)
        return (
            len(in_vocab),
            sum(in_vocab),
            pytest.approx(base_log_prob),
            pytest.approx(log_prob),
        )


def generate_phrases(seed):
    rng = random.Random(seed)
    phrases = [
        "one two three",
        "four two five",
        "Six ONE two seven",
        "É",
        "é",
        *(f"w{n}" for n in range(12)),
    ]
    return "begin " + " ".join(rng.choices(phrases, k=40)) + f" rare{seed}"


@pytest.fixture(scope="module")
def training():
    return [(seed, generate_phrases(seed)) for seed in range(150)] + [
        row for row in EDGE_CASE_ROWS if row[0] != 9003
    ]


@pytest.mark.parametrize("share", [1e-6, 0.002, 1.0])
def test_scores_match_reference_model(spark, training, share):
    reference = ReferenceModel(row[1] for row in training)
    model = fit_suffix_tree(
        make_documents(spark, training), **SETTINGS, broadcast_share=share
    )
    assert {(END_TOKEN,), ("two",), ("four", "two"), ("six", "one", "two")} <= set(
        reference.weights
    )
    assert ("w1", "w2") not in reference.weights
    retained_count = (model.smoothing.weights > 0).sum() + sum(
        row.contexts for row in model.branches.collect()
    )
    assert (
        retained_count == len(reference.weights)
        and model.train_tokens == reference.totals[()]
    )

    docs_df = make_documents(
        spark,
        [(seed, generate_phrases(seed)) for seed in range(140, 170)] + EDGE_CASE_ROWS,
    )
    scored_df = score_texts(docs_df, model)
    expected = [
        (doc_id, *reference.score(text))
        for doc_id, text in values(docs_df, "doc_id", "text")
    ]
    assert values(scored_df, *scored_df.columns) == expected


def test_retains_context_seen_twice_in_large_corpus(spark):
    rows = [(doc_id, "a b c " * 1000) for doc_id in range(50)] + [
        (50, "a scarce pair"),
        (51, "b scarce pair"),
    ]
    reference = ReferenceModel(row[1] for row in rows)
    model = fit_suffix_tree(make_documents(spark, rows), **SETTINGS)
    assert ("scarce",) in reference.weights and reference.totals[()] > 150_000

    docs_df = make_documents(
        spark,
        [
            (1, "c scarce pair"),
            (1, "c scarce pair"),
            (1, "c scarce a b"),
            (None, "scarce pair"),
        ],
    )
    actual = sorted(score_texts(docs_df, model).collect(), key=lambda row: row.n_tokens)
    expected = sorted(
        ((row.doc_id, *reference.score(row.text)) for row in docs_df.collect()),
        key=lambda row: row[1],
    )
    assert [tuple(row) for row in actual] == expected


def test_fit_and_score_multiple_passes_and_tree_size_limit_preserve_scores(
    spark, training, no_broadcast, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_HOME", 20_000)
    monkeypatch.setattr(suffix_tree, "MIN_BROADCAST_SHARE", 0.004)
    rows = [*training, (9003, LONG_TEXT)]
    test_rows = [(seed, generate_phrases(seed)) for seed in range(150, 170)]
    reference = ReferenceModel(row[1] for row in rows)
    train_df = make_documents(spark, rows)
    test_df = make_documents(spark, test_rows)
    model = fit_suffix_tree(train_df, **SETTINGS, broadcast_share=1e-9)
    assert 1 < model.smoothing.tree.size <= 1 + SETTINGS["max_depth"] * 2 / 0.004

    expected = [
        (doc_id, *reference.score(text))
        for doc_id, text in values(train_df.union(test_df), "doc_id", "text")
    ]
    two_step_df = score_texts(train_df.union(test_df), model)
    one_step_df = fit_and_score(train_df, test_df, **SETTINGS)
    assert (
        values(two_step_df, *two_step_df.columns)
        == expected
        == values(one_step_df, *two_step_df.columns)
    )


def test_invalid_utf8_bytes_are_treated_as_regular_tokens(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'FFC320FFC32061' AS string) AS text"
    )
    assert values(
        fit_and_score(docs_df, docs_df.limit(0)), "n_tokens", "n_known", "train_tokens"
    ) == [(4, 4, 4)]


def test_empty_training_set_scores_tokens_as_unknown_with_probability_one(spark):
    model = fit_suffix_tree(make_documents(spark, []))
    scored_df = score_texts(make_documents(spark, [(1, "a b")]), model)
    assert values(scored_df, *scored_df.columns) == [(1, 3, 0, 0, 0)]
    assert score_texts(make_documents(spark, []), model).isEmpty()
    assert fit_and_score(make_documents(spark, []), make_documents(spark, [])).isEmpty()


def test_contexts_improve_held_out_likelihood(spark):
    held_out = (
        queries.text_likelihoods(spark, data_dir("sf0.01")).where("held_out").toPandas()
    )
    assert len(held_out) > 100 and (held_out.score > held_out.base_score).mean() > 0.8
