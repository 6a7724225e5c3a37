"""Tests for secret scanning. All credentials are fake, generated from a seeded RNG, and grant no access."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from cliplake.llm import queries
from cliplake.llm.automata import infer_automaton, encode_symbols
from tests.support import table, values

# Synthetic formats as (prefix, body alphabet, body length).
SECRET_FORMATS = {
    "prefixed": ("demo_", string.ascii_letters + string.digits, 30),
    "capitals": ("KEY-", string.ascii_uppercase + "234567", 18),
    "short hex": ("", "0123456789abcdef", 22),
}

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_fake_secret(format_name, seed):
    prefix, alphabet, length = SECRET_FORMATS[format_name]
    return prefix + "".join(
        random.Random(f"{format_name}{seed}").choices(alphabet, k=length)
    )


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = "token|API_KEY|apikey|Passwd|ſecret|toKen|=|: | |'|\"|😀|\n|AKIA|Z9Z9Z9Z9|0123456789ab|abc".split(
    "|"
)


def test_automaton_models_prefix_as_chain_and_random_body_as_self_loop():
    examples = [make_fake_secret("prefixed", seed) for seed in range(300)]
    automaton = infer_automaton(examples)
    assert len(automaton.bits) == len("demo_") + 1 and automaton == infer_automaton(
        examples[::-1]
    )
    assert np.allclose((2 ** -np.array(automaton.bits)).sum(axis=1), 1)

    unseen_secret = make_fake_secret("prefixed", "held out")
    cost = automaton.cost(encode_symbols(unseen_secret))
    assert cost == pytest.approx(30 * np.log2(62), abs=10)
    assert (
        automaton.cost(encode_symbols(unseen_secret.replace("demo_", "test.")))
        > cost + 50
    )


def test_states_with_different_suffixes_are_not_merged():
    automaton = infer_automaton(["xaab"] * 50 + ["yaac"] * 50)
    costs = [
        automaton.cost(encode_symbols(value))
        for value in ("xaab", "yaac", "xaac", "yaab")
    ]
    assert max(costs[:2]) < 1.5 and min(costs[2:]) > 10
