"""Probabilistic automata for credential formats, inferred by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree. Starting from the root, each state is merged into an earlier one unless a
Hoeffding test distinguishes their suffix distributions. A fixed prefix therefore remains a chain of states, while a
random body collapses into a loop.
"""

import math
import string
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Credential characters, grouped into classes that formats tend to use in full. Hex letters form separate classes.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/_.=-",
)
ALPHABET = "".join(CHAR_CLASSES)
END_SYMBOL = len(ALPHABET)
NUM_SYMBOLS = END_SYMBOL + 1

# Translation table from bytes to symbols. Bytes outside the alphabet map to END_SYMBOL.
_BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) % NUM_SYMBOLS for byte in range(256))

# Events used to compare states: one per symbol and one per character class. Classes reveal differences in fewer examples.
_EVENT_MATRIX = np.vstack(
    [
        np.eye(NUM_SYMBOLS),
        [
            [*(char in char_class for char in ALPHABET), 0]
            for char_class in CHAR_CLASSES
        ],
    ]
)


def encode_symbols(value: str) -> bytes:
    return value.encode().translate(_BYTE_TO_SYMBOL) + bytes([END_SYMBOL])


def _witten_bell_costs(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's cost in bits with Witten-Bell smoothing: more distinct symbols give unseen ones more weight."""
    num_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return -np.log2(
        (counts + num_distinct / NUM_SYMBOLS)
        / (counts.sum(axis=-1, keepdims=True) + num_distinct)
    )


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with initial state 0.

    ``bits`` holds the transition costs and ``targets`` the next states, both indexed by state and symbol.
    """

    bits: list[list[float]]
    targets: list[list[int]]

    def cost(self, symbols: bytes, max_cost: float = math.inf) -> float:
        """Return the negative log2 probability of ``symbols``, or infinity as soon as it exceeds ``max_cost``."""
        state = 0
        total = 0.0
        bits = self.bits
        targets = self.targets
        for symbol in symbols:
            total += bits[state][symbol]
            if total > max_cost:
                return math.inf
            state = targets[state][symbol]
        return total

    @classmethod
    def of_pairs(
        cls, bigram_counts: np.ndarray, smoothing: float = 0.01
    ) -> "Automaton":
        """Build a first-order Markov chain from bigram counts, mixing in a uniform distribution with weight ``smoothing``."""
        probs = (1 - smoothing) * 2 ** -_witten_bell_costs(
            bigram_counts
        ) + smoothing / NUM_SYMBOLS
        next_states = [(symbol + 1) % NUM_SYMBOLS for symbol in range(NUM_SYMBOLS)]
        return cls(
            np.roll(-np.log2(probs), 1, axis=0).tolist(), [next_states] * NUM_SYMBOLS
        )


@dataclass(eq=False, slots=True)
class _State:
    """A prefix tree node. ``number`` is assigned when the node is promoted to a state of the automaton."""

    seen: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)
    number: int | None = None

    def counts(self) -> np.ndarray:
        return np.bincount(list(self.seen), list(self.seen.values()), NUM_SYMBOLS)


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in encode_symbols(example):
            state.seen[symbol] += 1
            if symbol != END_SYMBOL:
                state = state.children.setdefault(symbol, _State())
    return root


def _are_states_compatible(
    target: _State, candidate: _State, significance: float
) -> bool:
    """Return whether the two states, and all their corresponding descendants, pass the Hoeffding test on every event."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        left_total = left.seen.total()
        right_total = right.seen.total()
        if right_total > scale**2:
            differences = _EVENT_MATRIX @ (
                left.counts() / left_total - right.counts() / right_total
            )
            if np.abs(differences).max() > scale * (
                left_total**-0.5 + right_total**-0.5
            ):
                return False
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in left.children.keys() & right.children
            ]
    return True


def _merge_subtree(target: _State, candidate: _State) -> Iterator[tuple[_State, int]]:
    """Merge the candidate's subtree and counts into ``target``, yielding the transitions added to promoted states."""
    stack = [(target, candidate)]
    while stack:
        dest, source = stack.pop()
        dest.seen.update(source.seen)
        for symbol, child in source.children.items():
            if dest.children.setdefault(symbol, child) is not child:
                stack.append((dest.children[symbol], child))
            elif dest.number is not None:
                yield dest, symbol


def _get_transition_targets(state: _State) -> list[int]:
    """Return the next state for each symbol. Unseen symbols fall back to the most frequent transition."""
    fallback = (
        state.children[max(state.children, key=state.seen.get)]
        if state.children
        else state
    )
    return [
        state.children.get(symbol, fallback).number for symbol in range(NUM_SYMBOLS)
    ]


def _count_subtree_symbols(state: _State) -> np.ndarray:
    total, stack = _State(), [state]
    while stack:
        state = stack.pop()
        total.seen.update(state.seen)
        stack += state.children.values()
    return total.counts()


def infer_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton from one or more examples over ``ALPHABET``. The result does not depend on their order.

    A low-count state is compatible with many others, so it is merged into the one that best predicts the symbols
    of its subtree.
    """
    root = _build_prefix_tree(sorted(examples))
    root.number, states, frontier = (
        0,
        [root],
        deque((root, symbol) for symbol in root.children),
    )
    while frontier:
        parent, symbol = frontier.popleft()
        candidate = parent.children[symbol]
        if compatible := [
            state
            for state in states
            if _are_states_compatible(state, candidate, significance)
        ]:
            costs = _witten_bell_costs(
                np.array([state.counts() for state in compatible])
            ) @ _count_subtree_symbols(candidate)
            parent.children[symbol] = compatible[costs.argmin()]
            frontier.extend(_merge_subtree(parent.children[symbol], candidate))
        else:
            candidate.number = len(states)
            states.append(candidate)
            frontier.extend((candidate, symbol) for symbol in candidate.children)
    return Automaton(
        _witten_bell_costs(np.array([state.counts() for state in states])).tolist(),
        [*map(_get_transition_targets, states)],
    )
