"""Banded bit-parallel edit distance between two sequences (Myers, 1999; Ukkonen, 1985).

The dynamic programming matrix is processed in strips of rows. Each strip is encoded as a big-integer bit vector, so a
whole column takes only a few operations, and only columns inside the diagonal band are computed. Processing stops at
the first strip whose entire last row exceeds the limit, so long, dissimilar texts are rejected early.
"""

from collections.abc import Iterator

import numpy as np

STRIP_ROWS = 2**11


def _sweep(
    strip: list[int], columns: list[int], steps_above: list[int]
) -> Iterator[int]:
    """Yield the horizontal deltas along the bottom of a strip, given the deltas along its top."""
    match_masks: dict[int, int] = {}
    for row, token in enumerate(strip):
        match_masks[token] = match_masks.get(token, 0) | 1 << row
    full_mask = (1 << len(strip)) - 1
    last_row = len(strip) - 1
    pos_v, neg_v = full_mask, 0
    for token, delta in zip(columns, steps_above, strict=True):
        eq = match_masks.get(token, 0)
        x_v, eq = eq | neg_v, eq | (delta < 0)
        x_h = (((eq & pos_v) + pos_v) ^ pos_v) | eq
        pos_h = neg_v | (full_mask ^ (x_h | pos_v))
        neg_h = pos_v & x_h
        yield (pos_h >> last_row & 1) - (neg_h >> last_row)
        pos_h = pos_h << 1 | (delta > 0)
        neg_h = neg_h << 1 | (delta < 0)
        pos_v = full_mask & (neg_h | (full_mask ^ (x_v | pos_h)))
        neg_v = pos_h & x_v


def _banded_edit_distance(
    left: np.ndarray, right: np.ndarray, limit: int
) -> int | None:
    length_diff = len(right) - len(left)
    if abs(length_diff) > limit:
        return None
    slack = (limit - abs(length_diff)) // 2
    deltas = np.ones(len(right), np.int64)
    start = 0
    corner_distance = 0
    lower_bound = length_diff
    for top in range(0, len(left), STRIP_ROWS):
        strip = left[top : top + STRIP_ROWS]
        prev_start = start
        start = max(top + min(length_diff, 0) - slack, 0)
        end = min(top + len(strip) + max(length_diff, 0) + slack, len(right))
        corner_distance += deltas[prev_start:start].sum() + len(strip)
        deltas[start:end] = list(
            _sweep(
                strip.tolist(), right[start:end].tolist(), deltas[start:end].tolist()
            )
        )
        distances = corner_distance + np.append(0, deltas[start:end].cumsum())
        lower_bound = (
            distances
            + np.abs(np.arange(start, end + 1) - top - len(strip) - length_diff)
        ).min()
        if lower_bound > limit:
            return None
    return int(lower_bound)


def bounded_edit_distance(
    left: np.ndarray, right: np.ndarray, limit: int
) -> int | None:
    """Return the Levenshtein distance between two integer sequences, or ``None`` if it exceeds ``limit``.

    Strips the common prefix and suffix and tries narrow bands first, so long near-duplicates are cheap to compare.
    """
    for _ in ("start", "end"):
        min_length = min(len(left), len(right))
        prefix_length = np.append(
            left[:min_length] != right[:min_length], True
        ).argmax()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    band_width = STRIP_ROWS
    while (
        distance := _banded_edit_distance(left, right, min(band_width, limit))
    ) is None and band_width < limit:
        band_width *= 4
    return distance
