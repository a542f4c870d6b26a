"""Plan sequence packing layouts from a histogram of chunk lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime and
output size depend on the context window, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """``count`` sequences with the same ``runs`` of (length, repeats) and ``free`` spare tokens."""

    free: int
    count: int
    runs: tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: np.ndarray, max_depth: int, num_buckets: int
) -> list[Layout]:
    """Plan layouts for exactly ``histogram[n]`` chunks of each length n; the last n is the window.

    Lengths are rounded up into ``num_buckets`` equal-width buckets. Non-negative least squares
    determines how often to repeat each combination of up to ``max_depth`` buckets that fills the
    window. Repeat counts are rounded, and the remaining chunks are packed greedily by exact length.
    """
    window = len(histogram) - 1
    remaining = histogram.tolist()
    num_buckets = min(num_buckets, window)
    buckets = -(-np.arange(window + 1) * num_buckets // window)
    lengths_by_bucket = [
        np.flatnonzero(buckets == bucket)[::-1].tolist()
        for bucket in range(num_buckets + 1)
    ]

    combinations = integer_partitions(num_buckets, max_depth)
    packing_matrix = np.stack(
        [np.bincount(combo, minlength=num_buckets + 1) for combo in combinations],
        axis=1,
    )
    repeats = non_negative_least_squares(
        packing_matrix.astype(float), np.bincount(buckets, histogram)
    )

    layouts = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        candidate_lengths = [
            lengths_by_bucket[bucket] for bucket in combinations[index]
        ]
        layouts += _fill_sequences(
            candidate_lengths, round(repeats[index]), remaining, window
        )
    return _pack_best_fit(layouts, remaining, window)


def integer_partitions(total: int, max_parts: int) -> list[tuple[int, ...]]:
    """Return all partitions of ``total`` into at most ``max_parts`` ascending positive integers."""
    return [
        (*smaller_parts, total - sum(smaller_parts))
        for count in range(max_parts)
        for smaller_parts in combinations_with_replacement(
            range(1, total // 2 + 1), count
        )
        if total - sum(smaller_parts) >= max(smaller_parts, default=1)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``||matrix @ x - target||`` (Lawson-Hanson method)."""
    columns = np.ascontiguousarray(matrix.T)
    tolerance = 1e-7 * max(np.abs(target).max(), 1)
    passive_set = np.empty(0, int)
    coeffs = np.empty(0)
    gram = np.empty((0, 0))
    # Exact arithmetic never revisits a set of columns; the iteration cap guards against rounding.
    for _ in range(10 * len(target)):
        dual = columns @ (target - coeffs @ columns[passive_set])
        dual[passive_set] = 0
        if dual.max() <= tolerance:
            break
        passive_set = np.append(passive_set, dual.argmax())
        coeffs = np.append(coeffs, 0)
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns[passive_set] @ columns[passive_set[-1]]
        while (
            unconstrained := np.linalg.solve(gram, columns[passive_set] @ target)
        ).min(initial=0) < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = coeffs[negative] / (coeffs[negative] - unconstrained[negative])
            keep_mask = np.arange(len(passive_set)) != negative[step_sizes.argmin()]
            coeffs = (coeffs + step_sizes.min() * (unconstrained - coeffs))[keep_mask]
            passive_set = passive_set[keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        coeffs = unconstrained
    return np.bincount(passive_set, coeffs, len(columns))


def _fill_sequences(
    candidate_lengths: list[list[int]],
    num_sequences: int,
    remaining: list[int],
    window: int,
) -> list[Layout]:
    """Fill up to ``num_sequences`` sequences, decrementing ``remaining`` chunk counts in place."""
    layouts = []
    while num_sequences:
        length_counts = Counter()
        for lengths in candidate_lengths:
            length = next(
                (
                    length
                    for length in lengths
                    if remaining[length] > length_counts[length]
                ),
                None,
            )
            if length is None:
                return layouts
            length_counts[length] += 1
        count = min(
            num_sequences,
            *(
                remaining[length] // repeats
                for length, repeats in length_counts.items()
            ),
        )
        for length, repeats in length_counts.items():
            remaining[length] -= count * repeats
        layouts.append(
            Layout(
                window - sum(length_counts.elements()),
                count,
                tuple(length_counts.items()),
            )
        )
        num_sequences -= count
    return layouts


def _pack_best_fit(
    layouts: list[Layout], remaining: list[int], window: int
) -> list[Layout]:
    """Pack chunks by best-fit decreasing: longest first, each into the fullest sequence it fits."""
    layouts = sorted([*layouts, Layout(window, sum(remaining), ())])
    for length in range(window, 0, -1):
        num_chunks = remaining[length]
        while num_chunks:
            free, count, runs = layouts.pop(bisect_left(layouts, (length,)))
            repeats = min(free // length, num_chunks)
            num_filled = min(count, num_chunks // repeats)
            insort(
                layouts,
                Layout(free - repeats * length, num_filled, (*runs, (length, repeats))),
            )
            if num_filled < count:
                insort(layouts, Layout(free, count - num_filled, runs))
            num_chunks -= num_filled * repeats
    return [layout for layout in layouts if layout.runs]
