"""Plan how to pack pieces into sequences using only the histogram of their lengths.

Implements non-negative least squares (NNLS) histogram packing (Krell et al., 2021). The cost
depends on the sequence length, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LENGTH_GRID_SIZE = 256
MAX_PACKING_DEPTH = 3
MAX_PADDING_FRACTION = 0.01

PackingPattern = tuple[Counter, int]


class PackingSlot(NamedTuple):
    """Placement of the pieces of one length whose index is in ``[first, stop)``.

    Positions are global token offsets across all sequences. Pieces are placed in contiguous groups
    of ``together``; the first group starts at ``position`` and each next one ``stride`` later.
    """

    length: int
    first: int
    stop: int
    position: int
    together: int
    stride: int


def iter_size_combinations(
    total: int, depth: int, min_size: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield all sorted tuples of ``depth`` sizes that sum to ``total``. Size 0 means no piece."""
    if depth == 1:
        yield (total,)
        return
    for size in range(min_size, total // depth + 1):
        yield from (
            (size, *rest)
            for rest in iter_size_combinations(total - size, depth - 1, size)
        )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0 (Lawson-Hanson algorithm).

    The solution has at most one non-zero per matrix row, so rounding it adds little error.
    """
    columns = np.ascontiguousarray(matrix.T)
    support, values = np.empty(0, int), np.empty(0)
    for _ in range(10 * len(target)):
        neg_gradient = columns @ (target - values @ columns[support])
        neg_gradient[support] = 0
        if neg_gradient.max(initial=0) <= 1e-9 * np.abs(target).max():
            break
        support, values = np.append(support, neg_gradient.argmax()), np.append(
            values, 0
        )
        while True:
            basis = columns[support]
            unconstrained = np.linalg.solve(basis @ basis.T, basis @ target)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                values = unconstrained
                break
            step_sizes = values[infeasible] / (
                values[infeasible] - unconstrained[infeasible]
            )
            values = np.maximum(values + step_sizes.min() * (unconstrained - values), 0)
            support, values = (
                np.delete(x, infeasible[step_sizes.argmin()]) for x in (support, values)
            )
    solution = np.zeros(len(columns))
    solution[support] = values
    return solution


def _consume_pattern(
    remaining: np.ndarray, lengths: Counter, max_repeats: float = np.inf
) -> PackingPattern:
    """Subtract a pattern from the histogram in place as often as it fits, up to ``max_repeats``."""
    repeats = int(
        min(max_repeats, *(remaining[length] // n for length, n in lengths.items()))
    )
    for length, n in lengths.items():
        remaining[length] -= n * repeats
    return lengths, repeats


def _find_longest_available(
    remaining: np.ndarray, reserved: Counter, low: int, high: int
) -> int:
    """Return the largest length in ``(low, high]`` with an unreserved piece, or 0 if none."""
    candidates = low + 1 + np.flatnonzero(remaining[low + 1 : high + 1])[::-1]
    return next(
        (int(length) for length in candidates if remaining[length] > reserved[length]),
        0,
    )


def _iter_nnls_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield the patterns that NNLS selects on binned lengths, mapped back to actual lengths."""
    window = len(remaining) - 1
    bin_width = -(-window // LENGTH_GRID_SIZE)
    num_bins = window // bin_width
    combinations = np.array(list(iter_size_combinations(num_bins, MAX_PACKING_DEPTH)))
    matrix = (combinations[None] == np.arange(1, num_bins + 1)[:, None, None]).sum(
        axis=2, dtype=float
    )
    target = (
        remaining[1 : 1 + num_bins * bin_width]
        .reshape(num_bins, bin_width)
        .sum(axis=1, dtype=float)
    )
    counts = np.rint(non_negative_least_squares(matrix, target))
    for combination, repeats_left in zip(combinations[counts > 0], counts[counts > 0]):
        while repeats_left:
            lengths = Counter()
            for bin_index in combination[combination > 0]:
                lengths[
                    _find_longest_available(
                        remaining,
                        lengths,
                        (bin_index - 1) * bin_width,
                        bin_index * bin_width,
                    )
                ] += 1
            if 0 in lengths:
                break
            yield (pattern := _consume_pattern(remaining, lengths, repeats_left))
            repeats_left -= pattern[1]


def _iter_greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield greedy longest-first patterns whose padding is within ``MAX_PADDING_FRACTION``."""
    window = len(remaining) - 1
    first_length = window
    while first_length := _find_longest_available(
        remaining, Counter(), 0, first_length
    ):
        lengths = Counter([first_length])
        capacity = window - first_length
        while length := _find_longest_available(remaining, lengths, 0, capacity):
            lengths[length] += 1
            capacity -= length
        if capacity <= MAX_PADDING_FRACTION * window:
            yield _consume_pattern(remaining, lengths)
        else:
            first_length -= 1


def plan_slots(histogram: np.ndarray) -> list[PackingSlot]:
    """Assign every piece to a slot, given the piece counts for lengths 0 to the sequence length.

    Pieces that neither NNLS nor the greedy pass can pack efficiently are concatenated at the end.
    Only those pieces may cross a sequence boundary.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    patterns = [
        _consume_pattern(remaining, Counter([window])),
        *_iter_nnls_patterns(remaining),
        *_iter_greedy_patterns(remaining),
    ]
    leftovers = [
        (Counter([int(length)]), int(remaining[length]))
        for length in np.flatnonzero(remaining)[::-1]
    ]
    slots = []
    assigned_counts = Counter()
    position = 0
    for index, (lengths, repeats) in enumerate([*patterns, *leftovers]):
        stride = window if index < len(patterns) else sum(lengths)
        offset = 0
        for length, n in sorted(lengths.items(), reverse=True):
            first, assigned_counts[length] = (
                assigned_counts[length],
                assigned_counts[length] + n * repeats,
            )
            slots.append(
                PackingSlot(
                    length, first, assigned_counts[length], position + offset, n, stride
                )
            )
            offset += n * length
        position += repeats * stride
    return slots
