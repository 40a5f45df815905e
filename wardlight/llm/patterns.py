"""Plan sequence packing from a length histogram.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends on the sequence length, not on the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile

import numpy as np

Pattern = tuple[int, ...]

# Lengths are quantized into this many classes so that all patterns can be enumerated.
_NUM_LENGTH_CLASSES = 64
# Maximum fraction of the capacity that a fitted pattern may leave unused with actual lengths.
_SLACK = 0.001


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_depth: int = 6
) -> Counter[Pattern]:
    """Return a repeat count for each packing pattern, covering the histogram exactly."""
    remaining = Counter(histogram)
    plan = fit_patterns(remaining, capacity, max_depth)
    for pattern, repeats in plan.items():
        for length in pattern:
            remaining[length] -= repeats
    return pack_best_fit(+remaining, capacity, plan)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int, max_depth: int
) -> Counter[Pattern]:
    """Fit full-capacity patterns of at most `max_depth` lengths that cover most of the histogram.

    Repeat counts for all patterns of length classes are fitted by non-negative least squares and
    rounded. Each class pattern is then filled with actual lengths that sum to the capacity, within
    `_SLACK`.
    """
    num_classes = min(_NUM_LENGTH_CLASSES, capacity)
    class_histograms: list[Counter[int]] = [Counter() for _ in range(num_classes + 1)]
    for length, count in sorted(histogram.items()):
        class_histograms[round(length * num_classes / capacity)][length] = count
    class_patterns = list(_iter_integer_partitions(num_classes, max_depth, num_classes))
    packing_matrix = np.zeros((num_classes + 1, len(class_patterns)))
    for column, class_pattern in enumerate(class_patterns):
        for length_class in class_pattern:
            packing_matrix[length_class, column] += 1
    # Weight residuals by length, since short leftover pieces are easy to pack later.
    weights = np.arange(num_classes + 1.0)
    packing_matrix *= weights[:, None]
    fitted_repeats = nonnegative_least_squares(
        packing_matrix, weights * [counts.total() for counts in class_histograms]
    )
    plan: Counter[Pattern] = Counter()
    for column in np.flatnonzero(fitted_repeats >= 0.5):
        plan.update(
            _fill_slots(
                [
                    class_histograms[length_class]
                    for length_class in class_patterns[column]
                ],
                round(fitted_repeats[column]),
                capacity,
            )
        )
    return plan


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes |matrix x - target|, using the Lawson-Hanson active set method.

    The solution has no more positive entries than the matrix has rows, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    norms = np.maximum(np.linalg.norm(matrix, axis=0), 1e-30)
    for _ in range(30 * len(target)):
        gains = (target - matrix[:, active] @ solution[active]) @ matrix / norms
        gains[active] = 0
        if gains.max() <= 1e-10 * np.linalg.norm(target):
            break
        active = np.append(active, gains.argmax())
        while (unconstrained := np.linalg.lstsq(matrix[:, active], target)[0]).min(
            initial=1
        ) <= 0:
            current = solution[active]
            nonpositive = np.flatnonzero(unconstrained <= 0)
            steps = current[nonpositive] / np.maximum(
                current[nonpositive] - unconstrained[nonpositive], 1e-300
            )
            solution[active] = current + steps.min() * (unconstrained - current)
            solution[active[nonpositive[steps.argmin()]]] = 0
            active = np.delete(active, nonpositive[steps.argmin()])
        solution[active] = unconstrained
    return solution


def pack_best_fit(
    histogram: Mapping[int, int], capacity: int, plan: Mapping[Pattern, int]
) -> Counter[Pattern]:
    """Return `plan` extended with the histogram's lengths, using best-fit decreasing bin packing."""
    patterns_by_space: defaultdict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for pattern, repeats in plan.items():
        patterns_by_space[capacity - sum(pattern)].append((pattern, repeats))
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = min(
                (space for space in patterns_by_space if space >= length),
                default=capacity,
            )
            pattern, available = (
                patterns_by_space[free_space].pop()
                if free_space < capacity
                else ((), count)
            )
            pieces_per_sequence = min(free_space // length, count)
            repeats = min(available, count // pieces_per_sequence)
            patterns_by_space[free_space - pieces_per_sequence * length].append(
                (pattern + (length,) * pieces_per_sequence, repeats)
            )
            if pattern and repeats < available:
                patterns_by_space[free_space].append((pattern, available - repeats))
            if not patterns_by_space[free_space]:
                del patterns_by_space[free_space]
            count -= pieces_per_sequence * repeats
    packed: Counter[Pattern] = Counter()
    for patterns in patterns_by_space.values():
        for pattern, repeats in patterns:
            packed[tuple(sorted(pattern, reverse=True))] += repeats
    return packed


def _iter_integer_partitions(
    total: int, max_parts: int, max_part_size: int
) -> Iterator[Pattern]:
    """Yield the descending integer partitions of `total` with at most `max_parts` parts up to `max_part_size`."""
    if total == 0:
        yield ()
    for first in takewhile(
        lambda size: size * max_parts >= total, range(min(max_part_size, total), 0, -1)
    ):
        yield from (
            (first, *rest)
            for rest in _iter_integer_partitions(total - first, max_parts - 1, first)
        )


def _fill_slots(
    slots: Sequence[Counter[int]], repeats: int, capacity: int
) -> Counter[Pattern]:
    """Plan up to `repeats` full sequences of one length per slot, decrementing the slot counts in place."""
    plan: Counter[Pattern] = Counter()
    while (
        repeats
        and (pattern := _find_best_fit_pattern(slots, capacity))
        and sum(pattern) >= capacity * (1 - _SLACK)
    ):
        num_sequences = min(
            repeats,
            *(
                slot[length] // pattern.count(length)
                for slot, length in zip(slots, pattern)
            ),
        )
        for slot, length in zip(slots, pattern):
            slot[length] -= num_sequences
            if not slot[length]:
                del slot[length]
        plan[pattern] += num_sequences
        repeats -= num_sequences
    return plan


def _find_best_fit_pattern(
    slots: Sequence[Counter[int]], capacity: int
) -> Pattern | None:
    """Choose one length per slot to maximize the sum within `capacity`, breaking ties by highest count."""
    # Subset-sum bitsets: bit s of suffix_sums[i] is set if slots[i:] can sum to s.
    suffix_sums = [1] * (len(slots) + 1)
    for i in reversed(range(1, len(slots))):
        suffix_sums[i] = 0
        for length in slots[i]:
            suffix_sums[i] |= suffix_sums[i + 1] << length
    pattern, free_space = (), capacity
    for slot, reachable_sums in zip(slots, suffix_sums[1:]):
        capacity_mask = (1 << free_space + 1) - 1
        candidates = [
            ((reachable_sums << length & capacity_mask).bit_length(), count, length)
            for length, count in slot.items()
            if count > pattern.count(length)
        ]
        fill_score, _, length = max(candidates, default=(0, 0, 0))
        if not fill_score:
            return None
        pattern, free_space = (*pattern, length), free_space - length
    return pattern
