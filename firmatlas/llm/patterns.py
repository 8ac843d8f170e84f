"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

The histogram has one entry per possible length, so planning time and memory are independent of
the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Down-weight residuals for very short lengths: an unfilled slot costs at most a few tokens of padding.
_SHORT_LENGTH = 8
_SHORT_WEIGHT = 0.09


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Return every combination of one to three lengths that sums to ``capacity``, as zero-padded rows."""
    shortest, middle = np.meshgrid(
        np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1)
    )
    patterns = np.column_stack(
        [(capacity - shortest - middle).ravel(), middle.ravel(), shortest.ravel()]
    )
    return patterns[
        (patterns[:, 0] >= patterns[:, 1]) & (patterns[:, 1] >= patterns[:, 2])
    ]


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern counts to ``histogram`` by weighted non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. The solution has at most as many active patterns as
    there are lengths, so rounding loses little. The inverse Gram matrix is updated incrementally as
    patterns enter or leave the active set, and each pattern's three lengths represent its sparse column.
    """
    size = len(histogram)
    squared_weights = weights**2
    patterns_t = np.ascontiguousarray(patterns.T)
    gram_inv = np.zeros((size, size))
    active = np.empty(0, np.int64)
    counts = np.empty(0)
    rhs = (squared_weights * histogram)[patterns_t].sum(axis=0)
    tolerance = 1e-7 * max(histogram.max(), 1)
    for _ in range(8 * size):
        fitted = np.bincount(patterns[active].ravel(), np.repeat(counts, 3), size)
        gradient = (squared_weights * (histogram - fitted))[patterns_t].sum(axis=0)
        entering = gradient.argmax()
        num_active = len(active)
        weighted_col = squared_weights * np.bincount(patterns[entering], minlength=size)
        gram_col = weighted_col[patterns[active]].sum(axis=1)
        projection = gram_inv[:num_active, :num_active] @ gram_col
        schur_complement = (
            weighted_col[patterns[entering]].sum() - gram_col @ projection
        )
        if gradient[entering] <= tolerance or schur_complement < 1e-9:
            break
        update_vector = np.append(projection, -1)
        gram_inv[num_active, : num_active + 1] = gram_inv[
            : num_active + 1, num_active
        ] = 0
        gram_inv[: num_active + 1, : num_active + 1] += np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, entering)
        counts = np.append(counts, 0)

        while True:
            num_active = len(active)
            unconstrained = gram_inv[:num_active, :num_active] @ rhs[active]
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                break
            # Step towards the unconstrained solution until a count reaches zero, then deactivate that pattern.
            step_sizes = counts[infeasible] / (
                counts[infeasible] - unconstrained[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            counts = np.maximum(counts + step_sizes.min() * (unconstrained - counts), 0)
            update_vector = gram_inv[leaving, :num_active].copy()
            gram_inv[:num_active, :num_active] -= np.outer(
                update_vector, update_vector / update_vector[leaving]
            )
            gram_inv[leaving, :num_active] = gram_inv[num_active - 1, :num_active]
            gram_inv[:num_active, leaving] = gram_inv[:num_active, num_active - 1]
            active[leaving], counts[leaving] = active[-1], counts[-1]
            active, counts = active[:-1], counts[:-1]
        counts = unconstrained
    return np.bincount(active, counts, len(patterns))


def plan_sequences(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return the sequence count per pattern that packs exactly ``histogram[n]`` pieces of each length ``n``.

    The histogram's last index is the sequence capacity. Fitted counts are rounded down and capped
    by the available pieces; the remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = Counter({(capacity,): int(remaining[capacity])})
    remaining[[0, capacity]] = 0
    weights = np.where(np.arange(capacity + 1) <= _SHORT_LENGTH, _SHORT_WEIGHT, 1.0)
    weights[0] = 0
    patterns = enumerate_full_patterns(capacity)
    patterns = patterns[((remaining[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if len(patterns):
        fitted_counts = fit_pattern_counts(patterns, remaining.astype(float), weights)
        for i in np.argsort(-fitted_counts, kind="stable")[
            : np.count_nonzero(fitted_counts)
        ]:
            length_counts = Counter(int(length) for length in patterns[i] if length)
            count = int(
                min(
                    fitted_counts[i] + 1e-6,
                    *(
                        remaining[length] // copies
                        for length, copies in length_counts.items()
                    ),
                )
            )
            plan[tuple(length_counts.elements())] += count
            for length, copies in length_counts.items():
                remaining[length] -= count * copies
    plan.update(best_fit_decreasing(remaining))
    return dict(sorted(item for item in plan.items() if item[1]))


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating all sequences with the same pattern in one step."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = min(
                (
                    space
                    for space, groups in by_free_space.items()
                    if groups and space >= length
                ),
                default=capacity,
            )
            pattern, count = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(count, remaining // per_sequence)
            if pattern and count > num_sequences:
                by_free_space[free_space].append((pattern, count - num_sequences))
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_sequences)
            )
            remaining -= per_sequence * num_sequences
    plan = Counter()
    for groups in by_free_space.values():
        for pattern, count in groups:
            plan[pattern] += count
    return plan
