"""Plan sequence packing from a histogram of chunk lengths, using linear grouping.

Large chunks are sorted into groups of equal cardinality and rounded up to their group's maximum length.
With few distinct sizes, a linear program (LP) finds the cheapest mix of sequence configurations. Actual
lengths then replace the rounded ones, and small chunks fill the remaining capacity by
best fit (Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time", 1981).

Sequences with the same chunk lengths are represented as one run, so neither the runtime nor the plan
size grows with the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

NUM_SIZE_GROUPS = 256
SMALL_CHUNK_FRACTION = 1 / 16

# The LP solver stops within this relative optimality gap, or after this many pivots per size.
TOLERANCE = 1e-4
PIVOTS_PER_SIZE = 4


class Run(NamedTuple):
    """A count of ``sequences`` with the same free capacity (``room``) and ``(length, count)`` contents."""

    room: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()


def plan_packing(
    length_counts: Mapping[int, int], capacity: int, groups: int = NUM_SIZE_GROUPS
) -> list[Run]:
    """Return runs of sequences that together hold ``length_counts[length]`` chunks of each length."""
    if any(not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if SMALL_CHUNK_FRACTION * capacity < length < capacity
    }
    runs, remaining = [], Counter(length_counts)
    if large_counts:
        sizes, demand = np.array(list(_linear_groups(large_counts, groups).items())).T
        (configurations, usage), pending = solve_packing_lp(
            sizes, demand, capacity
        ), sorted(large_counts.items())
        for configuration, num_sequences in zip(configurations.T.astype(int), usage):
            runs += _fill_slots(
                np.repeat(sizes, configuration).tolist(),
                int(num_sequences + 1e-6),
                pending,
                capacity,
            )
    for run in runs:
        for length, per_sequence in run.contents:
            remaining[length] -= per_sequence * run.sequences
    return pack_best_fit_decreasing(runs, remaining, capacity)


def solve_packing_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (columns of counts per size) and their fractional usage that meets ``demand``.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961). It starts
    from a greedy solution and stays feasible throughout. ``sizes`` must be in descending order.
    """
    basis, usage = _greedy_configurations(sizes, demand, capacity)
    inverse = np.eye(len(sizes))
    lower_bound = sizes @ demand.astype(float) / capacity
    # The threaded solver behind numpy.linalg can deadlock in a process that has forked, as PySpark does to start Java.
    for column, configuration in enumerate(basis.T):
        _pivot(inverse, inverse @ configuration, column)
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (dual_prices @ entering))
        if usage.sum() <= (1 + TOLERANCE) * lower_bound + 0.5:
            break
        direction = inverse @ entering
        ratios = np.divide(
            usage, direction, out=np.full(len(usage), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        _pivot(inverse, direction, leaving)
        usage = (usage - ratios[leaving] * direction).clip(min=0)
        basis[:, leaving], usage[leaving] = entering, ratios[leaving]
    return basis, usage


def pack_best_fit_decreasing(
    runs: list[Run], length_counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack chunks, longest first, into the fullest sequence they fit in, opening new sequences as needed."""
    runs = sorted(runs)
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            index = bisect_left(runs, (length,))
            run = runs.pop(index) if index < len(runs) else Run(capacity, count)
            per_sequence = min(run.room // length, count)
            num_filled = min(run.sequences, count // per_sequence)
            insort(
                runs,
                Run(
                    run.room - per_sequence * length,
                    num_filled,
                    (*run.contents, (length, per_sequence)),
                ),
            )
            if run.contents and num_filled < run.sequences:
                insort(runs, run._replace(sequences=run.sequences - num_filled))
            count -= num_filled * per_sequence
    return runs


def _linear_groups(length_counts: Mapping[int, int], groups: int) -> Counter:
    """Count chunks per rounded size, in descending size order. Groups with the same size are merged."""
    pending = sorted(length_counts.items())
    cardinality = -(-sum(length_counts.values()) // groups)
    demand = Counter()
    while pending:
        max_length = pending[-1][0]
        demand[max_length] += sum(
            count for _, count in _take_longest(pending, max_length, cardinality)
        )
    return demand


def _take_longest(
    pending: list[tuple[int, int]], max_length: int, count: int
) -> Iterator[tuple[int, int]]:
    """Pop up to ``count`` of the longest chunks within ``max_length`` from a sorted list of ``(length, count)``."""
    while count and (end := bisect_left(pending, (max_length + 1,))):
        length, available = pending.pop(end - 1)
        taken = min(available, count)
        if taken < available:
            insort(pending, (length, available - taken))
        count -= taken
        yield length, taken


def _fill_slots(
    slot_sizes: list[int],
    num_sequences: int,
    pending: list[tuple[int, int]],
    capacity: int,
) -> list[Run]:
    """Fill a configuration's rounded slots with actual lengths, splitting a run when a length is exhausted.

    Unused capacity carries over to the next slot, which recovers most of the rounding loss. Each slot takes
    the longest chunk that fits, so pending chunks are never longer than the LP planned for.
    """
    runs, reserved = [Run(capacity, num_sequences)], sum(slot_sizes)
    for slot_size in slot_sizes:
        next_runs, reserved = [], reserved - slot_size
        for free_capacity, count, contents in runs:
            taken = list(_take_longest(pending, free_capacity - reserved, count))
            next_runs += [
                Run(free_capacity - length, num_taken, (*contents, (length, 1)))
                for length, num_taken in taken
            ]
            if num_unfilled := count - sum(num_taken for _, num_taken in taken):
                next_runs.append(Run(free_capacity, num_unfilled, contents))
        runs = next_runs
    return [run for run in runs if run.contents]


def _pivot(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis ``inverse`` in place. ``direction`` is the entering column expressed in the old basis."""
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    inverse[leaving] = pivot_row


def _greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis: pack the longest remaining sizes, repeating each configuration until one is exhausted.

    Each configuration is stored in the column of the size it exhausted, so the diagonal is nonzero.
    """
    basis = np.zeros((len(sizes), len(sizes)))
    usage = np.zeros(len(sizes))
    remaining = dict(enumerate(demand.astype(float)))
    while remaining:
        configuration, free_capacity = np.zeros(len(sizes)), capacity
        for index in remaining:
            configuration[index], free_capacity = divmod(free_capacity, sizes[index])
        used_indices = np.flatnonzero(configuration)
        repeats, exhausted = min(
            (max(remaining[index], 0) / configuration[index], index)
            for index in used_indices
        )
        basis[:, exhausted], usage[exhausted] = configuration, repeats
        for index in used_indices:
            remaining[index] -= repeats * configuration[index]
        del remaining[exhausted]
    return basis, usage


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the configuration with the highest total price. ``sizes`` must be in descending order."""
    best_value = np.zeros(capacity + 1)
    undominated = []
    for index in range(len(sizes) - 1, -1, -1):
        size, price = sizes[index], prices[index]
        if price > best_value[size]:
            undominated.append(index)
            while size <= capacity:
                np.maximum(
                    best_value[size:], best_value[:-size] + price, out=best_value[size:]
                )
                size, price = 2 * size, 2 * price
    configuration = np.zeros(len(sizes))
    free_capacity = capacity
    candidates = np.array(undominated)
    while len(candidates := candidates[sizes[candidates] <= free_capacity]):
        chosen = candidates[
            (
                best_value[free_capacity - sizes[candidates]] + prices[candidates]
            ).argmax()
        ]
        configuration[chosen] += 1
        free_capacity -= sizes[chosen]
    return configuration
