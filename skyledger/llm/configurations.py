"""Plan a bin packing from the histogram of piece lengths (Fernandez de la Vega and Lueker 1981).

Pieces of equal length are interchangeable, as are sequences containing the same lengths. The plan
is therefore expressed as *runs* of identical sequences. Its size and cost depend on the sequence
capacity, not on the number of pieces.
"""

import bisect
import math
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Relative optimality gap at which the linear program (LP) solver stops.
_OPTIMALITY_GAP = 1e-4
_WASTE_TOLERANCE = 0.005


class Run(NamedTuple):
    """A count of ``sequences`` that share the same ``contents``, given as (length, piece count) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def plan_runs(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Run]:
    """Plan runs that contain exactly the pieces in ``histogram`` (length to count).

    1. Sort pieces longer than ``small_fraction`` of the capacity into ``n_groups`` groups of equal
       cardinality, and round each up to the maximum length in its group.
    2. Solve an LP for the fewest configurations of the rounded sizes that cover those pieces.
    3. Replace the rounded pieces with the actual ones, which frees capacity.
    4. Pack the small pieces, and any left over from rounding down the LP solution, by best fit.

    The LP ignores small pieces and can leave gaps too small for them. If waste exceeds half a
    percent, replan with half the ``small_fraction`` and return the better plan.
    """
    runs = _plan(histogram, capacity, n_groups, small_fraction)
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    if _count_sequences(runs) <= (1 + _WASTE_TOLERANCE) * lower_bound + 1:
        return runs
    return min(
        runs,
        _plan(histogram, capacity, n_groups, small_fraction / 2),
        key=_count_sequences,
    )


def _count_sequences(runs: list[Run]) -> int:
    return sum(run.sequences for run in runs)


def _plan(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Run]:
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    queues = _group_linearly(large_pieces, n_groups)
    sizes = np.array([queue[0][0] for queue in queues], np.int64)
    demands = np.array([sum(count for _, count in queue) for queue in queues], np.int64)
    runs = []
    for slot_counts, n_sequences in optimise_configurations(sizes, demands, capacity):
        runs += _fill_slots(
            [
                queues[group]
                for group in np.repeat(np.arange(len(slot_counts)), slot_counts)
            ],
            n_sequences,
        )

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    for queue in queues:
        remaining.update(dict(queue))
    return best_fit(runs, remaining, capacity)


def _pop_pieces(queue: deque, n_pieces: int) -> deque:
    """Pop up to ``n_pieces`` pieces from the front of a queue of (length, count) pairs."""
    popped = deque()
    while n_pieces and queue:
        length, count = queue.popleft()
        if count > n_pieces:
            queue.appendleft((length, count - n_pieces))
        popped.append((length, min(count, n_pieces)))
        n_pieces -= popped[-1][1]
    return popped


def _group_linearly(histogram: Mapping[int, int], n_groups: int) -> list[deque]:
    """Group pieces into queues of (length, count), longest first, merging groups that round to the same size."""
    pending = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // n_groups)
    by_size: dict[int, Counter] = {}
    while pending:
        group = _pop_pieces(pending, cardinality)
        by_size.setdefault(group[0][0], Counter()).update(dict(group))
    return [deque(length_counts.items()) for length_counts in by_size.values()]


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (slot count per size) and their sequence counts, never exceeding ``demands``.

    Solves the cutting-stock LP of Gilmore and Gomory (1961) using the revised simplex method with
    knapsack-based column generation, then rounds the solution down.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands: equal demands cause ties at every pivot, which can make the simplex method cycle.
    solution = basis_inv @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        columns = _best_configurations(
            sizes, dual_prices := basis_inv.sum(axis=0), capacity
        )
        if (columns @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            break
        while (gains := columns @ dual_prices - 1).max() > _OPTIMALITY_GAP:
            entering = columns[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            candidate_rows = np.flatnonzero(direction > 1e-9)
            leaving = candidate_rows[
                (solution[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            value = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution -= value * direction
            dual_prices = dual_prices - gains.max() * pivot_row
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                value,
            )

    configurations, remaining = [], demands.copy()
    for slot_counts, value in zip(basis, basis_inv @ demands):
        n_sequences = min(
            int(value + 1e-6),
            int((remaining[slot_counts > 0] // slot_counts[slot_counts > 0]).min()),
        )
        if n_sequences > 0:
            configurations.append((slot_counts, n_sequences))
            remaining -= n_sequences * slot_counts
    return configurations


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration that contains it (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > 0):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            stop = min(start + size, capacity + 1)
            candidate_values = (
                best_value[start - size : stop - size] + dual_prices[item]
            )
            improved = candidate_values > best_value[start:stop] + 1e-12
            best_value[start:stop][improved], last_item[start:stop][improved] = (
                candidate_values[improved],
                item,
            )

    columns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        columns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return columns


def _fill_slots(slot_queues: list[deque], n_sequences: int) -> list[Run]:
    """Build runs for ``n_sequences`` sequences, filling each slot with the next pieces from its group's queue."""
    slot_pieces = [_pop_pieces(queue, n_sequences) for queue in slot_queues]
    runs = []
    while slot_pieces[0]:
        run_size = min(pieces[0][1] for pieces in slot_pieces)
        runs.append(
            Run(
                run_size,
                tuple(
                    Counter(
                        _pop_pieces(pieces, run_size)[0][0] for pieces in slot_pieces
                    ).items()
                ),
            )
        )
    return runs


def best_fit(runs: list[Run], histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Add pieces to ``runs`` by best-fit decreasing: longest first, each into the fullest sequence it fits."""
    by_free_space = sorted(
        (capacity - sum(length * count for length, count in run.contents), run)
        for run in runs
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect.bisect_left(by_free_space, (length,))
            free_space, run = (
                by_free_space.pop(best_index)
                if best_index < len(by_free_space)
                else (capacity, Run(remaining, ()))
            )
            # A sequence that receives a piece remains the best fit until it has no space for another.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(run.sequences, remaining // per_sequence)
            bisect.insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    Run(n_filled, (*run.contents, (length, per_sequence))),
                ),
            )
            if run.contents and n_filled < run.sequences:
                bisect.insort(
                    by_free_space,
                    (free_space, run._replace(sequences=run.sequences - n_filled)),
                )
            remaining -= n_filled * per_sequence
    return [run for _, run in by_free_space]
