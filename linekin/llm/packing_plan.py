"""Plan bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Pieces are identified only by *rank*, where 0 is the longest. Sequences with the same layout are handled as one run,
so planning time and plan size depend on the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linekin.llm.words import sizes_to_bounds

# Stop optimising once no other configurations could reduce the sequence count by more than this fraction.
_OPTIMALITY_GAP = 1e-3
# Iteration limit to guard against cycling. The solution is feasible after every pivot.
_PIVOTS_PER_GROUP = 50


class Placement(NamedTuple):
    """Equal-length pieces ranked ``[first_rank, end_rank)``, placed ``per_sequence`` at a time from ``offset``."""

    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    free: int
    first_sequence: int
    sequences: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Placement]:
    """Plan placements for ``counts[length]`` pieces of each length. Lengths up to ``small_share * capacity`` are small.

    1. Split the large pieces by rank into ``groups`` groups of equal count and round lengths up to the group maximum.
    2. Solve a linear programme for the number of times to use each configuration of the rounded sizes.
    3. Round each usage down to a whole number of sequences and fill their slots with actual pieces from each group.
    4. Place the few remaining large pieces and all small pieces using best-fit decreasing.
    """
    packer = _Packer(counts, capacity)
    num_full = counts.get(capacity, 0)
    num_large = sum(
        count
        for length, count in counts.items()
        if small_share * capacity < length < capacity
    )
    edges = np.unique(
        [num_full + num_large * group // groups for group in range(groups + 1)]
    )
    next_ranks = edges[:-1].copy()
    for configuration, usage in optimal_configurations(
        packer.length_at(next_ranks), np.diff(edges), capacity
    ):
        used_groups = np.flatnonzero(configuration)
        num_sequences = min(
            int(usage + 1e-6),
            *((edges[1:] - next_ranks)[used_groups] // configuration[used_groups]),
        )
        start_ranks = [
            next_ranks[group] + n * num_sequences
            for group in used_groups
            for n in range(configuration[group])
        ]
        packer.substitute(np.array(start_ranks), num_sequences)
        next_ranks += configuration * num_sequences
    for first, end in [
        (0, num_full),
        *zip(next_ranks, edges[1:]),
        (num_full + num_large, sum(counts.values())),
    ]:
        packer.best_fit(first, end)
    return packer.placements


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return the configurations (counts per size) and fractional usages that meet demand in the fewest sequences.

    Uses the simplex method with column generation and a knapsack pricing problem (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.linalg.inv(basis)
    # Equal demands make the programme degenerate, so perturb them to let every pivot improve the objective.
    usage = inverse @ (demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes)))
    for _ in range(_PIVOTS_PER_GROUP * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            usage.sum() / (entering @ dual_prices),
            sizes @ demands.astype(float) / capacity,
        )
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        direction = inverse @ entering
        leaving = np.argmin(
            np.where(direction > 1e-9, usage / np.maximum(direction, 1e-9), np.inf)
        )
        step = usage[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        usage = usage - step * direction
        inverse = inverse - np.outer(direction, pivot_row)
        usage[leaving], inverse[leaving], basis[leaving] = step, pivot_row, entering
    return list(zip(basis, np.maximum(usage, 0)))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the configuration with the highest total price. ``best[capacity + n]`` is the optimum for n tokens."""
    best = np.concatenate([np.full(capacity, -np.inf), np.zeros(2 * capacity + 1)])
    stride = int(sizes.min())
    windows = sliding_window_view(best, stride)
    for start in range(capacity + stride, 2 * capacity + 1, stride):
        best[start : start + stride] = (windows[start - sizes] + prices[:, None]).max(
            axis=0, initial=0
        )
    configuration = np.zeros(len(sizes), np.int64)
    index = 2 * capacity
    while best[index] > 0:
        group = np.argmax(best[index - sizes] + prices)
        configuration[group] += 1
        index -= sizes[group]
    return configuration


class _Packer:
    """Tracks placements and the runs of partially filled sequences, sorted by ascending free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.lengths = np.array(sorted(counts, reverse=True), np.int64)
        self.first_ranks = sizes_to_bounds([counts[length] for length in self.lengths])
        self.placements: list[Placement] = []
        self.runs: list[_SequenceRun] = []

    def length_at(self, ranks: np.ndarray) -> np.ndarray:
        return self.lengths[np.searchsorted(self.first_ranks, ranks, "right") - 1]

    def substitute(self, start_ranks: np.ndarray, num_sequences: int) -> None:
        """Allocate ``num_sequences`` sequences and fill the nth with the pieces ranked ``start_ranks + n``."""
        bounds = {
            int(rank - start)
            for start in start_ranks
            for rank in self._stretches(start, start + num_sequences)
        }
        for first, end in pairwise(sorted(bounds)):
            *offsets, used = sizes_to_bounds(
                self.length_at(start_ranks + first)
            ).tolist()
            for start, offset in zip(start_ranks.tolist(), offsets):
                self.placements.append(
                    Placement(start + first, start + end, self.sequences, 1, offset)
                )
            self._keep(_SequenceRun(self.capacity - used, self.sequences, end - first))
            self.sequences += end - first

    def best_fit(self, first_rank: int, end_rank: int) -> None:
        for rank, end in pairwise(self._stretches(first_rank, end_rank)):
            while rank < end:
                length = int(self.length_at(rank))
                free, first, available = self._tightest(length, end - rank)
                per_sequence = min(free // length, end - rank)
                filled = min(available, (end - rank) // per_sequence)
                self.placements.append(
                    Placement(
                        rank,
                        rank + filled * per_sequence,
                        first,
                        per_sequence,
                        self.capacity - free,
                    )
                )
                self._keep(_SequenceRun(free - per_sequence * length, first, filled))
                self._keep(_SequenceRun(free, first + filled, available - filled))
                rank += filled * per_sequence

    def _stretches(self, first_rank: int, end_rank: int) -> list[int]:
        """Return the boundaries, including both endpoints, that split a rank range wherever the length changes."""
        inner_bounds = self.first_ranks[
            (first_rank < self.first_ranks) & (self.first_ranks < end_rank)
        ]
        return [int(first_rank), *inner_bounds.tolist(), int(end_rank)]

    def _tightest(self, length: int, num_pieces: int) -> _SequenceRun:
        """Pop the run with the least free space that fits ``length``, or allocate sequences for all ``num_pieces``."""
        index = bisect_left(self.runs, (length,))
        if index < len(self.runs):
            return self.runs.pop(index)
        new_run = _SequenceRun(
            self.capacity, self.sequences, -(-num_pieces // (self.capacity // length))
        )
        self.sequences += new_run.sequences
        return new_run

    def _keep(self, run: _SequenceRun) -> None:
        if run.free and run.sequences:
            insort(self.runs, run)
