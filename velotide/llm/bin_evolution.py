"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996), in which each gene is a bin."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_INJECTED_BINS = 32
_MAX_DISSOLVED_BINS = 8
_UNPLACED = -1


class Packing(NamedTuple):
    """Item-to-bin assignments and bin fills. Fitness favours fewer bins, then a larger sum of squared fills."""

    bins: np.ndarray
    fills: np.ndarray
    squares: int

    def unfitness(self) -> tuple[int, int]:
        return len(self.fills), -self.squares


class Island:
    """Evolves a population of packings for items with the given `lengths`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        if lengths.min() < 0 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-self._lengths.sum() // capacity),
            np.count_nonzero(2 * lengths > capacity),
            1,
        )

    def evolve(
        self, initial_bins: Sequence[np.ndarray], size: int, n_offspring: int
    ) -> list[Packing]:
        """Run up to `n_offspring` crossovers and return at most `size` distinct packings, fittest first.

        The population starts from the assignments in `initial_bins`, or is generated if there are none.
        """
        population = _select_fittest(
            [self._packing(bins) for bins in initial_bins] or self._founders(size), size
        )
        for _ in range(n_offspring):
            if len(population[0].fills) <= self._fewest_bins:
                break
            # Tournament selection: the population is sorted by fitness, so the lower of two indexes wins.
            receiver, donor = self._random.integers(len(population), size=(2, 2)).min(
                axis=1
            )
            population = _select_fittest(
                [*population, self.cross(population[receiver], population[donor])], size
            )
        return population

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject well-filled `donor` bins, remove overlapping `receiver` bins, and repack freed items by best fit.

        As a mutation, a few more of the receiver's bins are removed. Emptier bins are more likely to be chosen.
        """
        well_filled = np.flatnonzero(donor.fills >= np.median(donor.fills))
        n_injected = self._random.integers(
            1, min(len(well_filled), _MAX_INJECTED_BINS), endpoint=True
        )
        is_injected = np.isin(
            donor.bins, self._random.choice(well_filled, n_injected, replace=False)
        )
        slack = (self._capacity - receiver.fills + 1) * self._random.random(
            len(receiver.fills)
        )
        mutated_bins = np.argsort(-slack)[
            : self._random.integers(_MAX_DISSOLVED_BINS, endpoint=True)
        ]

        is_removed = np.isin(
            receiver.bins, np.append(receiver.bins[is_injected], mutated_bins)
        )
        bins = np.select(
            [is_injected, is_removed],
            [donor.bins + len(receiver.fills), _UNPLACED],
            receiver.bins,
        )
        return self._best_fit(bins, jitter=self._random.choice([0, 0.1, 0.5]))

    def _founders(self, size: int) -> list[Packing]:
        """Build the initial population: best-fit decreasing and, unless it is optimal, variants with rising jitter."""
        unplaced = np.full(len(self._lengths), _UNPLACED)
        baseline = self._best_fit(unplaced, jitter=0)
        jitter_steps = range(1, size if len(baseline.fills) > self._fewest_bins else 1)
        return [
            baseline,
            *(self._best_fit(unplaced, jitter=0.05 * step) for step in jitter_steps),
        ]

    def _best_fit(self, bins: np.ndarray, jitter: float) -> Packing:
        """Assign each unplaced item to the fullest bin it fits, longest first. `jitter` adds noise to the order."""
        bins, is_placed = bins.copy(), bins != _UNPLACED
        items = np.flatnonzero(~is_placed)
        noisy_lengths = self._lengths[items] * (
            1 + jitter * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        free_space = self._capacity - np.bincount(
            bins[is_placed], self._lengths[is_placed]
        ).astype(np.int64)
        open_ids = np.flatnonzero((free_space > 0) & (free_space < self._capacity))
        open_bins = sorted(zip(free_space[open_ids].tolist(), open_ids.tolist()))
        n_bins = len(free_space)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            if (best_index := bisect_left(open_bins, (length,))) < len(open_bins):
                remaining, bin_id = open_bins.pop(best_index)
            else:
                remaining = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            bins[item] = bin_id
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        return self._packing(bins)

    def _packing(self, bins: np.ndarray) -> Packing:
        bins = (np.cumsum(np.bincount(bins) > 0) - 1)[bins].astype(np.int32)
        fills = np.bincount(bins, self._lengths).astype(np.int64)
        return Packing(bins, fills, int(fills @ fills))


def _select_fittest(packings: list[Packing], size: int) -> list[Packing]:
    """Return the `size` fittest packings, deduplicated by fitness for diversity and independent of input order."""
    ranked = sorted(
        packings, key=lambda packing: (packing.unfitness(), packing.bins.tobytes())
    )
    return list({packing.unfitness(): packing for packing in ranked}.values())[:size]
