"""Single-island evolution for a bin-packing grouping genetic algorithm (Falkenauer, 1996).

A packing is an array mapping each item to its bin. Genes are whole bins rather than items, so a
child inherits groups that are known to fit well together.
"""

from bisect import bisect_left, insort
from functools import cached_property

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 8

# A gap packs free space (high bits) and bin index (low bits) into one integer, so gaps sort by size.
_BIN_BITS = 32


class Island:
    """Evolves a population of packings for items with the given lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng

    @cached_property
    def lower_bound(self) -> int:
        """Lower bound on the number of bins (Martello and Toth, 1990).

        Each item over half the capacity needs its own bin. Also, if all items below a size
        threshold are ignored, an item that leaves less free space than that takes up a whole bin.
        """
        lengths = np.sort(self._lengths)
        capacity = self._capacity
        prefix_sums = np.append(0, np.cumsum(lengths))
        thresholds = np.unique(np.append(0, lengths[2 * lengths <= capacity]))
        start = np.searchsorted(lengths, thresholds)
        end = np.searchsorted(lengths, capacity - thresholds, "right")
        bounds = (
            len(lengths) - end - (prefix_sums[start] - prefix_sums[end]) // capacity
        )
        return int(max(bounds.max(), np.sum(2 * lengths > capacity)))

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: prefer fewer bins, then more concentrated free space."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy orderings."""
        empty_packing = np.full(len(self._lengths), UNPLACED)
        return [
            self._best_fit(
                empty_packing,
                self._lengths * self._random.lognormal(0, noise, len(empty_packing)),
            )
            for noise in np.linspace(0, 0.6, population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, after `n_children` steps or at the lower bound."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(n_children):
            ranked = sorted(population)[:population_size]
            if ranked[0][0] == self.lower_bound:
                break
            population = {cost: population[cost] for cost in ranked}
            first, second, donor = self._random.integers(len(ranked), size=3)
            child = self.cross(
                population[ranked[min(first, second)]], population[ranked[donor]]
            )
            population[self.cost(child)] = child
            mutant = self.mutate(child)
            population[self.cost(mutant)] = mutant
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fuller bins into a copy of the receiver.

        Receiver bins that would duplicate an item are removed, and best fit places their other items.
        """
        loads = self._loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        n_injected = self._random.integers(1, MAX_INJECTED_BINS + 1)
        is_injected = np.isin(donor, self._random.choice(well_filled, n_injected))
        child = np.where(np.isin(receiver, receiver[is_injected]), UNPLACED, receiver)
        child[is_injected] = (
            receiver.max() + 1 + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return self._best_fit(child, self._lengths)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Return a copy with the emptiest bin and a random sample of underfilled bins repacked.

        Sampling is weighted by free space. The sample size is log-uniform, so large packings also
        get large mutations.
        """
        loads = self._loads(packing)
        open_bins = np.flatnonzero(loads < self._capacity)
        open_bins = open_bins[
            np.argsort(
                self._random.exponential(1 / (self._capacity - loads[open_bins]))
            )
        ]
        n_emptied = round(len(open_bins) ** self._random.random())
        emptied_bins = np.append(open_bins[:n_emptied], loads.argmin())
        partial_packing = np.where(np.isin(packing, emptied_bins), UNPLACED, packing)
        return self._best_fit(
            partial_packing, self._lengths * self._random.uniform(0.4, 1, len(packing))
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, highest priority first, to the smallest gap it fits in."""
        items = np.flatnonzero(packing == UNPLACED)
        items = items[np.argsort(-priority[items], kind="stable")]
        free_space = self._capacity - self._loads(packing)
        open_bins = np.flatnonzero(free_space)
        gaps = np.sort(free_space[open_bins] << _BIN_BITS | open_bins).tolist()
        n_bins, assigned_gaps = len(free_space), []
        for required_gap in (self._lengths[items] << _BIN_BITS).tolist():
            gap_idx = bisect_left(gaps, required_gap)
            if gap_idx < len(gaps):
                gap = gaps.pop(gap_idx) - required_gap
            else:
                gap = (self._capacity << _BIN_BITS | n_bins) - required_gap
                n_bins += 1
            assigned_gaps.append(gap)
            if gap >> _BIN_BITS:
                insort(gaps, gap)
        packing = packing.copy()
        packing[items] = np.array(assigned_gaps, np.int64) % (1 << _BIN_BITS)
        new_bin_ids = np.cumsum(np.bincount(packing) > 0) - 1
        return new_bin_ids[packing]
