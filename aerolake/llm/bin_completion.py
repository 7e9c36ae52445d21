"""Bin packing by bin completion (Korf, 2002), starting from the best-fit decreasing solution.

Items are integer sizes, and a bin is a tuple of item sizes. Sets of sizes are stored as bitmasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

type Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Pack all items into as few bins as possible, within a search budget of ``effort`` steps.

    If the budget runs out, return the best solution so far, never worse than best-fit decreasing.
    """
    return _BranchAndBound(sizes, capacity, effort).improve(
        best_fit_decreasing(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    counts = Counter(sizes)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        if carry < 0:
            waste, carry = waste - carry, 0
    return -(-(sum(sizes) + waste) // capacity)


class _BranchAndBound:
    """Depth-first branch and bound. Each level completes the bin of the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, effort: int):
        self.capacity, self.effort = capacity, effort
        self.total = sum(sizes)
        self.fewest = lower_bound(sizes, capacity)
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)

    def improve(self, best: list[Bin]) -> list[Bin]:
        """Replace the incumbent ``best`` whenever a branch packs all items into fewer bins."""
        path: list[Bin] = []
        branches, waste = [self._fillings()], 0
        while branches and len(best) > self.fewest and self.effort > 0:
            max_waste = (len(best) - 1) * self.capacity - self.total - waste
            completion = self._next_within(branches[-1], max_waste)
            if completion is None:
                branches.pop()
                if path:
                    waste -= self.capacity - sum(path[-1])
                    self._move(path.pop(), +1)
                continue
            path.append(completion)
            waste += self.capacity - sum(completion)
            self._move(completion, -1)
            if not self.present:
                best = path.copy()
            branches.append(self._fillings())
        return best

    @staticmethod
    def _next_within(
        branch: Iterator[tuple[int, Bin | None]], max_waste: int
    ) -> Bin | None:
        for waste, completion in branch:
            if waste > max_waste:
                break
            if completion:
                return completion
        return None

    def _move(self, completion: Bin, delta: int) -> None:
        for size in completion:
            was_present = self.counts[size] > 0
            self.counts[size] += delta
            if was_present != (self.counts[size] > 0):
                self.present ^= 1 << size

    def _fillings(self) -> Iterator[tuple[int, Bin | None]]:
        """Yield ``(waste, bin)`` for the largest item's undominated completions, least waste first.

        Each waste level starts with ``(waste, None)`` so the caller can stop before it is searched.
        """
        if not self.present:
            return
        largest = self.present.bit_length() - 1
        residual = self.capacity - largest
        for waste in range(residual + 1):
            yield waste, None
            for subset in self._subsets(residual - waste, largest):
                if not self._dominated(largest, subset, waste):
                    yield waste, (largest, *subset)

    def _subsets(self, target_sum: int, largest: int) -> Iterator[Bin]:
        """Enumerate item subsets that sum to ``target_sum``, excluding one copy of ``largest``."""
        infeasible_up_to: dict[int, int] = {}

        def backtrack(remaining: int, max_size: int) -> Iterator[Bin]:
            if not remaining:
                yield ()
                return
            feasible_mask = self.present & (2 << min(remaining, max_size)) - 1
            found = False
            while self.effort > 0 and (
                size := feasible_mask.bit_length() - 1
            ) > infeasible_up_to.get(remaining, 0):
                feasible_mask ^= 1 << size
                available = self.counts[size] - (size == largest)
                for copies in range(min(available, remaining // size), 0, -1):
                    self.effort -= 1
                    for smaller_items in backtrack(remaining - copies * size, size - 1):
                        found = True
                        yield (size,) * copies + smaller_items
            if not found:
                infeasible_up_to[remaining] = max(
                    infeasible_up_to.get(remaining, 0), max_size
                )

        self.effort -= 1
        return backtrack(target_sum, largest)

    def _dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Check whether an unpacked item fits in the bin, either added or replacing part of ``subset``.

        Such a swap never worsens the solution: the removed items fit wherever that item would go.
        """
        unpacked_mask = self.present
        for size, used in Counter((largest, *subset)).items():
            if used == self.counts[size]:
                unpacked_mask ^= 1 << size
        size_mask = multi_sum_mask = 0
        for size in subset:
            multi_sum_mask |= (size_mask | multi_sum_mask) << size
            size_mask |= 1 << size
        larger_mask = (size_mask | multi_sum_mask | 1) << 1 if waste else 0
        covered = 1
        while (step := min(covered, waste - covered)) > 0:
            larger_mask = larger_mask | larger_mask << step
            covered = covered + step
        return bool(unpacked_mask & (multi_sum_mask | larger_mask))
