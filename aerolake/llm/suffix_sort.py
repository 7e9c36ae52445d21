"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

The algorithm is vectorized across strings: each NumPy step advances every unfinished string by
one step. The number of steps is linear in the length of the longest string.
"""

from __future__ import annotations

import numpy as np

from aerolake.llm.arrays import concat_ranges, runs


def build_suffix_arrays(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build the suffix array of each ``symbols[bounds[i]:bounds[i + 1]]``, at the same offsets.

    Symbols must be below 65,536. Each string must end in a 0 sentinel and contain no other 0.
    """
    group, prev_smaller = _group_by_lyndon_prefix(symbols, bounds)
    return _sort_within_groups(group, prev_smaller, bounds)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and the nearest preceding suffix in a smaller group.

    A group is identified by its first slot. Suffixes are initially grouped by first symbol, and
    groups are processed in descending order. Each processed prefix is appended to the prefix of its
    previous smaller suffix, which therefore moves to a new group directly after its old one.
    """
    positions = np.arange(len(symbols))
    keys = np.repeat(np.arange(len(bounds) - 1) << 16, np.diff(bounds)) | symbols
    order = np.argsort(keys)
    starts, sizes = runs(keys[order])
    slot, group, group_end = (np.empty_like(positions) for _ in range(3))
    slot[order], group[order], group_end[starts] = (
        positions,
        starts.repeat(sizes),
        starts + sizes,
    )

    # Doubly linked list of unprocessed suffixes. A processed suffix retains its last left link.
    left, right = positions - 1, positions + 1
    low, high = bounds[:-1], bounds[1:] - 1
    while len(active := (high > low).nonzero()[0]):
        low, high = low[active], high[active]
        max_group = group[order[high]]
        members = np.sort(order[concat_ranges(max_group, high - max_group + 1)])
        high = max_group - 1

        # Adjacent list members share a parent (previous smaller suffix) and all merge into it.
        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        parents = predecessors[boundaries[:-1]]
        counts = boundaries[1:] - boundaries[:-1]
        successors = right[members[boundaries[1:] - 1]]
        left[members], left[successors], right[parents] = (
            parents.repeat(counts),
            parents,
            successors,
        )

        # Move parents to the end of their group, ordered by the number of prefixes appended.
        keys = group[parents] << 32 | counts
        key_order = keys.argsort()
        parents = parents[key_order]
        keys = keys[key_order]
        old_groups = keys >> 32
        starts, sizes = runs(old_groups)
        split_groups = old_groups[starts]
        group_end[split_groups] = ends = group_end[split_groups] - sizes
        targets = concat_ranges(ends, sizes)
        sources = slot[parents]
        target_suffixes = order[targets]
        displaced = target_suffixes[_vacate_slots(parents, target_suffixes, slot)]
        free_slots = sources[sources < ends.repeat(sizes)]
        order[free_slots], slot[displaced] = displaced, free_slots
        order[targets], slot[parents] = parents, targets
        starts, sizes = runs(keys)
        new_groups = targets[starts]
        group[parents], group_end[new_groups] = (
            new_groups.repeat(sizes),
            new_groups + sizes,
        )
    return group, left


def _vacate_slots(
    moved: np.ndarray, target_suffixes: np.ndarray, slot: np.ndarray
) -> np.ndarray:
    """Clear the slots of ``moved`` and return a mask of the target suffixes that still have one."""
    slot[moved] = -1
    return slot[target_suffixes] >= 0


def _sort_within_groups(
    group: np.ndarray, prev_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Fill each group from the front while scanning the sorted suffixes in ascending order.

    Suffixes in a group differ only after their common prefix. Those whose prefix ends where the
    scanned suffix starts are its left neighbour and that neighbour's ``prev_smaller`` chain.
    """
    order = np.empty_like(group)
    next_slot = np.arange(len(group))
    is_pending = np.ones(len(group), bool)
    cursor, last = bounds[:-1], bounds[1:] - 1
    order[cursor], is_pending[last] = last, False
    while len(active := (cursor < last).nonzero()[0]):
        cursor, last = cursor[active], last[active]
        suffixes = order[cursor] - 1
        while len(suffixes := suffixes[is_pending[suffixes]]):
            groups = group[suffixes]
            slots = next_slot[groups]
            order[slots], next_slot[groups], is_pending[suffixes] = (
                suffixes,
                slots + 1,
                False,
            )
            suffixes = prev_smaller[suffixes]
        cursor = cursor + 1
    return order
