"""Suffix array construction with GSACA (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase groups the suffixes by their longest Lyndon prefix, in descending group order. The
second emits each group's suffixes in sorted order, in ascending group order. The algorithm needs
no lexicographic renaming or recursion.

Both phases are sequential within a string, so they are vectorized across many strings, called
lanes: one NumPy operation processes the current group of every lane.
"""

from __future__ import annotations

import numpy as np

from laneledger.llm.arrays import concat_ranges, find_runs, runs_from_mask


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Return each lane's sorted suffix positions, in the same index range as its symbols.

    Args:
        symbols: The concatenated lanes. Each has values from 1 to 256 and ends with a 0 sentinel.
    """
    is_sentinel = symbols == 0
    lane_starts, lengths = runs_from_mask(np.roll(is_sentinel, 1))
    groups = _SuffixGroups(lane_starts.repeat(lengths) * 512 + symbols)
    previous_smaller = _group_by_lyndon_prefix(
        groups, is_sentinel, lane_starts + lengths - 1
    )
    return _induce_suffix_order(
        groups.of, previous_smaller, is_sentinel, lane_starts, lengths
    )


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is a slot range identified by its start."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = keys.argsort()
        starts, sizes = find_runs(keys[self.order])
        self.of, self._slots, self._sizes = np.empty((3, len(keys)), np.int64)
        self.of[self.order] = starts.repeat(sizes)
        self._slots[self.order] = np.arange(len(keys))
        self._sizes[starts] = sizes
        self._stays = np.ones(len(keys), bool)

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes to new groups just above their current one: one per rank, lowest first."""
        old_groups = self.of[suffixes]
        keys = old_groups * len(self.of) + ranks
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        keys = keys[sort_order]
        starts, counts = find_runs(old_groups)
        split_groups = old_groups[starts]
        self._sizes[split_groups] -= counts
        group_ends = split_groups + self._sizes[split_groups]
        slots = concat_ranges(group_ends, counts)

        # Move other suffixes out of the target slots, into those vacated by the promoted suffixes.
        self._stays[suffixes] = False
        displaced = self.order[slots]
        displaced = displaced[self._stays[displaced]]
        self._stays[suffixes] = True
        vacated = self._slots[suffixes]
        vacated = vacated[vacated < group_ends.repeat(counts)]
        self.order[vacated], self._slots[displaced] = displaced, vacated
        self.order[slots], self._slots[suffixes] = suffixes, slots

        starts, counts = find_runs(keys)
        self.of[suffixes] = slots[starts].repeat(counts)
        self._sizes[slots[starts]] = counts


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, is_sentinel: np.ndarray, last_slots: np.ndarray
) -> np.ndarray:
    """Refine ``groups`` and return, for each position, the nearest earlier one in a lower group.

    Positions in unprocessed groups form a linked list, so this pointer is the left neighbour of a
    run of the current group's members. The neighbour's Lyndon prefix is extended by that run.
    """
    left = np.arange(len(is_sentinel)) - 1
    right = np.arange(len(is_sentinel)) + 1
    previous_smaller = left.copy()
    while len(last_slots := last_slots[~is_sentinel[groups.order[last_slots]]]):
        starts = groups.of[groups.order[last_slots]]
        members = groups.order[concat_ranges(starts, last_slots + 1 - starts)]
        members.sort()
        neighbours = left[members]
        run_starts, counts = runs_from_mask(
            np.concatenate(([True], neighbours[1:] != members[:-1]))
        )
        parents = neighbours[run_starts]
        successors = right[members[run_starts + counts - 1]]
        previous_smaller[members] = parents.repeat(counts)
        right[parents], left[successors] = successors, parents
        can_extend = ~is_sentinel[parents]
        groups.promote(parents[can_extend], counts[can_extend])
        last_slots = starts - 1
    return previous_smaller


def _induce_suffix_order(
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    is_sentinel: np.ndarray,
    lane_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Scan the suffixes in sorted order, inserting those whose Lyndon prefix ends just before each."""
    suffixes = np.empty(len(group_ids), np.int64)
    next_free = np.arange(len(group_ids))
    suffixes[lane_starts] = lane_starts + lengths - 1
    is_pending = ~is_sentinel
    for rank in range(lengths.max(initial=0)):
        is_active = lengths > rank
        lane_starts = lane_starts[is_active]
        lengths = lengths[is_active]
        positions = suffixes[lane_starts + rank] - 1
        while len(positions := positions[is_pending[positions]]):
            target_groups = group_ids[positions]
            slots = next_free[target_groups]
            suffixes[slots], next_free[target_groups], is_pending[positions] = (
                positions,
                slots + 1,
                False,
            )
            positions = previous_smaller[positions]
    return suffixes
