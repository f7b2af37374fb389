"""Non-recursive suffix array construction by greedy grouping (GSACA; Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix, processing the groups in descending order. Phase
two sorts each group by the suffixes that follow that prefix. Every suffix is processed once per phase and
changes group once per chain of children, so the number of moves is linear.

Sorting is vectorized across texts: each step processes one group from every text in a single array operation.
"""

from typing import NamedTuple

import numpy as np

from vacancyflow.llm.arrays import flag_changes, concat_ranges, runs_from_flags

_NONE = -1


class _FinalizedGroups(NamedTuple):
    """Groups finalized in one step. Each member is a repeated Lyndon word followed by its suffix in `followers`."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    followers: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. A group's ID is the first rank it will occupy."""

    def __init__(self, slots: np.ndarray, symbols: np.ndarray, slot_count: int):
        suffix_count = len(slots)
        self.of_slot = np.full(slot_count, _NONE, np.int32)
        self.size, self.ending_at, self._first, self._listed = np.zeros(
            (4, suffix_count), np.int32
        )
        # Member lists are append-only; stale entries for suffixes that changed group are skipped on read.
        self._lists = np.empty(2 * suffix_count, np.int32)
        self._used = 0
        order = np.argsort(symbols, kind="stable")
        starts, sizes = runs_from_flags(flag_changes(symbols[order]))
        self._open(starts, starts, sizes, slots[order])

    def _open(
        self,
        group_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
    ) -> None:
        self.size[group_ids] = self._listed[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._first[group_ids] = self._used + starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)
        self.of_slot[members] = group_ids.repeat(sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, in text order."""
        list_lengths = self._listed[group_ids]
        slots = self._lists[concat_ranges(self._first[group_ids], list_lengths)]
        return slots[self.of_slot[slots] == group_ids.repeat(list_lengths)]

    def extend(self, parents: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes with an extended prefix to new groups just above their old ones, ordered by repeat count."""
        old_groups = self.of_slot[parents].astype(np.int64)
        sort_keys = (old_groups << 32) + repeats
        order = sort_keys.argsort(kind="stable")[
            np.count_nonzero(old_groups == _NONE) :
        ]
        old_groups = old_groups[order]
        old_starts, moved_counts = runs_from_flags(flag_changes(old_groups))
        old_groups = old_groups[old_starts]
        self.size[old_groups] = remaining = self.size[old_groups] - moved_counts
        is_nonempty = remaining > 0
        self.ending_at[(old_groups + remaining - 1)[is_nonempty]] = old_groups[
            is_nonempty
        ]
        starts, sizes = runs_from_flags(flag_changes(sort_keys[order]))
        self._open(
            concat_ranges(old_groups + remaining, moved_counts)[starts],
            starts,
            sizes,
            parents[order],
        )


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, offsets: np.ndarray
) -> list[_FinalizedGroups]:
    """Phase one: group suffixes by their longest Lyndon prefix.

    Pending suffixes form a doubly linked list, so a finalized suffix finds its previous smaller suffix to its left.
    """
    slots = np.arange(len(groups.of_slot), dtype=np.int32)
    left, right = slots - 1, slots + 1
    lower_bounds = offsets[:-1]
    current_groups = offsets[1:]
    steps = []
    while (is_pending := current_groups > lower_bounds).any():
        lower_bounds = lower_bounds[is_pending]
        current_groups = groups.ending_at[current_groups[is_pending] - 1]
        members = groups.members(current_groups)
        # Adjacent members of a group are repeats of the same Lyndon word and share a previous smaller suffix.
        predecessors = left[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        starts, repeats = runs_from_flags(is_run_start)
        parents = predecessors[starts]
        successors = right[members[starts + repeats - 1]]
        right[parents], left[successors] = successors, parents
        remaining_repeats = (starts + repeats).repeat(repeats) - np.arange(len(members))
        steps.append(
            _FinalizedGroups(
                current_groups,
                groups.size[current_groups],
                members,
                remaining_repeats.astype(np.int32),
                successors.repeat(repeats),
            )
        )
        groups.extend(parents, repeats)
    return steps


def _rank_within_groups(steps: list[_FinalizedGroups], slot_count: int) -> np.ndarray:
    """Phase two: rank the suffixes within each group.

    The `followers` belong to lower groups, so processing groups in ascending order ensures their ranks are known.
    """
    ranks = np.full(slot_count, _NONE, np.int32)
    for step in reversed(steps):
        repeat_keys = step.groups.repeat(step.sizes).astype(np.int64) + step.repeats
        order = ((repeat_keys << 32) + ranks[step.followers]).argsort()
        ranks[step.members[order]] = concat_ranges(step.groups, step.sizes)
    return ranks


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of each `data[offsets[i]:offsets[i + 1]]`, as byte positions in `data`."""
    text_indices = np.arange(len(offsets) - 1, dtype=np.int64).repeat(np.diff(offsets))
    # A sentinel slot before and after each text represents the empty suffix, which sorts before all others.
    slots = (np.arange(len(data)) + text_indices + 1).astype(np.int32)
    slot_count = len(data) + len(offsets)
    steps = _group_by_lyndon_prefix(
        _SuffixGroups(slots, text_indices * 256 + data, slot_count), offsets
    )
    suffixes = np.empty(len(data), np.int64)
    suffixes[_rank_within_groups(steps, slot_count)[slots]] = np.arange(len(data))
    return suffixes
