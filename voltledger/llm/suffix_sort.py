"""Suffix array construction by Lyndon grouping, without recursion or renaming.

Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction", 2016. Suffixes
are initially grouped by their first byte. The first phase processes groups in descending order and
moves the previous smaller suffixes of their members into new groups, until the members of every
group share their longest Lyndon prefix. The second phase processes groups in ascending order and
sorts each by the suffixes that follow that prefix.

Many short texts are processed in lockstep, one group each, so every step is a few array operations.
"""

from typing import NamedTuple

import numpy as np

from voltledger.llm.arrays import row_change_mask, parent_indices, concat_ranges


class _Step(NamedTuple):
    """The groups processed in one step: the slots they occupy and their members in text order.

    A member's Lyndon prefix is repeated ``repeats`` more times before the suffix ``after`` begins.
    """

    slots: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray


class _Grouping:
    """Suffixes in ``order``, partitioned into groups. A group's ID is its first slot."""

    def __init__(self, symbols: np.ndarray):
        num_suffixes = len(symbols)
        self.order = np.argsort(symbols).astype(np.int32)
        self.slot, self.group, self.size = np.zeros((3, num_suffixes), np.int32)
        self._place(
            self.order, np.arange(num_suffixes, dtype=np.int32), symbols[self.order]
        )

    def _place(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        """Assign suffixes to slots, creating one group for each run of equal keys."""
        run_starts, sizes = _run_bounds(row_change_mask(keys))
        self.order[slots], self.slot[suffixes] = suffixes, slots
        self.group[suffixes] = slots[run_starts].repeat(sizes)
        self.size[slots[run_starts]] = sizes

    def promote(self, suffixes: np.ndarray, weights: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current one, by ascending weight."""
        keys = self.group[suffixes].astype(np.int64) << 32 | weights
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        groups = keys >> 32
        run_starts, moved_counts = _run_bounds(row_change_mask(groups))
        groups = groups[run_starts]
        self.size[groups] -= moved_counts
        boundary = groups + self.size[groups]
        slots = concat_ranges(boundary, moved_counts)
        boundary = boundary.repeat(moved_counts)
        occupants = self.order[slots]
        vacated = self.slot[suffixes]
        self._place(suffixes, slots, keys)
        displaced = occupants[self.group[occupants] < boundary]
        vacated = vacated[vacated < boundary]
        self.order[vacated], self.slot[displaced] = displaced, vacated


def _run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = is_run_start.nonzero()[0]
    return (
        run_starts,
        np.concatenate([run_starts[1:], [len(is_run_start)]]) - run_starts,
    )


def _group_by_lyndon_prefix(grouping: _Grouping, sentinels: np.ndarray) -> list[_Step]:
    """Process each text's groups in descending order and return the steps in that order."""
    size = len(grouping.order)
    # Doubly linked list of unprocessed suffixes. All processed ones are greater, so ``prev_link``
    # points to the previous smaller suffix, unless that is in the same group.
    prev_link = np.arange(-1, size - 1, dtype=np.int32)
    next_link = np.arange(1, size + 1, dtype="i4")
    steps = []
    lower = sentinels[:-1]
    upper = sentinels[1:] - 1
    while (is_active := upper > lower).any():
        lower, upper = lower[is_active], upper[is_active]
        group_starts = grouping.group[grouping.order[upper]]
        slots = concat_ranges(group_starts, upper - group_starts + 1)
        members = np.sort(grouping.order[slots])
        previous = prev_link[members]
        run_starts, lengths = _run_bounds(
            np.concatenate([[True], previous[1:] != members[:-1]])
        )
        run_ends = run_starts + lengths - 1
        parents = previous[run_starts]
        successors = next_link[members[run_ends]]
        next_link[parents], prev_link[successors] = successors, parents
        grouping.promote(parents, lengths)
        repeats = (run_ends.repeat(lengths) - np.arange(len(members))).astype(np.int32)
        steps.append(
            _Step(slots.astype(np.int32), members, repeats, successors.repeat(lengths))
        )
        upper = group_starts - 1
    return steps


def _order_groups(grouping: _Grouping, steps: list[_Step]) -> None:
    """Assign every suffix its final slot. The suffix after a Lyndon prefix is in a lower group."""
    while steps:
        slots, members, repeats, successors = steps.pop()
        keys = (grouping.group[members] + repeats).astype(
            np.int64
        ) << 32 | grouping.slot[successors]
        members = members[keys.argsort()]
        grouping.order[slots], grouping.slot[members] = members, slots


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as byte positions in ``data``."""
    # A sentinel, the smallest symbol, precedes every text and also terminates the previous one.
    sentinels = offsets + np.arange(len(offsets))
    text_ids = parent_indices(np.append(sentinels, sentinels[-1] + 1)).astype(np.int32)
    grouping = _Grouping(
        257 * text_ids + np.insert(data.astype(np.int16) + 1, offsets, 0)
    )
    steps = _group_by_lyndon_prefix(grouping, sentinels)
    grouping.slot[sentinels] = 0
    _order_groups(grouping, steps)
    return np.delete(grouping.order - text_ids - 1, sentinels)
