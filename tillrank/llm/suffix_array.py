"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

Suffixes are initially grouped by their first symbol. In descending order, each group appends its
prefix to that of its members' previous smaller suffixes, which splits their groups. Each final
group holds the suffixes that share their longest Lyndon prefix, and is sorted by the smaller
suffixes that follow that prefix. No lexicographic renaming or recursion is needed.

To vectorize the algorithm, consecutive independent groups are processed as one batch (a *wave*),
and array sorts replace the paper's bucket moves.
"""

import numpy as np

from tillrank.llm.texts import sizes_to_offsets


def _find_run_offsets(changes: np.ndarray) -> np.ndarray:
    """Return the run offsets of a sequence, given a mask of elements that differ from the next."""
    return np.concatenate([[True], changes, [True]]).nonzero()[0]


class _LyndonGroups:
    """An ordered partition of suffixes. A group is a slot range, identified by its first slot.

    ``left`` and ``right`` form a doubly linked list of the unprocessed suffixes in text order.
    Position ``size`` is a sentinel for both ends of the text and is smaller than every suffix.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = size = len(symbols)
        counts = np.bincount(symbols)
        offsets = sizes_to_offsets(counts).astype(np.int32)
        self.suffix = np.argsort(symbols, kind="stable").astype(np.int32)
        self.slot = np.full(size + 1, -1, np.int32)
        self.slot[self.suffix] = np.arange(size, dtype=np.int32)
        self.group = np.append(offsets[symbols], np.int32(-1))
        self.group_end = np.zeros(size, np.int32)
        self.group_end[offsets[:-1][counts > 0]] = offsets[1:][counts > 0]
        self.left = np.roll(np.arange(size + 1, dtype=np.int32), 1)
        self.right = np.arange(1, size + 2, dtype=np.int32)

    def wave_start(self, stop: int, lookback: int) -> int:
        """Return the first slot of the wave that ends at ``stop``.

        The wave consists of the highest groups below ``stop``, no two of them adjacent in the text.
        """
        lowest_group = self.group[self.suffix[max(stop - lookback, 0)]]
        if self.group_end[lowest_group] == stop:
            return int(lowest_group)
        start = self.group_end[lowest_group]
        members = self.suffix[start:stop]
        groups = self.group.take(members)
        prev_groups = self.group.take(self.left.take(members))
        blocked_group = np.where(
            groups != prev_groups, np.minimum(groups, prev_groups), -1
        ).max()
        return int(self.group_end[blocked_group] if blocked_group >= start else start)

    def settle(self, start: int, stop: int) -> None:
        """Append the prefixes of a wave to those of their previous smaller suffixes.

        Members that are consecutive in the text repeat one Lyndon word and share a previous
        smaller suffix. Each has its ``right`` pointer set past the repeats and its group id
        increased by the number of repeats that follow it.
        """
        members = np.sort(self.suffix[start:stop]).astype(np.intp)
        predecessors = self.left[members]
        run_offsets = _find_run_offsets(predecessors[1:] != members[:-1])
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        prev_smaller = predecessors[first].astype(np.intp)
        next_smaller = self.right[members[last]]
        self.right[prev_smaller], self.left[next_smaller] = next_smaller, prev_smaller
        if len(first) < len(members):
            run_lengths = run_offsets[1:] - first
            self.right[members] = next_smaller.repeat(run_lengths)
            self.group[members] += last.repeat(run_lengths) - np.arange(len(members))
        skip = int(prev_smaller[0] == self.size)
        if len(prev_smaller) > skip:
            self._split(prev_smaller[skip:], self.group[members[first[skip:]]])

    def _split(self, suffixes: np.ndarray, appended_groups: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their current one, ordered by appended group."""
        keys = self.group[suffixes].astype(np.int64) << 32 | appended_groups
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        old_ids = keys >> 32
        old_offsets = _find_run_offsets(old_ids[1:] != old_ids[:-1])
        new_offsets = _find_run_offsets(keys[1:] != keys[:-1])
        split_groups = old_ids[old_offsets[:-1]]
        move_counts = old_offsets[1:] - old_offsets[:-1]
        new_end = self.group_end[split_groups] - move_counts
        target_slots = (new_end - old_offsets[:-1]).repeat(move_counts) + np.arange(
            len(suffixes)
        )

        free_slots = self.slot[suffixes]
        self.suffix[free_slots] = -1
        displaced = self.suffix[target_slots]
        displaced = displaced[displaced >= 0]
        free_slots = free_slots[free_slots < new_end.repeat(move_counts)]
        self.suffix[free_slots], self.slot[displaced] = displaced, free_slots
        self.suffix[target_slots], self.slot[suffixes] = suffixes, target_slots

        starts = target_slots[new_offsets[:-1]]
        sizes = new_offsets[1:] - new_offsets[:-1]
        self.group[suffixes] = starts.repeat(sizes)
        self.group_end[split_groups] = new_end
        self.group_end[starts] = starts + sizes

    def emit(self, start: int, stop: int) -> None:
        """Sort a wave into its final order. All lower waves must already be sorted."""
        members = self.suffix[start:stop].astype(np.intp)
        keys = (
            self.group[members].astype(np.int64) << 32
            | self.slot.take(self.right[members]) + 1
        )
        members = members[keys.argsort()]
        self.suffix[start:stop], self.slot[members] = members, np.arange(start, stop)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of small non-negative integers, in lexicographic order."""
    groups = _LyndonGroups(symbols)
    waves, stop, lookback = [], len(symbols), 1
    while stop:
        start = groups.wave_start(stop, lookback)
        groups.settle(start, stop)
        waves.append((start, stop))
        stop, lookback = start, 2 * (stop - start) + 256
    for start, stop in reversed(waves):
        groups.emit(start, stop)
    return groups.suffix
