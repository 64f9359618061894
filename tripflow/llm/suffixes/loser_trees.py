"""Merge sorted runs of keys with LCP-aware loser trees (Bingmann, Eberle and Sanders, 2017).

Each node stores the loser of its comparison and that key's longest common prefix (LCP) length with the
winner. As the next key of a run moves up to the root, both it and every key on its path have a known LCP
with the last key output. The key with the longer LCP is the smaller, so no bytes need to be read. Keys
are compared only when their LCPs are equal, starting after the known prefix.

To vectorize the merge with NumPy, the keys are partitioned into many short ranges. Each range has its
own tree, and all trees advance in lockstep.
"""

import numpy as np

from tripflow.llm.arrays import sliding_number_view, lengths_to_offsets
from tripflow.llm.suffixes.runs import as_byte_strings

_LEVELS = 4
_LEAVES = 1 << _LEVELS
_SAMPLE_STEP, _SAMPLES_PER_TREE = 12, 8
# Sentinel LCP for an exhausted run. It is below any real LCP, so the run loses every comparison.
_EXHAUSTED = -1


def merge_runs(
    keys: np.ndarray, lcps: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs delimited by ``bounds`` and return the row indices in merged order with their LCP array.

    Each pass performs a 16-way merge.
    """
    comparator = _KeyComparator(keys)
    order = np.arange(len(keys))
    while len(bounds) > 2:
        batches = [
            bounds[start : start + _LEAVES + 1]
            for start in range(0, len(bounds) - 1, _LEAVES)
        ]
        splits = [
            _partition_runs(as_byte_strings(keys), order, batch) for batch in batches
        ]
        starts = np.vstack([split[:-1] for split in splits])
        ends = np.vstack([split[1:] for split in splits])
        order, lcps = _LoserTreeForest(comparator, order, lcps, starts, ends).drain()
        bounds = np.append(bounds[:-1:_LEAVES], bounds[-1])
    return order, lcps


def _partition_runs(
    strings: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each run's split points: one row per sampled splitter plus both endpoints, and one column per leaf."""
    sample = np.sort(strings[order[bounds[0] : bounds[-1] : _SAMPLE_STEP]])
    splitters = sample[_SAMPLES_PER_TREE::_SAMPLES_PER_TREE]
    split_points = np.zeros((len(splitters) + 2, _LEAVES), np.int64)
    for leaf, (start, end) in enumerate(zip(bounds, bounds[1:])):
        split_points[:, leaf] = np.concatenate(
            [[start], start + strings[order[start:end]].searchsorted(splitters), [end]]
        )
    return split_points


class _KeyComparator:
    """A vectorized comparator for pairs of keys that reads eight bytes at a time."""

    def __init__(self, keys: np.ndarray):
        self._width = keys.shape[1]
        self._bytes = np.append(keys.ravel(), np.zeros(16, np.uint8))
        self._words = sliding_number_view(self._bytes, "<u8")

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row pair's full LCP and whether ``left`` is greater, given that the first ``known_lcps`` bytes match."""
        left = left * self._width
        right = right * self._width
        lcps = known_lcps.copy()
        pending = np.flatnonzero(lcps < self._width)
        while len(pending):
            offsets = lcps[pending]
            diff_bits = (
                self._words[left[pending] + offsets]
                ^ self._words[right[pending] + offsets]
            )
            offsets += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            lcps[pending] = offsets
            pending = pending[(diff_bits == 0) & (offsets < self._width)]
        is_greater = (lcps < self._width) & (
            self._bytes[left + lcps] > self._bytes[right + lcps]
        )
        return np.minimum(lcps, self._width), is_greater


class _LoserTreeForest:
    """One loser tree per row of ``starts`` and ``ends``, whose leaves read those ranges of ``order``.

    Each entry packs a position in ``order`` with its leaf index, and has an associated LCP.
    """

    def __init__(
        self,
        comparator: _KeyComparator,
        order: np.ndarray,
        lcps: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self._comparer = comparator
        self._order = order
        self._shared = lcps
        self._ends = ends
        self._sizes = (ends - starts).sum(axis=1)
        self._losers, self._loser_prefixes = np.zeros(
            (2, len(starts), _LEAVES), np.int64
        )
        entries = starts << _LEVELS | np.arange(_LEAVES)
        entry_lcps = np.where(starts < ends, 0, _EXHAUSTED)
        while (num_nodes := entries.shape[1] // 2) > 0:
            operands = [
                array[:, side::2].ravel()
                for side in (0, 1)
                for array in (entries, entry_lcps)
            ]
            entries, entry_lcps, *loser_state = (
                array.reshape(-1, num_nodes) for array in self._play(*operands)
            )
            (
                self._losers[:, num_nodes : 2 * num_nodes],
                self._loser_prefixes[:, num_nodes : 2 * num_nodes],
            ) = loser_state
        self._winners = entries.ravel()
        self._winner_prefixes = entry_lcps.ravel()

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Run all trees to completion and return their concatenated output: key row indices and their LCP array."""
        order, lcps = np.empty((2, len(self._order)), np.int64)
        losers = self._losers.ravel()
        loser_lcps = self._loser_prefixes.ravel()
        starts = lengths_to_offsets(self._sizes)[:-1]
        trees = np.arange(len(starts))
        winners = self._winners
        winner_lcps = self._winner_prefixes
        for step in range(self._sizes.max()):
            is_active = winner_lcps != _EXHAUSTED
            trees = trees[is_active]
            winners = winners[is_active]
            winner_lcps = winner_lcps[is_active]
            positions = winners >> _LEVELS
            leaves = winners & _LEAVES - 1
            order[starts[trees] + step], lcps[starts[trees] + step] = (
                self._order[positions],
                winner_lcps,
            )

            winners = winners + _LEAVES
            has_next = positions + 1 < self._ends[trees, leaves]
            winner_lcps = np.where(
                has_next, self._shared.take(positions + 1, mode="clip"), _EXHAUSTED
            )
            for level in range(1, _LEVELS + 1):
                nodes = trees * _LEAVES + (_LEAVES + leaves >> level)
                winners, winner_lcps, losers[nodes], loser_lcps[nodes] = self._play(
                    winners, winner_lcps, losers[nodes], loser_lcps[nodes]
                )
        boundaries = starts[(self._sizes > 0) & (starts > 0)]
        lcps[boundaries], _ = self._comparer.compare(
            order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
        )
        return order, lcps

    def _play(
        self,
        left: np.ndarray,
        left_lcps: np.ndarray,
        right: np.ndarray,
        right_lcps: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compare entries pairwise; return the winners, their unchanged LCPs, the losers and their LCPs with the winners."""
        right_wins = right_lcps > left_lcps
        loser_lcps = np.minimum(left_lcps, right_lcps)
        ties = np.flatnonzero((left_lcps == right_lcps) & (left_lcps != _EXHAUSTED))
        rows = [self._order[side[ties] >> _LEVELS] for side in (left, right)]
        loser_lcps[ties], right_wins[ties] = self._comparer.compare(
            *rows, left_lcps[ties]
        )
        winners = np.where(right_wins, right, left)
        return (
            winners,
            np.maximum(left_lcps, right_lcps),
            left + right - winners,
            loser_lcps,
        )
