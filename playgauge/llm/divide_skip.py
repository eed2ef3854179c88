"""T-occurrence search within one block of sets: find the sets containing at least T of a query's elements.

DivideSkip (Li, Lu and Lu, Efficient Merging and Filtering Algorithms for Approximate String Searches, 2008)
excludes the L longest posting lists from the merge. A match must appear in at least T - L of the remaining
lists, which are merged with a heap. Each candidate is then looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from playgauge.llm.batches import sizes_to_offsets

# The paper's mu: the cost of a probe relative to merging. It is low because the probes are vectorised.
_PROBE_COST = 0.001


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id in at least ``min_count`` lists. Lists must be ascending and non-empty."""
    heap = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            # Skip ids below the top of the remaining heap: they appear in fewer than ``min_count`` lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, pos in popped:
            ids = posting_lists[list_idx]
            if (pos := bisect_left(ids, target, pos)) < len(ids):
                heapq.heappush(heap, (ids[pos], list_idx, pos))


class InvertedLists:
    """Inverted index mapping each element to the sorted indices of the sets that contain it.

    The posting lists are concatenated into one sorted array, encoded as ``list index * number of sets + set index``.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        self._elements, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._entries = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)
        )
        self._starts = sizes_to_offsets(lengths)

    def search(
        self, query: np.ndarray, min_overlap: int, end_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and overlaps of sets before ``end_idx`` with at least ``min_overlap`` query elements."""
        list_ids = np.searchsorted(self._elements, query)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == query]
        bases = list_ids * len(self.sizes)
        starts = self._starts[list_ids]
        lengths = np.searchsorted(self._entries, bases + end_idx) - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return np.empty(0, int), np.empty(0, int)

        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_lists = longest_first[:num_long]
        short_lists = longest_first[num_long:]
        postings = [
            (self._entries[starts[i] : starts[i] + lengths[i]] - bases[i]).tolist()
            for i in short_lists
        ]
        candidates, counts = (
            np.array(list(merge_skip(postings, min_overlap - num_long)), int)
            .reshape(-1, 2)
            .T
        )
        size_mask = self.sizes[candidates] >= min_overlap
        candidates = candidates[size_mask]
        counts = counts[size_mask]

        probes = np.sort(bases[long_lists])[:, None] + candidates
        counts += (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]
