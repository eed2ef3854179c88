"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf stores ``rank * width + position`` for the pair starting at that position, and each internal node
stores the minimum of its children, so the root is the leftmost lowest-rank pair. A merge updates three leaves
and their paths to the root, so a word of n bytes takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from playgauge.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    positions_within_groups,
)

# Sentinel that pads both ends of each word and marks positions vacated by merges.
_EMPTY_SYMBOL = -1
_MAX_LEAVES_PER_BATCH = 1 << 16
# Below this word count, a scalar loop is faster than vectorized merging.
_MIN_VECTORIZED_WORDS = 16


class MergeTable:
    """Lookup table of a tokenizer's merge ranks. Pairs with no merge rule get the sentinel rank ``never``."""

    def __init__(self, vocabulary: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        self.never = len(pairs)
        self.results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._ranks = {
            (vocabulary[left] << 32) + vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._index = pd.Index(list(self._ranks), np.int64)
        self._listed_ranks = np.array([*self._ranks.values(), self.never])

    def rank(self, left: int, right: int) -> int:
        return self._ranks.get((left << 32) + right, self.never)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._listed_ranks[self._index.get_indexer((left << 32) + right)]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply merges to each word until no mergeable pair remains. ``symbols`` holds the concatenated words."""
        offsets = sizes_to_offsets(lengths)
        depths = np.frexp(lengths + 1)[1]
        merged = []
        for depth in np.unique(depths).tolist():
            word_indices = np.flatnonzero(depths == depth)
            batch_size = max(_MAX_LEAVES_PER_BATCH >> depth, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                rows = np.repeat(np.arange(len(batch)), lengths[batch])
                positions = positions_within_groups(lengths[batch])
                grid = np.full((len(batch), 1 << depth), _EMPTY_SYMBOL)
                grid[rows, positions + 1] = symbols[offsets[batch][rows] + positions]
                _MergeTrees(self, grid).merge_all()
                merged.append(
                    build_list_array(
                        grid[grid != _EMPTY_SYMBOL].astype(np.int32),
                        (grid != _EMPTY_SYMBOL).sum(axis=1),
                    )
                )
        by_depth = pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()
        return by_depth.take(np.argsort(np.argsort(depths, kind="stable")))


class _MergeTrees:
    """One segment tree per row of a symbol grid. The grid is modified in place.

    Methods accept either a single word index or an array of indices for vectorized updates.
    """

    def __init__(self, merges: MergeTable, grid: np.ndarray):
        self.words, self.width = grid.shape
        self.depth, self.done = self.width.bit_length() - 1, merges.never * self.width
        symbols = grid.reshape(-1)
        cells = np.arange(grid.size)
        levels = [
            merges.ranks(symbols, np.roll(symbols, -1)).reshape(grid.shape) * self.width
            + np.arange(self.width)
        ]
        for _ in range(self.depth):
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        # Node 1 is the root, and node i has the children 2i and 2i + 1; node 0 is unused.
        arrays = [
            np.hstack([levels[-1], *reversed(levels)]).reshape(-1),
            symbols,
            cells - 1,
            cells + 1,
            merges.results,
        ]
        self.in_step = self.words >= _MIN_VECTORIZED_WORDS
        self.rank, self.lower = (
            (merges.ranks, np.minimum) if self.in_step else (merges.rank, min)
        )
        views = arrays if self.in_step else map(memoryview, arrays)
        self.nodes, self.symbols, self.before, self.after, self.results = views

    def merge_all(self) -> None:
        if self.in_step:
            active_words = np.arange(self.words)
            while len(
                active_words := active_words[self._root(active_words) < self.done]
            ):
                self._merge_best(active_words)
        else:
            for word_idx in range(self.words):
                while self._root(word_idx) < self.done:
                    self._merge_best(word_idx)

    def _root(self, word_idx):
        return self.nodes[word_idx * 2 * self.width + 1]

    def _merge_best(self, word_idx) -> None:
        root = self._root(word_idx)
        left = word_idx * self.width + (root & (self.width - 1))
        right = self.after[left]
        prev_cell = self.before[left]
        next_cell = self.after[right]
        merged = self.results[root >> self.depth]
        self.symbols[left], self.symbols[right] = merged, _EMPTY_SYMBOL
        self.after[left], self.before[next_cell] = next_cell, left
        self._update(word_idx, right, self.done >> self.depth)
        self._update(word_idx, left, self.rank(merged, self.symbols[next_cell]))
        self._update(word_idx, prev_cell, self.rank(self.symbols[prev_cell], merged))

    def _update(self, word_idx, cell, rank) -> None:
        """Set the rank of the pair starting at ``cell`` and recompute the minima up to the root."""
        nodes = self.nodes
        minimum = self.lower
        tree_offset = word_idx * 2 * self.width
        position = cell & (self.width - 1)
        node = self.width + position
        min_key = rank * self.width + position
        for _ in range(self.depth):
            flat_idx = tree_offset + node
            nodes[flat_idx] = min_key
            node = node >> 1
            min_key = minimum(min_key, nodes[flat_idx ^ 1])
        nodes[tree_offset + 1] = min_key
