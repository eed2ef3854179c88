"""Random forest training kernels: per-block class histograms for a tree's open nodes, and split selection."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

NUM_BINS = 32
_MIN_GAIN = 1e-12
# Inverse CDF lookup from a random 16-bit integer to a Poisson(1) bootstrap weight.
_POISSON_LOOKUP = np.cumsum(
    [1 / math.e / math.factorial(k) for k in range(12)]
).searchsorted((np.arange(2**16) + 0.5) / 2**16)


class ClassCounts(NamedTuple):
    """Sparse histogram of row counts by candidate feature, class, bin and open node."""

    cells: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray) -> ClassCounts:
        indices = np.flatnonzero(table != 0)
        return cls(
            *(
                arr.astype(np.min_scalar_type(arr.max(initial=0)))
                for arr in (indices, table.take(indices))
            )
        )

    def table(self, size: int) -> np.ndarray:
        table = np.zeros(size, np.int64)
        table[self.cells] = self.rows
        return table

    def plus(self, other: ClassCounts) -> ClassCounts:
        table = self.table(
            1 + max(int(counts.cells.max(initial=0)) for counts in (self, other))
        )
        table[other.cells] += other.rows.astype(np.int64)
        return ClassCounts.of(table)


class Tree(NamedTuple):
    """Decision tree stored in level order. A row goes to ``left`` if its bin is below ``cut``, else to ``left + 1``.

    Leaves point to themselves. ``tried`` holds the candidate feature indices for each ``open`` node awaiting a split.
    """

    seed: tuple[int, int]
    width: int
    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    classes: np.ndarray
    open: np.ndarray
    tried: np.ndarray
    depth: int = 0

    @classmethod
    def root(cls, seed: tuple[int, int], num_features: int, classes: int) -> Tree:
        zeros = np.zeros(1, np.intp)
        counts = np.zeros((1, classes), np.int64)
        return cls(
            seed,
            num_features,
            zeros,
            zeros + NUM_BINS,
            zeros,
            counts,
            zeros,
            _sample_candidate_features(seed, 0, 1, num_features),
        )

    def grown(self, counts: ClassCounts, max_depth: int) -> Tree:
        """Return a tree with each open node split by maximum Gini gain, given counts summed over all blocks."""
        shape = self.tried.shape[1], self.classes.shape[1], NUM_BINS, len(self.open)
        cum_counts = (
            counts.table(math.prod(shape)).reshape(shape).cumsum(axis=2, dtype=float)
        )
        open_idx = np.arange(shape[3])
        total = cum_counts[0, :, -1]
        purity = (
            _weighted_purity(cum_counts) + _weighted_purity(total[:, None] - cum_counts)
        ).reshape(-1, len(open_idx))
        best_split = purity.argmax(axis=0)
        should_split = purity[best_split, open_idx] - purity[
            -1
        ] > _MIN_GAIN * total.sum(axis=0)
        (candidate_idx, split_bins), open_idx = (
            np.divmod(best_split[should_split], NUM_BINS),
            open_idx[should_split],
        )

        left_counts = cum_counts[candidate_idx, :, split_bins, open_idx]
        child_counts = (
            np.stack([left_counts, total.T[open_idx] - left_counts], axis=1)
            .reshape(-1, shape[1])
            .astype(np.int64)
        )
        parents = self.open[open_idx]
        children = len(self.left) + np.arange(len(child_counts))
        split_features = np.pad(self.slot, (0, len(child_counts)))
        thresholds = np.pad(self.cut, (0, len(child_counts)), constant_values=NUM_BINS)
        left = np.append(self.left, children)
        class_counts = np.vstack([self.classes, child_counts])
        depth = self.depth + 1
        split_features[parents], thresholds[parents], left[parents] = (
            self.tried[open_idx, candidate_idx],
            split_bins + 1,
            children[::2],
        )
        class_counts[self.open] = total.T
        open_nodes = children[
            ((child_counts > 0).sum(axis=1) > 1) & (depth < max_depth)
        ]
        candidates = _sample_candidate_features(
            self.seed, depth, len(open_nodes), self.width
        )
        return Tree(
            self.seed,
            self.width,
            split_features,
            thresholds,
            left,
            class_counts,
            open_nodes,
            candidates,
            depth,
        )


def num_features_per_split(num_features: int) -> int:
    return math.ceil(math.sqrt(num_features))


def _sample_candidate_features(
    seed: tuple[int, int], depth: int, num_nodes: int, num_features: int
) -> np.ndarray:
    random_keys = np.random.default_rng([*seed, 0, depth]).random(
        (num_nodes, num_features)
    )
    num_candidates = num_features_per_split(num_features)
    return random_keys.argpartition(num_candidates - 1, axis=1)[
        :, :num_candidates
    ].astype(np.min_scalar_type(num_features))


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return row count * (1 - Gini impurity) for one side of each candidate split."""
    return np.einsum("tcbn,tcbn->tbn", counts, counts) / np.maximum(
        counts.sum(axis=1), 1
    )


class BinnedBlock(NamedTuple):
    """Numbered block of training rows: class labels and a bin matrix of shape (features, rows)."""

    number: int
    labels: np.ndarray
    bins: np.ndarray

    def copies(self, tree: Tree) -> np.ndarray:
        """Return the number of times each row appears in the tree's bootstrap sample."""
        rng = np.random.default_rng([*tree.seed, 1, self.number])
        return _POISSON_LOOKUP.take(
            rng.integers(2**16, size=len(self.labels), dtype=np.uint16)
        )

    def counts(self, tree: Tree) -> ClassCounts:
        weights = self.copies(tree)
        num_rows = len(self.labels)
        num_open = len(tree.open)
        (row_idx,) = (weights != 0).nonzero()
        node_ids = np.zeros(len(row_idx), np.intp)
        feature_offsets = tree.slot * num_rows
        for _ in range(tree.depth):
            node_ids = tree.left.take(node_ids) + (
                self.bins.take(feature_offsets.take(node_ids) + row_idx)
                >= tree.cut.take(node_ids)
            )
        open_idx_by_node = np.full(len(tree.left), -1)
        open_idx_by_node[tree.open] = np.arange(num_open)
        open_idx = open_idx_by_node.take(node_ids)
        row_idx = row_idx[open_idx >= 0]
        open_idx = open_idx[open_idx >= 0]

        cell_offsets = (
            self.labels.take(row_idx).astype(np.intp) * (NUM_BINS * num_open) + open_idx
        )
        weights = weights.take(row_idx)
        table = np.zeros(
            (tree.tried.shape[1], tree.classes.shape[1] * NUM_BINS * num_open), np.int64
        )
        for histogram, feature_offsets in zip(
            table, tree.tried.T.astype(np.intp) * num_rows, strict=True
        ):
            cell_idx = self.bins.take(feature_offsets.take(open_idx) + row_idx).astype(
                np.intp
            )
            cell_idx *= num_open
            cell_idx += cell_offsets
            np.add.at(histogram, cell_idx, weights)
        return ClassCounts.of(table)
