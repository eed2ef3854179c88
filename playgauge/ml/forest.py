"""Random forests that support tuning tree count and depth with a single fit.

Any smaller forest can be derived from a larger one by taking its first trees and truncating them to the target depth.

Small forests and very deep ones are trained with MLlib. It stores and shuffles a dense table of doubles for every
node in every task, which dominates the cost for many trees on many rows. Those forests are instead trained one level
per pass over cached blocks of bin indices: each block computes class counts one tree at a time, and ``reduceByKey``
merges the non-empty cells by tree. Both paths bootstrap with Poisson weights and use at most 32 bins per feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, rint

from playgauge.ml.base import (
    ParamDescriptor,
    SupportsGridFit,
    copy_with_params,
    for_mllib,
)
from playgauge.ml.kernels.class_counts import (
    NUM_BINS,
    ClassCounts,
    BinnedBlock,
    Tree,
    num_features_per_split,
)
from playgauge.ml.kernels.rows import to_bin_matrix, to_matrix
from playgauge.ml.thresholds import candidate_thresholds, with_bins
from playgauge.ml.trees import TreesModel
from playgauge.operators.rows import cached, union_all
from playgauge.session import run_concurrently, settle_worker
from playgauge.sources.folders import create_scratch_dir

# MLlib sends all trees of a fit to every task, and aggregates as many nodes at once as its memory limit allows.
_TREES_PER_FIT, _FITS_AT_ONCE = 100, 3
_MEMORY_PARAMS = {"maxMemoryInMB": 48}
# Limits for block-based training: minimum row count, and maximum histogram cells for one level of a tree.
_FEWEST_ROWS, _MOST_CELLS = 4_096, 1 << 22
_BLOCK_ROWS, _FEWEST_BLOCKS = 32_768, 3


class _TreeNodes(NamedTuple):
    """A tree's splits and class counts, indexed by node id. Leaves have a negative ``left``."""

    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, tree: Tree, thresholds: np.ndarray) -> _TreeNodes:
        left = np.where(tree.cut < NUM_BINS, tree.left, -1)
        return cls(
            tree.slot, thresholds[tree.slot, tree.cut - 1], left, left + 1, tree.classes
        )

    def nested(self, max_depth: int) -> list:
        feature, threshold, left, right = (field.tolist() for field in self[:-1])
        probs = self.classes / np.maximum(self.classes.sum(axis=1, keepdims=True), 1)

        def build_subtree(node: int, depth: int) -> list:
            if left[node] < 0 or depth == max_depth:
                return [probs[node].tolist()]
            return [
                feature[node],
                threshold[node],
                build_subtree(left[node], depth + 1),
                build_subtree(right[node], depth + 1),
            ]

        return build_subtree(0, 0)


def _build_binned_blocks(
    rows: DataFrame, thresholds: Sequence[np.ndarray], num_rows: int
) -> RDD:
    """Pack ``label`` and binned ``features`` into one block per partition. ``num_rows`` sets the partition count."""

    def pack_partition(
        partition_id: int, partition: Iterator[Row]
    ) -> Iterator[BinnedBlock]:
        if records := list(partition):
            labels, bins = zip(*records, strict=True)
            yield BinnedBlock(
                partition_id, np.array(labels, np.int32), to_bin_matrix(bins).T.copy()
            )

    binned_df = with_bins(rows, thresholds).repartition(
        max(math.ceil(num_rows / _BLOCK_ROWS), _FEWEST_BLOCKS)
    )
    # Sort so that a recomputed block assigns each row the same bootstrap weights.
    return binned_df.sortWithinPartitions("bins", "label").rdd.mapPartitionsWithIndex(
        pack_partition
    )


def _grow_level(
    blocks: RDD, trees: Mapping[int, Tree], max_depth: int
) -> dict[int, Tree]:
    """Split the open nodes of all trees in a single pass over the blocks."""
    trees_bc = blocks.context.broadcast(trees)

    def count_classes(block: BinnedBlock) -> Iterator[tuple[int, ClassCounts]]:
        settle_worker()
        return (
            (tree_id, block.counts(tree)) for tree_id, tree in trees_bc.value.items()
        )

    counts_rdd = blocks.flatMap(count_classes).reduceByKey(
        ClassCounts.plus, min(blocks.getNumPartitions(), len(trees))
    )
    trees_rdd = counts_rdd.map(
        lambda pair: (pair[0], trees_bc.value[pair[0]].grown(pair[1], max_depth))
    )
    try:
        return trees_rdd.collectAsMap()
    finally:
        trees_rdd.cleanShuffleDependencies()
        trees_bc.destroy()


class RandomForest(SupportsGridFit, Estimator):
    """Gini trees for labels 0, 1, ... Uses a bootstrap sample per tree and sqrt(num_features) features per split."""

    trees = ParamDescriptor("number of trees", 100)
    max_depth = ParamDescriptor("levels of splits in a tree", 5)
    seed = ParamDescriptor("seed of all random choices", 0)

    def _grow(self, rows: DataFrame, trees: int, max_depth: int) -> list[_TreeNodes]:
        label = col(self.getLabelCol()).cast("double")
        features = vector_to_array(col(self.getFeaturesCol()), "float32")
        is_valid_label = (label >= 0) & (label < _MOST_CELLS) & (label == rint(label))
        num_rows, num_valid, max_label = rows.agg(
            count("*"), count_if(is_valid_label), F.max(label)
        ).first()
        if not num_rows:
            raise ValueError("There are no rows to fit on.")
        if num_valid == num_rows >= _FEWEST_ROWS and max_depth > 0:
            num_classes = int(max_label) + 1
            num_features = rows.select(F.size(features)).first()[0]
            if (num_features_per_split(num_features) * num_classes * NUM_BINS) << (
                max_depth - 1
            ) <= _MOST_CELLS:
                with cached(
                    rows.select(label.alias("label"), features.alias("features"))
                ) as train_df:
                    return self._grow_over_blocks(
                        train_df, num_rows, num_classes, trees, max_depth
                    )
        return self._grow_with_mllib(rows, trees, max_depth)

    def _grow_over_blocks(
        self, rows: DataFrame, num_rows: int, classes: int, trees: int, max_depth: int
    ) -> list[_TreeNodes]:
        thresholds = candidate_thresholds(rows, NUM_BINS)
        seed = self.get("seed") % 2**64
        threshold_matrix = np.array(
            [np.pad(edges, (0, NUM_BINS - len(edges))) for edges in thresholds]
        )
        if np.isnan(threshold_matrix).any():
            raise ValueError("The features of a forest must not be NaN.")
        blocks = _build_binned_blocks(rows, thresholds, num_rows).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )

        def fit_batch(start: int) -> list[_TreeNodes]:
            tree_ids = range(start, min(start + _TREES_PER_FIT, trees))
            batch = {
                tree_id: Tree.root((seed, tree_id), len(thresholds), classes)
                for tree_id in tree_ids
            }
            while unfinished := {
                tree_id: tree for tree_id, tree in batch.items() if len(tree.open)
            }:
                batch |= _grow_level(blocks, unfinished, max_depth)
            return [_TreeNodes.of(tree, threshold_matrix) for tree in batch.values()]

        try:
            blocks.count()
            batches = run_concurrently(
                rows.sparkSession,
                fit_batch,
                range(0, trees, _TREES_PER_FIT),
                _FITS_AT_ONCE,
            )
        finally:
            blocks.unpersist()
        return [tree for batch in batches for tree in batch]

    def _grow_with_mllib(
        self, rows: DataFrame, trees: int, max_depth: int
    ) -> list[_TreeNodes]:
        """Fit with MLlib and read the nodes from the saved models' Parquet data, ordered by tree and node id."""
        spark = rows.sparkSession
        columns = {"labelCol": self.getLabelCol(), "featuresCol": self.getFeaturesCol()}
        estimator = RandomForestClassifier(
            featureSubsetStrategy="sqrt",
            maxDepth=max_depth,
            **_MEMORY_PARAMS,
            **columns,
        )
        folder = create_scratch_dir(spark, "forest")
        with for_mllib(rows.select(*columns.values())) as train_df:

            def fit_batch(start: int) -> DataFrame:
                batch_estimator = copy_with_params(
                    estimator,
                    numTrees=min(trees - start, _TREES_PER_FIT),
                    seed=self.get("seed") + start,
                )
                batch_estimator.fit(train_df).save(f"{folder}/{start}")
                return spark.read.parquet(f"{folder}/{start}/data").withColumn(
                    "treeID", col("treeID") + start
                )

            batches = run_concurrently(
                spark, fit_batch, range(0, trees, _TREES_PER_FIT), _FITS_AT_ONCE
            )
        threshold = get("split.leftCategoriesOrThreshold", 0)
        nodes_df = union_all(batches).select("treeID", "nodeData.*")
        split_cols = ["split.featureIndex", threshold, "leftChild", "rightChild"]
        nodes = nodes_df.select("treeID", "id", *split_cols, "impurityStats").toArrow()
        tree_ids, _, *fields, class_counts = nodes.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).columns
        offsets = tree_ids.to_numpy().searchsorted(np.arange(1, trees))
        by_tree = [
            np.split(array, offsets)
            for array in [
                *(field.to_numpy() for field in fields),
                to_matrix(class_counts),
            ]
        ]
        return list(map(_TreeNodes, *by_tree))

    def _cut(
        self, nodes: Sequence[_TreeNodes], trees: int, max_depth: int
    ) -> RandomForestModel:
        return RandomForestModel(
            forest=[tree.nested(max_depth) for tree in nodes[:trees]],
            **self.column_settings(),
        )

    def _fit(self, rows: DataFrame) -> RandomForestModel:
        size = self.get("trees"), self.get("max_depth")
        return self._cut(self._grow(rows, *size), *size)

    def shared_settings(self) -> Sequence[str]:
        return ["trees", "max_depth"]

    def predict_variants(
        self, rows: DataFrame, variants: Mapping[int, RandomForest]
    ) -> Iterator[DataFrame]:
        tree_counts, depths = (
            {variant_id: variant.get(name) for variant_id, variant in variants.items()}
            for name in self.shared_settings()
        )
        nodes = self._grow(
            rows.filter(~col("held_out")),
            max(tree_counts.values()),
            max(depths.values()),
        )
        for depth in sorted(set(depths.values())):
            sizes = {
                variant_id: tree_counts[variant_id]
                for variant_id in variants
                if depths[variant_id] == depth
            }
            model = self._cut(nodes, max(sizes.values()), depth)
            yield self._by_variant(
                rows, list(sizes), model.staged_classes(rows, list(sizes.values()))
            )


class RandomForestModel(TreesModel):
    """Predicts the class with the highest mean leaf probability across trees, breaking ties by lowest label."""

    def staged_classes(self, rows: DataFrame, sizes: Sequence[int]) -> Column:
        """Predict each row's class using the first ``n`` trees, for each ``n`` in ``sizes``."""
        last_tree_indices = [size - 1 for size in sizes]
        return self._from_leaves(
            rows,
            lambda probs: probs.cumsum(axis=1)[:, last_tree_indices].argmax(axis=2),
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.getPredictionCol(),
            self.staged_classes(rows, [len(self.get("forest"))])[0],
        )
