"""Test random forest training on binned feature blocks against brute force and MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from playgauge.ml import forest
from playgauge.ml.forest import RandomForest
from playgauge.ml.kernels.class_counts import NUM_BINS, BinnedBlock, Tree
from tests.support import make_examples_df, in_order


def test_each_node_selects_lowest_impurity_candidate_split_across_blocks():
    rng = np.random.default_rng(0)
    bins = rng.integers(
        [1, 2, 3, 5, 8, 13, 21, NUM_BINS, NUM_BINS], size=(900, 9)
    ).astype(np.uint8)
    labels, tree = (bins[:, 4] // 3 + (rng.random(900) < 0.2)) % 3, Tree.root(
        (0, 1), 9, 3
    )
    even_block, odd_block = (
        BinnedBlock(block_id, labels[block_id::2], bins[block_id::2].T.copy())
        for block_id in range(2)
    )
    node_weights = {
        0: np.column_stack([even_block.copies(tree), odd_block.copies(tree)]).ravel()
    }
    bootstrap_weights = BinnedBlock(0, np.zeros(10**6), None).copies(tree)
    assert [
        bootstrap_weights.mean(),
        bootstrap_weights.var(),
        (bootstrap_weights == 0).mean(),
    ] == pytest.approx([1, 1, 1 / np.e], rel=0.01)

    def gini_impurity(*children):
        return sum(
            weights.sum()
            - (np.bincount(labels, weights) ** 2).sum() / max(weights.sum(), 1)
            for weights in children
        )

    def split(node, feature, threshold):
        return node_weights[node] * (bins[:, feature] < threshold), node_weights[
            node
        ] * (bins[:, feature] >= threshold)

    while len(tree.open):
        previous_tree, tree = tree, tree.grown(
            even_block.counts(tree).plus(odd_block.counts(tree)), 5
        )
        for node, candidate_features in zip(
            previous_tree.open, previous_tree.tried, strict=True
        ):
            children = split(node, tree.slot[node], tree.cut[node])
            min_impurity = min(
                gini_impurity(*split(node, feature, threshold))
                for feature in candidate_features
                for threshold in range(NUM_BINS)
            )
            assert len(set(candidate_features)) == 3 and gini_impurity(
                *children
            ) == pytest.approx(min_impurity)
            if tree.left[node] != node:
                node_weights[tree.left[node]], node_weights[tree.left[node] + 1] = (
                    children
                )
    assert tree.depth == 5
    np.testing.assert_equal(
        tree.classes,
        [np.bincount(labels, node_weights[node]) for node in range(len(tree.left))],
    )


def test_large_forest_uses_one_pass_per_level_and_matches_mllib_accuracy(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    features = rng.poisson(3, (6000, 9)).astype(float)
    labels = np.digitize(
        features[:, 0] - features[:, 1] + rng.normal(0, 1, 6000), [-2, 0, 2]
    )
    df = make_examples_df(spark, features, labels)
    grow_level = forest._grow_level
    passes = []
    train_df = df.filter("row >= 1500")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def grow_level_spy(blocks, trees, max_depth):
        passes.append((blocks.getNumPartitions(), len(trees)))
        return grow_level(blocks, trees, max_depth)

    monkeypatch.setattr(forest, "_grow_level", grow_level_spy)
    estimator = RandomForest()
    nodes = estimator._grow(train_df, 40, 6)
    assert (
        passes == [(3, 40)] * 6
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )

    def accuracy(model):
        return (in_order(model.transform(df), "prediction") == labels)[:1500].mean()

    mllib_model = RandomForestClassifier(
        labelCol="accuracy_group", numTrees=40, maxDepth=6, seed=0
    ).fit(train_df)
    assert accuracy(estimator._cut(nodes, 40, 6)) == pytest.approx(
        accuracy(mllib_model), abs=0.03
    )
    small_model = RandomForest(trees=5, max_depth=2).fit(train_df)
    assert small_model.get("forest") == estimator._cut(nodes, 5, 2).get("forest")
