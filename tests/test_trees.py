"""Tests for tree models, checked against reference implementations and for reproducibility."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, floor
from playgauge.ml.base import copy_with_params
from playgauge.ml.forest import RandomForest
from playgauge.ml.gini_tree import majority_label_by_leaf, fit_leaf_index
from tests.support import make_examples_df, in_order


def leaf_value(residuals, l1, l2):
    return (
        np.sign(residuals.sum())
        * max(abs(residuals.sum()) - l1, 0)
        / (len(residuals) + l2)
    )


def reference_tree_predictions(features, residuals, depth, l1, l2):
    """Return each row's leaf value from a tree built by exhaustive split search at every node."""

    def node_score(mask):
        return leaf_value(residuals[mask], l1, l2) ** 2 * (mask.sum() + l2)

    parent_mask = np.ones(len(residuals), bool)
    splits = (
        [column <= value for column in features.T for value in np.unique(column)[:-1]]
        if depth
        else []
    )
    left_mask = max(
        splits,
        key=lambda mask: node_score(mask) + node_score(~mask),
        default=parent_mask,
    )
    predictions = np.full(len(residuals), leaf_value(residuals, l1, l2))
    if node_score(left_mask) + node_score(~left_mask) > node_score(parent_mask) + 1e-6:
        for mask in (left_mask, ~left_mask):
            predictions[mask] = reference_tree_predictions(
                features[mask], residuals[mask], depth - 1, l1, l2
            )
    return predictions


def predict_jointly(learner, df, sizes):
    variants = {
        key: copy_with_params(learner, trees=trees, max_depth=depth)
        for key, (trees, depth) in enumerate(sizes)
    }
    predictions = [
        row
        for result_df in learner.predict_variants(df, variants)
        for row in result_df.filter("held_out").collect()
    ]
    return [
        sorted(row[2:] for row in predictions if row["setting"] == key)
        for key in variants
    ]


def predict_individually(learner, df):
    model = learner.fit(df.filter("NOT held_out").coalesce(1))
    return sorted(
        model.transform(df.filter("held_out"))
        .select("accuracy_group", "prediction")
        .collect()
    )


def test_largest_forest_variant_matches_mllib_and_smallest_is_stump(planted):
    df = planted[2].withColumn("held_out", col("row") < 150)
    largest_predictions, stump_predictions = predict_jointly(
        RandomForest(), df, [(9, 4), (1, 1)]
    )
    mllib_forest = RandomForestClassifier(
        labelCol="accuracy_group", numTrees=9, maxDepth=4, seed=0
    )
    assert (
        largest_predictions == predict_individually(mllib_forest, df)
        and len({predicted for _, predicted in stump_predictions}) <= 2
    )


@pytest.mark.parametrize("learner", [RandomForest(trees=9, max_depth=2)])
def test_fit_learns_single_row_label_and_rejects_empty_input(spark, learner):
    df = make_examples_df(spark, [[1.0, 2.0]], [2])
    assert in_order(learner.fit(df).transform(df), "prediction").tolist() == [2.0]
    with pytest.raises(ValueError, match="no rows"):
        learner.fit(df.limit(0))


def test_random_forest_generalizes_and_is_deterministic(planted):
    _, labels, df = planted
    train_df = df.filter("row >= 150")
    learner = RandomForest(trees=60, max_depth=6)
    model = learner.fit(train_df)
    assert (in_order(model.transform(df), "prediction") == labels)[:150].mean() > 0.6
    assert learner.fit(train_df).get("forest") == model.get("forest")


def test_gini_tree_selects_split_with_lowest_impurity(planted):
    features, labels, df = planted
    df = df.withColumns({name: col("point")[index] for index, name in enumerate("abc")})

    def weighted_impurity(mask):
        return mask.sum() * (1 - ((np.bincount(labels[mask]) / mask.sum()) ** 2).sum())

    splits = [
        column <= value for column in features.T[:3] for value in np.unique(column)[:-1]
    ]
    left_mask = min(
        splits, key=lambda split: weighted_impurity(split) + weighted_impurity(~split)
    )
    assert (
        in_order(df.withColumn("leaf", fit_leaf_index(df, "abc", depth=1)), "leaf")
        == ~left_mask
    ).all()


def test_gini_tree_splits_when_children_share_majority_class(spark):
    df = spark.range(4000).selectExpr(
        "id div 2000 AS x",
        "0 AS y",
        "IF(id >= 2000 AND id % 5 < 2, 0, 3) AS accuracy_group",
    )
    leaf_index = fit_leaf_index(df, ["y", "x"], depth=2)
    subtree_counts = (
        df.groupBy(floor(leaf_index / 2), majority_label_by_leaf(df, leaf_index))
        .count()
        .collect()
    )
    assert sorted(subtree_counts) == [(0, 3, 2000), (1, 3, 2000)]
