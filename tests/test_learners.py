"""Tests for the neural network, logistic regression, kernel SVM and ordinal estimators."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import expr
from playgauge.ml.logistic import PenalizedLogistic
from playgauge.ml.ordinal import OrdinalClassifier, OrdinalRegressor
from playgauge.ml.svm import KernelSVM, fourier_features
from tests.support import make_examples_df, in_order, reference_kappa


def test_one_vs_rest_matches_newtons_method_on_unscaled_collinear_features(
    spark, planted
):
    features = planted[0][:, :4] * [1, 1e4, 0.1, 30] + [0, 0, 0, 500]
    labels = planted[1]
    features = np.column_stack([features, features[:, 0] + features[:, 3]])
    estimator = PenalizedLogistic(
        one_vs_rest=True, penalize_intercept=True, tolerance=1e-13
    )
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    c_values = [1e-4, 1.0, 1000.0]
    for c, model in zip(
        c_values,
        estimator.fit_path(make_examples_df(spark, features, labels), c_values),
        strict=True,
    ):
        for label in range(4):
            weights = np.zeros(6)
            signs = np.where(labels == label, 1, -1)
            for _ in range(50):
                error_probs = 1 / (1 + np.exp(signs * (design_matrix @ weights)))
                hessian = c * (
                    design_matrix.T * error_probs * (1 - error_probs)
                ) @ design_matrix + np.eye(6)
                weights -= np.linalg.solve(
                    hessian, weights - c * design_matrix.T @ (signs * error_probs)
                )
            objective = (
                c * np.logaddexp(0, -signs * (design_matrix @ weights)).sum()
                + weights @ weights / 2
            )
            assert model.get("objectives")[label] == pytest.approx(objective, rel=1e-8)
            assert np.linalg.norm(
                model.get("weights")[label] - weights
            ) < 1e-3 * np.linalg.norm(weights)


def test_multinomial_fit_converges_to_stationary_point(planted):
    features, labels, examples_df = planted
    model = PenalizedLogistic(c=0.01, tolerance=1e-10).fit(examples_df)
    weights = np.array(model.get("weights"))
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    exp_logits = np.exp(design_matrix @ weights.T)
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(4)[labels]
    np.testing.assert_allclose(
        0.01 * residuals.T @ design_matrix + weights * ([1] * 9 + [0]), 0, atol=1e-3
    )
    assert (
        in_order(model.transform(examples_df), "prediction")
        == exp_logits.argmax(axis=1)
    ).all()


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = fourier_features(points, rng.normal(0, np.sqrt(2 * 0.3), (3, 20_000)))
    kernel = np.exp(-0.3 * ((points[:, None] - points) ** 2).sum(axis=2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_kernel_svm_separates_concentric_circles(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice([0, 2, 3], 300)
    angles = rng.uniform(0, 2 * np.pi, 300)
    examples_df = make_examples_df(
        spark, (labels * [np.cos(angles), np.sin(angles)]).T, labels
    )
    model = KernelSVM(max_iter=15).fit(examples_df.filter("row >= 100"))
    assert (in_order(model.transform(examples_df), "prediction") == labels)[
        :100
    ].mean() > 0.95


def test_raw_counts_are_not_cached_with_feature_vectors(planted, monkeypatch):
    fit_columns = []
    original_fit = LinearRegression._fit
    monkeypatch.setattr(
        LinearRegression,
        "_fit",
        lambda self, df: fit_columns.append(df.columns) or original_fit(self, df),
    )
    OrdinalRegressor(LinearRegression(regParam=0.1)).fit(
        planted[2].withColumn("counts", expr("map('a_ct', 1L)"))
    )
    assert fit_columns == [planted[2].columns]


@pytest.mark.parametrize(
    ("balanced", "expected"),
    [(True, [1 / 3, 1 / 3, 1 / 3, 0]), (False, [0.7, 0.2, 0.1, 0])],
)
def test_ordinal_classifier_predicts_weighted_class_priors_for_constant_features(
    spark, balanced, expected
):
    examples_df = make_examples_df(spark, np.zeros((10, 1)), [0] * 7 + [1] * 2 + [2])
    prediction = (
        OrdinalClassifier(DecisionTreeClassifier(), balanced)
        .fit(examples_df)
        .transform(examples_df)
        .first()
    )
    assert [prediction[f"p_{label}"] for label in range(4)] == pytest.approx(expected)


def test_ordinal_classifier_learns_class_order(planted):
    _, labels, examples_df = planted
    model = OrdinalClassifier(DecisionTreeClassifier(maxDepth=4)).fit(
        examples_df.filter("row >= 150")
    )
    assert (
        reference_kappa(
            labels[:150],
            in_order(model.transform(examples_df), "predicted_group")[:150],
        )
        > 0.7
    )
