import numpy as np
import pytest

from playgauge.ml import logistic
from tests.support import make_examples_df


def test_fit_path_preprocesses_rows_once_for_all_classes_and_c_values(
    planted, monkeypatch
):
    calls, original_mirrored = [], logistic._mirrored
    monkeypatch.setattr(
        logistic,
        "_mirrored",
        lambda *args: calls.append(args) or original_mirrored(*args),
    )
    estimator = logistic.PenalizedLogistic(
        one_vs_rest=True, penalize_intercept=True, max_iter=3
    )
    low_c_objectives, high_c_objectives = (
        model.get("objectives") for model in estimator.fit_path(planted[2], [0.01, 1.0])
    )
    assert len(calls) == 1 and all(
        low < high
        for low, high in zip(low_c_objectives, high_c_objectives, strict=True)
    )


def test_large_multinomial_path_converges_in_few_shared_passes_on_correlated_features(
    spark, planted, monkeypatch
):
    features = planted[0] + 1000 * planted[0][:, -1:]
    labels = planted[1]
    c_values = [0.001, 1.0, 1000.0]
    models_per_pass = []
    original_evaluate = logistic._evaluate
    monkeypatch.setattr(logistic, "_TASK_VALUES", 100)
    monkeypatch.setattr(
        logistic,
        "_evaluate",
        lambda *args: models_per_pass.append(len(args[1])) or original_evaluate(*args),
    )
    models = logistic.PenalizedLogistic(tolerance=1e-10).fit_path(
        make_examples_df(spark, features, labels), c_values
    )
    assert models_per_pass[0] == 3 and len(models_per_pass) < 100
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    for c, model in zip(c_values, models, strict=True):
        weights = np.array(model.get("weights"))
        probs = np.exp(design_matrix @ weights.T)
        penalized_weights = weights * ([1] * 9 + [0])
        probs /= probs.sum(axis=1, keepdims=True)
        np.testing.assert_allclose(
            ((probs - np.eye(4)[labels]).T @ design_matrix + penalized_weights / c)
            / 600,
            0,
            atol=1e-3,
        )
        objective = (
            -c * np.log(probs[np.arange(600), labels]).sum()
            + (penalized_weights**2).sum() / 2
        )
        assert model.get("objectives") == pytest.approx([objective])
