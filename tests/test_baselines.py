import numpy as np
import pytest

from playgauge.jobs import baselines
from playgauge.jobs.reports import read_report
from playgauge.ml.bayes import MultinomialNaiveBayes
from playgauge.plans.labels import last_event_labels
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import EXAMPLE_KEY


def weighted_f1(labels, predicted):
    true_positives = np.bincount(labels[labels == predicted], minlength=4)
    class_totals = np.bincount(np.append(labels, predicted))
    return np.mean(2 * true_positives[labels] / class_totals[labels])


def brute_force_knn_predict(queries, points, labels, k):
    neighbour_indices = np.round(
        ((queries[:, None] - points) ** 2).sum(axis=2), 6
    ).argsort(axis=1, kind="stable")
    return np.array(
        [np.bincount(votes).argmax() for votes in labels[neighbour_indices[:, :k]]]
    )


def run_session_baseline(tables, predict_fn, output_dir):
    predictions = baselines.run_session_baseline(tables, predict_fn, str(output_dir))
    inputs = last_event_labels(tables.spark, tables.folder).select(
        "label_seq", *baselines.SESSION_COUNTER_COLS
    )
    pdf = (
        predictions.join(inputs.fillna(0), "label_seq").orderBy("label_seq").toPandas()
    )
    assert pdf["holdout"].sum() == -(-len(pdf) // 4)
    return pdf[pdf["holdout"]], pdf[~pdf["holdout"]]


def test_knn_baseline_matches_brute_force_and_warns_of_target_leakage(
    larger_sample, tmp_path
):
    holdout, train = run_session_baseline(
        larger_sample, baselines.predict_by_neighbours, tmp_path
    )
    queries, points = (
        split[baselines.SESSION_COUNTER_COLS].to_numpy(float)
        for split in (holdout, train)
    )
    expected = brute_force_knn_predict(
        queries, points, train["accuracy_group"].to_numpy(), 7
    )
    assert (holdout["predicted_group"] == expected).all() and train[
        "predicted_group"
    ].isna().all()
    report = read_report(
        larger_sample.spark, Ledger(larger_sample.spark, str(tmp_path)).latest()
    )
    assert report["accuracy"] == pytest.approx(
        (holdout["accuracy_group"] == expected).mean()
    )
    assert (
        np.sum(report["confusion"]) == len(holdout)
        and "predicted session itself" in report["warning"]
    )


def test_tree_baseline_predicts_majority_class_per_leaf(larger_sample, tmp_path):
    _, train = run_session_baseline(larger_sample, baselines.predict_by_tree, tmp_path)
    assert {0, 1} <= set(train["leaf"]) <= {0, 1, 2, 3}
    for _, leaf in train.groupby("leaf"):
        assert set(leaf["predicted_group"]) == {
            np.bincount(leaf["accuracy_group"]).argmax()
        }


@pytest.fixture(scope="module")
def dev_split(larger_sample):
    examples = baselines.with_dev_set(
        baselines.build_history_training_set(larger_sample)
    )
    pdf = examples.drop("features").orderBy(*EXAMPLE_KEY).toPandas()
    return (
        examples,
        np.stack(pdf["point"]),
        pdf["accuracy_group"].to_numpy(),
        pdf["dev"].to_numpy(),
    )


def assert_sweep(result_df, expected_f1, dev_mask):
    best_value = max(expected_f1, key=expected_f1.get)
    expected_rows = [
        (value, dev_mask.sum(), pytest.approx(f1), value == best_value)
        for value, f1 in expected_f1.items()
    ]
    assert sorted(result_df.collect()) == expected_rows


def test_knn_sweep_matches_brute_force(dev_split):
    examples, points, labels, dev_mask = dev_split
    predictions_by_k = {
        k: brute_force_knn_predict(
            points[dev_mask], points[~dev_mask], labels[~dev_mask], k
        )
        for k in baselines.K_VALUES
    }
    expected = {
        k: weighted_f1(labels[dev_mask], predicted)
        for k, predicted in predictions_by_k.items()
    }
    assert_sweep(
        baselines.sweep_neighbour_count(examples, baselines.K_VALUES),
        expected,
        dev_mask,
    )


def test_naive_bayes_sweep_matches_closed_form(dev_split, tmp_path):
    examples, points, labels, dev_mask = dev_split
    expected = {}
    for alpha in (0.001, 1e5):
        smoothed_counts = (
            np.array(
                [
                    points[~dev_mask & (labels == group)].sum(axis=0)
                    for group in range(4)
                ]
            )
            + alpha
        )
        scores = np.log(np.bincount(labels[~dev_mask])) + points[dev_mask] @ np.log(
            smoothed_counts.T / smoothed_counts.sum(axis=1)
        )
        expected[alpha] = weighted_f1(labels[dev_mask], scores.argmax(axis=1))
    estimator = MultinomialNaiveBayes(input_cols=baselines.HISTORY_INPUT_COLS)
    assert_sweep(
        baselines.sweep(estimator, {"alpha": list(expected)}, examples, str(tmp_path)),
        expected,
        dev_mask,
    )


def test_logistic_sweep_matches_separate_fits(dev_split, tmp_path):
    examples, points, labels, dev_mask = dev_split
    estimator = baselines.one_vs_rest_logistic()
    expected = dict.fromkeys([0.0001, 10.0])
    for c, model in zip(
        expected,
        estimator.fit_path(examples.where("NOT dev"), list(expected)),
        strict=True,
    ):
        weights = np.array(model.get("weights"))
        expected[c] = weighted_f1(
            labels[dev_mask],
            (points[dev_mask] @ weights[:, :-1].T + weights[:, -1]).argmax(axis=1),
        )
    assert_sweep(
        baselines.sweep(estimator, {"c": list(expected)}, examples, str(tmp_path)),
        expected,
        dev_mask,
    )
