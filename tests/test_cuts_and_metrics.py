import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playgauge.functions.metrics import ACCURACY, KAPPA, MAE, MSE, WEIGHTED_F1, Metric
from playgauge.functions.ordinal import classify
from playgauge.operators import cuts, evaluation
from playgauge.operators.rows import create_literal_df
from playgauge.plans import scores
from tests.support import reference_kappa


def measured(spark, labels, predicted, metrics):
    df = create_literal_df(
        spark,
        zip(labels, predicted, strict=True),
        "accuracy_group int, predicted_group int",
    )
    return evaluation.evaluate(
        df.withColumn("score", col("predicted_group")), metrics
    ).first()[1:]


def test_metrics_match_hand_computed_values(spark):
    labels = [0, 0, 1, 1, 2, 2, 3, 3]
    predicted = [0, 1, 1, 1, 2, 3, 3, 1]
    actual = measured(
        spark, labels, predicted, [KAPPA, ACCURACY, MSE, MAE, WEIGHTED_F1]
    )
    assert actual == pytest.approx((2 / 3, 0.625, 0.75, 0.5, 0.625))


def test_kappa_accounts_for_absent_classes_and_is_null_for_single_class(spark):
    assert measured(spark, [0, 1, 3, 3], [0, 3, 1, 3], [KAPPA]) == pytest.approx(
        (11 / 27,)
    )
    assert measured(spark, [2, 2], [2, 2], [KAPPA]) == (None,)


def test_score_equal_to_threshold_maps_to_lower_class(spark):
    df = create_literal_df(
        spark,
        [(score,) for score in (-1, 0.5, 0.51, 1.5, 2.5, 2.51, math.nan, None)],
        "score double",
    )
    classes = df.select(classify(col("score"), [2.5, 0.5, 1.5])).collect()
    assert [group for (group,) in classes] == [0, 0, 1, 1, 2, 3, None, None]


def test_fitted_thresholds_match_exhaustive_search(spark):
    rng, cases = np.random.default_rng(3), {}
    for case in range(40):
        labels = np.append([0, 3], rng.integers(4, size=rng.integers(1, 25)))
        noisy_scores = (
            rng.choice([-1, 1, 1]) * (labels - 1.5)
            + 1.5
            + rng.normal(0, 1, len(labels))
        )
        cases[case] = labels, np.rint(noisy_scores.clip(0, 3) * 2) / 2
    records = [
        (case, int(y), float(score))
        for case, pair in cases.items()
        for y, score in zip(*pair, strict=True)
    ]
    fitted = cuts.fit_thresholds(
        create_literal_df(spark, records, "case int, accuracy_group int, score double"),
        ["case"],
    )

    # Three candidate thresholds in each gap between scores cover every possible class assignment.
    candidates = [
        step / 2 + offset for step in range(-1, 7) for offset in (0.1, 0.2, 0.3)
    ]
    assignments = {
        tuple(np.searchsorted(triple, np.arange(7) / 2))
        for triple in combinations(candidates, 3)
    }
    for row in fitted.collect():
        labels, case_scores = cases.pop(row["case"])
        thresholds = [row[name] for name in cuts.threshold_column_names()]
        best_kappa = max(
            reference_kappa(labels, np.take(assignment, (case_scores * 2).astype(int)))
            for assignment in assignments
        )
        assert np.diff(thresholds).min() >= 0.001
        assert (
            row["kappa"]
            == pytest.approx(best_kappa)
            == reference_kappa(labels, np.searchsorted(thresholds, case_scores))
        )
        assert row["start_kappa"] == pytest.approx(
            reference_kappa(labels, np.searchsorted([0.5, 1.5, 2.5], case_scores))
        )
    assert not cases


def test_thresholds_handle_single_class_outliers_and_invalid_rows(spark, tmp_path):
    records = [
        ("one", 2, 2.0),
        ("one", 2, 2.1),
        ("far", 0, -1e300),
        ("far", 3, 1e300),
        ("none", 1, math.nan),
    ]
    df = create_literal_df(
        spark,
        [*records, ("none", None, 1.0)],
        "model string, accuracy_group int, score double",
    )
    cuts.save_thresholds(cuts.fit_thresholds(df, ["model"]), str(tmp_path))
    thresholds_df = cuts.load_thresholds(spark, str(tmp_path))
    assert dict(thresholds_df.select("model", "kappa").collect()) == {
        "one": None,
        "far": 1.0,
    }
    classified_df = cuts.apply_thresholds(df, thresholds_df, ["model"]).where(
        "model <> 'none'"
    )
    assert all(
        row["predicted_group"] == row["accuracy_group"]
        for row in classified_df.collect()
    )


@pytest.mark.parametrize(
    ("query", "groups"), [(scores.fit_cuts, 3), (scores.blend_weight_sweep, 11)]
)
def test_fitted_thresholds_outperform_midpoints_on_stored_scores(
    spark, larger_sample, query, groups
):
    rows = query(spark, larger_sample.folder).collect()
    assert len(rows) == groups and all(
        row["kappa"] > row["start_kappa"] for row in rows
    )


def test_per_trial_kappa_matches_fitted_thresholds(spark, larger_sample):
    trials = (
        cuts.filter_evaluable_rows(larger_sample["trial_scores"])
        .toPandas()
        .groupby(["setting", "fold"])
    )
    fitted = scores.fit_cuts_per_trial(spark, larger_sample.folder).collect()
    assert len(fitted) == len(trials)
    for row in fitted:
        trial = trials.get_group((row["setting"], row["fold"]))
        predicted = np.searchsorted(
            [row[name] for name in cuts.threshold_column_names()], trial["score"]
        )
        assert (row["n"], row["kappa"]) == pytest.approx(
            (len(trial), reference_kappa(trial["accuracy_group"], predicted))
        )


def test_ranks_settings_by_custom_metric(spark):
    max_error = Metric(
        "worst_miss", lambda label, score: F.max(F.abs(label - score)), False, "score"
    )
    records = [("a", 0, 1, 3.0), ("b", 0, 1, 1.5), ("c", 0, 1, 0.5), ("d", 0, 1, None)]
    df = create_literal_df(
        spark, records, "setting string, fold int, accuracy_group int, score double"
    )
    fold_metrics = evaluation.evaluate(df, [max_error], ["setting", "fold"])
    ranking = evaluation.rank_settings(fold_metrics, ["setting"], [max_error])
    assert dict(ranking.select("setting", "rank_worst_miss").collect()) == {
        "b": 1,
        "c": 1,
        "a": 3,
        "d": 4,
    }
    assert [
        evaluation.get_nth_best_setting(ranking, ["setting"], max_error, rank)[
            "setting"
        ]
        for rank in (1, 3)
    ] == ["b", "a"]
