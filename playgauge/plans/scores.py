"""Queries that classify, evaluate and compare stored scores from models and hyperparameter searches."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, grouping, when

from playgauge.functions.metrics import ACCURACY, KAPPA, MAE, MSE, WEIGHTED_F1
from playgauge.functions.ordinal import (
    BLEND_WEIGHTS,
    argmax,
    class_probabilities,
    classify,
)
from playgauge.operators import cuts, evaluation
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.schemas import LABEL
from playgauge.sources.tables import Tables


def _class_sql(score: str, thresholds: tuple[str, ...] = ("0.5", "1.5", "2.5")) -> str:
    class_expr = " + ".join(f"({score} > {threshold})::INT" for threshold in thresholds)
    return f"if(isnan({score}), NULL, {class_expr})"


def _kappa_sql(table: str, keys: str) -> str:
    """Build SQL for per-group kappa from the observed and expected confusion matrices of ``y`` and ``p``."""
    return f"""
SELECT {keys}, n, 1 - observed / nullif(sum((y - p) ^ 2 * actual * claimed / n), 0) AS kappa
FROM (SELECT {keys}, count(*) AS n, sum((y - p) ^ 2) AS observed FROM {table} GROUP BY ALL)
JOIN (SELECT {keys}, y, count(*) AS actual FROM {table} GROUP BY ALL) USING ({keys})
JOIN (SELECT {keys}, p, count(*) AS claimed FROM {table} GROUP BY ALL) USING ({keys})
GROUP BY {keys}, n, observed"""


_BLEND_SCORE_SQL = "(0.7::DOUBLE * tree_score + 0.3::DOUBLE * net_score)"
_PREDICTIONS_CTE = f"""
judged AS (
    SELECT model, title, scored_at::DATE AS score_date, score, accuracy_group AS y, {_class_sql("score")} AS p
    FROM (SELECT *, unnest(['tree', 'net', 'blend']) AS model,
                 unnest([tree_score, net_score, {_BLEND_SCORE_SQL}]) AS score FROM model_scores)
    WHERE accuracy_group IS NOT NULL AND isfinite(score))"""


def _load_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.unpivot_model_scores(
        Tables(spark, folder)["model_scores"],
        evaluation.ensemble_score_columns(BLEND_WEIGHTS),
    )


def blend_and_apply_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's blended score and the classes predicted by both base models and the blend."""
    predictions = evaluation.blend_and_classify(
        Tables(spark, folder)["model_scores"], BLEND_WEIGHTS
    )
    return predictions.select(
        "game_session",
        "installation_id",
        "blend_score",
        "tree_group",
        "net_group",
        "blend_group",
    )


BLEND_AND_APPLY_CUTS_SQL = f"""
SELECT game_session, installation_id, if(isnan({_BLEND_SCORE_SQL}), NULL, {_BLEND_SCORE_SQL}) AS blend_score,
       {_class_sql("tree_score")} AS tree_group, {_class_sql("net_score")} AS net_group,
       {_class_sql(_BLEND_SCORE_SQL)} AS blend_group
FROM model_scores"""


def ordinal_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Derive four class probabilities and the most likely class from three threshold models' probabilities."""
    probabilities = class_probabilities([col(f"p_above_{group}") for group in range(3)])
    column_names = [f"p_{group}" for group in range(len(probabilities))]
    return (
        Tables(spark, folder)["model_scores"]
        .withColumns(dict(zip(column_names, probabilities, strict=True)))
        .select(
            "game_session",
            *column_names,
            argmax(list(map(col, column_names))).alias("predicted_group"),
        )
    )


ORDINAL_PROBABILITIES_SQL = """
SELECT game_session, p[1] AS p_0, p[2] AS p_1, p[3] AS p_2, p[4] AS p_3,
       (list_position(p, list_max(p)) - 1)::INT AS predicted_group
FROM (SELECT game_session, CASE WHEN NOT isnan(p_above_0 + p_above_1 + p_above_2)
          THEN [1 - p_above_0, p_above_0 - p_above_1, p_above_1 - p_above_2, p_above_2] END AS p
      FROM model_scores)"""


def quadratic_kappa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's quadratic weighted kappa, overall and per assessment."""
    scope = when(grouping("title") == 1, "overall").otherwise("title")
    return (
        _load_model_predictions(spark, folder)
        .groupingSets([["model", "title"], ["model"]], "model", "title")
        .agg(scope.alias("scope"), count("*").alias("n"), KAPPA.of(LABEL))
        .fillna({"title": ""})
        .select("model", "scope", "title", "n", "kappa")
    )


QUADRATIC_KAPPA_SQL = f"""
WITH {_PREDICTIONS_CTE},
scoped AS (SELECT model, 'title' AS scope, title, y, p FROM judged
           UNION ALL SELECT model, 'overall', '', y, p FROM judged)
{_kappa_sql("scoped", "model, scope, title")}"""

DAILY_BLEND_METRICS_SQL = f"""
WITH {_PREDICTIONS_CTE}, blended AS (FROM judged WHERE model = 'blend')
SELECT score_date, n, avg((y = p)::INT) AS accuracy, avg((score - y) ^ 2) AS mse, kappa
FROM blended JOIN ({_kappa_sql("blended", "score_date")}) USING (score_date) GROUP BY score_date, n, kappa"""


def score_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, weighted F1, MSE and MAE."""
    return evaluation.evaluate(
        _load_model_predictions(spark, folder),
        [ACCURACY, WEIGHTED_F1, MSE, MAE],
        ["model"],
    )


SCORE_METRICS_SQL = f"""
WITH {_PREDICTIONS_CTE},
f1 AS (
    SELECT model, y, 2 * hits / (actual + coalesce(claimed, 0)) AS f1
    FROM (SELECT model, y, count(*) AS actual, count_if(y = p) AS hits FROM judged GROUP BY ALL)
    LEFT JOIN (SELECT model, p AS y, count(*) AS claimed FROM judged GROUP BY ALL) USING (model, y))
SELECT model, count(*) AS n, avg((y = p)::INT) AS accuracy, avg(f1.f1) AS weighted_f1,
       avg((score - y) ^ 2) AS mse, avg(abs(score - y)) AS mae
FROM judged JOIN f1 USING (model, y) GROUP BY model"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's predictions by true and predicted class."""
    return evaluation.confusion_matrix(
        _load_model_predictions(spark, folder),
        list(evaluation.ensemble_score_columns(BLEND_WEIGHTS)),
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_PREDICTIONS_CTE},
grid AS (SELECT ['tree', 'net', 'blend'][i // 16 + 1] AS model, (i // 4 % 4)::INT AS y, (i % 4)::INT AS p
         FROM range(48) t(i))
SELECT model, y AS accuracy_group, p AS predicted_group, count(score) AS n,
       count(score) / nullif(sum(count(score)) OVER (PARTITION BY model, y), 0) AS row_share
FROM grid LEFT JOIN judged USING (model, y, p) GROUP BY model, y, p"""


def cut_loss_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tree model's loss for every non-decreasing threshold triple from 0.5 to 2.5 in steps of 0.25."""
    candidates = list(
        combinations_with_replacement([step / 4 for step in range(2, 11)], 3)
    )
    return cuts.compute_threshold_losses(
        Tables(spark, folder)["model_scores"], candidates, "tree_score"
    )


CUT_LOSS_GRID_SQL = f"""
WITH candidates AS (
    SELECT (i // 81 + 2) / 4 AS cut_1, (i // 9 % 9 + 2) / 4 AS cut_2, (i % 9 + 2) / 4 AS cut_3
    FROM range(729) t(i) WHERE cut_1 <= cut_2 AND cut_2 <= cut_3),
classed AS (
    SELECT cut_1, cut_2, cut_3, accuracy_group AS y,
           {_class_sql("tree_score", ("cut_1", "cut_2", "cut_3"))} AS p
    FROM (SELECT *, unnest((SELECT list(c) FROM candidates c), recursive := true) FROM model_scores)
    WHERE accuracy_group IS NOT NULL AND isfinite(tree_score))
SELECT cut_1, cut_2, cut_3, if(cut_1 = cut_2 OR cut_2 = cut_3, 0, 0 - kappa) AS loss
FROM candidates LEFT JOIN ({_kappa_sql("classed", "cut_1, cut_2, cut_3")}) USING (cut_1, cut_2, cut_3)"""


def fit_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each model's three thresholds, save them for classifying new scores, and read them back."""
    thresholds = cuts.fit_thresholds(
        _load_model_predictions(spark, folder), ["model"]
    ).drop("mse")
    output_dir = create_scratch_dir(spark, "cuts")
    cuts.save_thresholds(thresholds, output_dir)
    return cuts.load_thresholds(spark, output_dir)


def fit_cuts_per_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three thresholds for every setting and fold of a hyperparameter search."""
    return cuts.fit_thresholds(
        Tables(spark, folder)["trial_scores"], ["setting", "fold"]
    ).drop("mse")


def member_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two base models' agreement and correct predictions for each true class."""
    return evaluation.compare_members(
        Tables(spark, folder)["model_scores"], BLEND_WEIGHTS
    )


MEMBER_COMPARISON_SQL = f"""
SELECT accuracy_group, count(*) AS n, avg(tree_score) AS mean_tree, avg(net_score) AS mean_net,
       avg({_BLEND_SCORE_SQL}) AS mean_blend, nullif(corr(tree_score, net_score), 'NaN') AS correlation,
       count(*) FILTER ({_class_sql("tree_score")} <> {_class_sql("net_score")}) AS disagreements,
       count(*) FILTER ({_class_sql("tree_score")} = accuracy_group) AS tree_right,
       count(*) FILTER ({_class_sql("net_score")} = accuracy_group) AS net_right,
       count(*) FILTER ({_class_sql(_BLEND_SCORE_SQL)} = accuracy_group) AS blend_right
FROM model_scores WHERE accuracy_group IS NOT NULL AND isfinite(tree_score) AND isfinite(net_score)
GROUP BY accuracy_group"""


def blend_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the blend's MSE, fitted thresholds and kappa for tree weights from 0% to 100%."""
    scores = Tables(spark, folder)["model_scores"]
    results = evaluation.sweep_blend_weight(
        scores, "tree_score", "net_score", range(0, 101, 10)
    )
    return results.select(
        col("percent").alias("tree_percent"),
        "mse",
        "n",
        "start_kappa",
        *cuts.threshold_column_names(),
        "kappa",
    )


def search_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten hyperparameter settings with the lowest MSE, with means and ranks for kappa, accuracy and MSE."""
    metrics = [KAPPA, ACCURACY, MSE]
    trials = cuts.filter_evaluable_rows(Tables(spark, folder)["trial_scores"])
    trials = trials.withColumn("predicted_group", classify(col("score")))
    fold_metrics = evaluation.evaluate(trials, metrics, ["setting", "fold"])
    ranking = evaluation.rank_settings(fold_metrics, ["setting"], metrics, decimals=9)
    leaderboard = evaluation.build_leaderboard(ranking, ["setting"], MSE)
    return leaderboard.select(
        "setting", "place", "folds", *evaluation.metric_columns(metrics, "mean", "rank")
    )


SEARCH_LEADERBOARD_SQL = f"""
WITH trials AS (
    SELECT setting, fold, score, accuracy_group AS y, {_class_sql("score")} AS p
    FROM trial_scores WHERE accuracy_group IS NOT NULL AND isfinite(score)),
means AS (
    SELECT setting, count(*)::INT AS folds, avg(kappa) AS mean_kappa, avg(accuracy) AS mean_accuracy,
           avg(mse) AS mean_mse
    FROM (SELECT setting, fold, avg((y = p)::INT) AS accuracy, avg((score - y) ^ 2) AS mse
          FROM trials GROUP BY ALL)
    JOIN ({_kappa_sql("trials", "setting, fold")}) USING (setting, fold) GROUP BY setting),
ranked AS (
    SELECT *, (rank() OVER (ORDER BY round(mean_kappa, 9) DESC NULLS LAST))::INT AS rank_kappa,
           (rank() OVER (ORDER BY round(mean_accuracy, 9) DESC NULLS LAST))::INT AS rank_accuracy,
           (rank() OVER (ORDER BY round(mean_mse, 9) NULLS LAST))::INT AS rank_mse
    FROM means)
SELECT setting, (row_number() OVER (ORDER BY rank_mse, setting))::INT AS place, * EXCLUDE (setting)
FROM ranked QUALIFY place <= 10"""
