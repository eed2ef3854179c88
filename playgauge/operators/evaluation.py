"""Model evaluation and comparison based on prediction scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from playgauge.functions.metrics import Metric
from playgauge.functions.ordinal import NUM_CLASSES, blend, classify
from playgauge.operators.cuts import fit_thresholds, filter_evaluable_rows
from playgauge.operators.rows import create_literal_df
from playgauge.sources.schemas import LABEL


def unpivot_model_scores(
    df: DataFrame, scores: Mapping[str | int, Column], model_col: str = "model"
) -> DataFrame:
    """Unpivot to one row per evaluable pair of input row and model, with ``score`` and ``predicted_group``."""
    pairs = [
        struct(lit(model).alias(model_col), score.alias("score"))
        for model, score in scores.items()
    ]
    unpivoted = df.select("*", inline(array(*pairs)))
    return filter_evaluable_rows(unpivoted).withColumn(
        "predicted_group", classify(col("score"))
    )


def ensemble_score_columns(weights: Mapping[str, float]) -> dict[str, Column]:
    """Return member and ``blend`` scores by model name; ``weights`` is keyed by ``<member>_score`` columns."""
    return {
        **{name.removesuffix("_score"): col(name) for name in weights},
        "blend": blend(weights),
    }


def blend_and_classify(
    df: DataFrame,
    weights: Mapping[str, float],
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``blend_score``, and the predicted class of each member and of the blend as ``<model>_group``."""
    class_cols = {
        f"{model}_group": classify(score, thresholds)
        for model, score in ensemble_score_columns(weights).items()
    }
    return df.withColumns({"blend_score": blend(weights), **class_cols})


def evaluate(
    predictions: DataFrame,
    metrics: Sequence[Metric],
    group_cols: Sequence[str] = (),
    label: str = LABEL,
) -> DataFrame:
    """Compute the row count ``n`` and one column per metric for each group."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n"), *[metric.of(label) for metric in metrics]
    )


def confusion_matrix(
    predictions: DataFrame,
    models: Sequence[str],
    classes: int = NUM_CLASSES,
    label: str = LABEL,
) -> DataFrame:
    """Compute the count ``n`` and its share of the true class for each ``model``, true class and predicted class."""
    cell_key = ["model", label, "predicted_group"]
    all_cells = create_literal_df(
        predictions.sparkSession,
        product(models, range(classes), range(classes)),
        f"model string, {label} int, predicted_group int",
    )
    return (
        all_cells.join(
            predictions.groupBy(*cell_key).agg(count("*").alias("n")), cell_key, "left"
        )
        .fillna({"n": 0})
        .withColumn(
            "row_share",
            try_divide("n", F.sum("n").over(Window.partitionBy("model", label))),
        )
    )


def compare_members(
    df: DataFrame, weights: Mapping[str, float], label: str = LABEL
) -> DataFrame:
    """Summarize the agreement and correct predictions of a two-member ensemble for each true class."""
    (first, second), scores = map(col, weights), ensemble_score_columns(weights)
    both_vary = (F.min(first) < F.max(first)) & (F.min(second) < F.max(second))
    correlation = try_divide(
        covar_pop(first, second), stddev_pop(first) * stddev_pop(second)
    )
    return (
        filter_evaluable_rows(df, *weights, label=label)
        .groupBy(label)
        .agg(
            count("*").alias("n"),
            *[avg(score).alias(f"mean_{name}") for name, score in scores.items()],
            when(both_vary, correlation).alias("correlation"),
            count_if(classify(first) != classify(second)).alias("disagreements"),
            *[
                count_if(classify(score) == col(label)).alias(f"{name}_right")
                for name, score in scores.items()
            ],
        )
    )


def sweep_blend_weight(
    df: DataFrame, first_col: str, second_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the blend's MSE, optimal thresholds and kappa for each ``percent`` of weight on the first score."""
    blends = {
        percent: blend({first_col: percent / 100, second_col: 1 - percent / 100})
        for percent in percents
    }
    return fit_thresholds(
        unpivot_model_scores(
            filter_evaluable_rows(df, first_col, second_col), blends, "percent"
        ),
        ["percent"],
    )


def rank_settings(
    fold_metrics: DataFrame,
    setting_cols: Sequence[str],
    metrics: Sequence[Metric],
    decimals: int | None = None,
) -> DataFrame:
    """Aggregate one row per setting and ``fold`` into each setting's ``mean_``, ``std_`` and ``rank_`` per metric.

    Means exclude folds where the metric is undefined. Means that are equal when rounded to ``decimals``
    share a rank, and undefined means rank last.
    """

    def mean_expr(metric: Metric) -> Column:
        # Sum in sorted order so that identical fold results give exactly equal means, and therefore equal ranks.
        values = sort_array(collect_list(metric.name))
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
        )

    def rank_expr(metric: Metric) -> Column:
        value = col(f"mean_{metric.name}")
        value = value if decimals is None else F.round(value, decimals)
        best_first = (
            value.desc_nulls_last()
            if metric.larger_is_better
            else value.asc_nulls_last()
        )
        return rank().over(Window.orderBy(best_first))

    return (
        fold_metrics.groupBy(*setting_cols)
        .agg(
            count("fold").cast("int").alias("folds"),
            *[mean_expr(metric).alias(f"mean_{metric.name}") for metric in metrics],
            *[
                stddev_pop(metric.name).alias(f"std_{metric.name}")
                for metric in metrics
            ],
        )
        .withColumns({f"rank_{metric.name}": rank_expr(metric) for metric in metrics})
    )


def metric_columns(metrics: Sequence[Metric], *stats: str) -> list[str]:
    """Return the names of the ``mean``, ``std`` or ``rank`` columns produced by :func:`rank_settings`."""
    return [f"{stat}_{metric.name}" for stat in stats for metric in metrics]


def build_leaderboard(
    ranking: DataFrame, setting_cols: Sequence[str], metric: Metric, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` rows of :func:`rank_settings`, numbered in ``place``; ties go to the lower setting."""
    sort_cols = [f"rank_{metric.name}", *setting_cols]
    return (
        ranking.orderBy(*sort_cols)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(*sort_cols)))
    )


def get_nth_best_setting(
    ranking: DataFrame, setting_cols: Sequence[str], metric: Metric, n: int = 1
) -> Row | None:
    """Return leaderboard row ``n`` (1-based), or ``None`` if there are fewer than ``n`` settings."""
    return (
        build_leaderboard(ranking, setting_cols, metric, n)
        .filter(col("place") == n)
        .first()
    )
