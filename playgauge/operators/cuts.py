"""Class thresholds that maximize quadratic weighted kappa.

One distributed pass aggregates the scores into a histogram on a fixed grid. The search needs only this
histogram, whose size is independent of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    rint,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playgauge.functions.metrics import quadratic_kappa
from playgauge.functions.ordinal import NUM_CLASSES, classify, midpoint_thresholds
from playgauge.functions.values import constant, is_finite
from playgauge.operators.rows import create_literal_df, sum_aggregates
from playgauge.session import ship_package
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import LABEL

# Candidate thresholds are the multiples of 1 / GRID_STEPS_PER_CLASS, from one class below the lowest to one
# above the highest. Two thresholds never share a grid point.
GRID_STEPS_PER_CLASS = 500


def threshold_column_names(classes: int = NUM_CLASSES) -> list[str]:
    return [f"cut_{index}" for index in range(1, classes)]


def filter_evaluable_rows(
    scored: DataFrame, *score_cols: str, label: str = LABEL
) -> DataFrame:
    """Keep the rows that can be evaluated: those with a non-null label and finite scores."""
    for score_col in score_cols or ["score"]:
        scored = scored.where(is_finite(col(score_col)))
    return scored.where(col(label).isNotNull())


def fit_thresholds(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "score",
    label: str = LABEL,
    classes: int = NUM_CLASSES,
) -> DataFrame:
    """Find the optimal thresholds on the grid for each group.

    Returns ``n``, the scores' ``mse``, ``start_kappa`` for the midpoint thresholds, ``cut_1`` ... and ``kappa``.
    """
    score = col(score_col)
    actual = col(label).cast("long")
    nearest_step = rint(
        least(greatest(score, lit(-1.0)), lit(float(classes))) * GRID_STEPS_PER_CLASS
    )
    bin_index = (
        nearest_step.cast("int")
        + (score > nearest_step / GRID_STEPS_PER_CLASS).cast("int")
        + GRID_STEPS_PER_CLASS
    )
    terms = {
        "rows": lit(1),
        "labels": actual,
        "squares": actual * actual,
        "errors": (score - actual) * (score - actual),
    }
    histogram = (
        filter_evaluable_rows(scored, score_col, label=label)
        .groupBy(*group_cols, bin_index.alias("bin"))
        .agg(*sum_aggregates(terms))
    )

    result_schema = StructType([histogram.schema[name] for name in group_cols]).add(
        "n", "long"
    )
    for name in ["mse", "start_kappa", *threshold_column_names(classes), "kappa"]:
        result_schema.add(name, "double")
    ship_package(scored.sparkSession)
    optimize = partial(
        _optimize_histogram_thresholds,
        classes=classes,
        schema=to_arrow_schema(result_schema),
    )
    return histogram.groupBy(*group_cols).applyInArrow(
        lambda key, bins: optimize(key, bins), result_schema
    )


def _optimize_histogram_thresholds(
    key: tuple, bins: pa.Table, classes: int, schema: pa.Schema
) -> pa.Table:
    """Maximize kappa, one minus a ratio of two sums over the thresholds, using Dinkelbach's method (1967)."""
    grid = (
        np.arange(-GRID_STEPS_PER_CLASS, classes * GRID_STEPS_PER_CLASS + 1)
        / GRID_STEPS_PER_CLASS
    )
    totals = {
        name: bins[name].to_numpy().sum().item()
        for name in ("rows", "labels", "squares", "errors")
    }
    n = totals["rows"]
    mean_label = totals["labels"] / totals["rows"]

    def sum_above(name: str) -> np.ndarray:
        per_bin = np.bincount(
            bins["bin"].to_numpy(), bins[name].to_numpy(), len(grid) + 1
        )
        return totals[name] - np.cumsum(per_bin)[:-1]

    # Row j holds threshold j's contribution to the observed and expected disagreement at each grid point.
    odd_coeffs = np.arange(1, 2 * classes - 1, 2)[:, None]
    observed = odd_coeffs * sum_above("rows") - 2 * sum_above("labels")
    expected = (odd_coeffs - 2 * mean_label) * sum_above("rows")

    def compute_kappa(grid_indices: np.ndarray) -> float | None:
        selected = np.arange(classes - 1), grid_indices
        denominator = totals["squares"] + expected[selected].sum()
        return (
            1 - (totals["squares"] + observed[selected].sum()) / denominator
            if denominator > 0
            else None
        )

    grid_indices = np.searchsorted(grid, midpoint_thresholds(classes))
    # A small penalty breaks ties in favour of the thresholds nearest to the midpoints.
    tie_break_penalty = 1e-7 * np.abs(grid - grid[grid_indices][:, None])
    kappa = start_kappa = compute_kappa(grid_indices)
    while kappa is not None:
        candidate_indices = _min_cost_ascending_path(
            observed - (1 - kappa) * expected + tie_break_penalty
        )
        candidate_kappa = compute_kappa(candidate_indices)
        if candidate_kappa is None or candidate_kappa <= kappa:
            break
        grid_indices, kappa = candidate_indices, candidate_kappa

    record = [
        *(part.as_py() for part in key),
        n,
        totals["errors"] / n,
        start_kappa,
        *grid[grid_indices],
        kappa,
    ]
    return pa.table([[value] for value in record], schema=schema)


def _min_cost_ascending_path(costs: np.ndarray) -> np.ndarray:
    """Return the strictly ascending column indices, one per row, that minimize the total cost."""
    min_costs = [costs[0]]
    for row in costs[1:]:
        min_costs.append(
            row + np.append(np.inf, np.minimum.accumulate(min_costs[-1])[:-1])
        )
    path = [costs.shape[1]]
    for totals in reversed(min_costs):
        path.append(totals[: path[-1]].argmin())
    return np.array(path[:0:-1])


def save_thresholds(thresholds: DataFrame, path: str) -> None:
    """Commit the result of :func:`fit_thresholds` as the latest version under ``path``."""
    with Ledger(thresholds.sparkSession, path).commit() as run:
        run.write("cuts", thresholds)


def load_thresholds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{Ledger(spark, path).require_latest()}/cuts")


def apply_thresholds(
    scored: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "score",
) -> DataFrame:
    """Add ``predicted_group`` using the fitted thresholds of each row's group; null if the group has none."""
    threshold_cols = [name for name in thresholds.columns if name.startswith("cut_")]
    return (
        scored.join(
            thresholds.select(*group_cols, *threshold_cols), list(group_cols), "left"
        )
        .withColumn(
            "predicted_group",
            classify(col(score_col), [col(name) for name in threshold_cols]),
        )
        .drop(*threshold_cols)
    )


def compute_threshold_losses(
    scored: DataFrame,
    candidates: Sequence[Sequence[float]],
    score_col: str = "score",
    label: str = LABEL,
) -> DataFrame:
    """Compute the ``loss`` of each candidate threshold set: negative kappa, or 0 if it has duplicate thresholds."""
    threshold_cols = threshold_column_names(len(candidates[0]) + 1)
    candidate_rows = [
        dict(zip(threshold_cols, map(float, thresholds), strict=True))
        for thresholds in candidates
    ]
    schema = ", ".join(f"{name} double" for name in threshold_cols)
    # Scores between adjacent candidate thresholds get the same class, so one score can represent each bucket.
    score_bucket = classify(
        col(score_col),
        sorted({threshold for thresholds in candidates for threshold in thresholds}),
    )
    predicted = classify(col("score"), [col(name) for name in threshold_cols])
    kappas = (
        filter_evaluable_rows(scored, score_col, label=label)
        .groupBy(label, score_bucket)
        .agg(F.max(score_col).alias("score"), count("*").alias("rows"))
        .select(
            label,
            "score",
            "rows",
            inline(constant(candidate_rows, f"array<struct<{schema}>>")),
        )
        .groupBy(*threshold_cols)
        .agg(quadratic_kappa(col(label), predicted, col("rows")).alias("kappa"))
    )
    has_duplicate_thresholds = size(array_distinct(array(*threshold_cols))) < len(
        threshold_cols
    )
    return (
        create_literal_df(
            scored.sparkSession, [row.values() for row in candidate_rows], schema
        )
        .join(kappas, threshold_cols, "left")
        .select(
            *threshold_cols,
            when(has_duplicate_thresholds, 0.0)
            .otherwise(0.0 - col("kappa"))
            .alias("loss"),
        )
    )
