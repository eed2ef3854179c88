"""Model metrics as aggregate expressions.

Each metric is built only from sums, so it supports map-side partial aggregation, works in any ``groupBy``
and can be stored as streaming state. Undefined metrics evaluate to null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from playgauge.functions.ordinal import NUM_CLASSES


def quadratic_kappa(label: Column, predicted: Column, rows: Column | int = 1) -> Column:
    """Compute quadratic weighted kappa. For pre-aggregated input, pass the row count as ``rows``.

    The expected disagreement is derived from the moments of the two columns, so no confusion matrix is
    needed. Products use exact decimal arithmetic so that a zero denominator stays exactly zero.
    """

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * rows).cast("decimal(18, 0)")

    n = weighted_sum(lit(1))
    observed = n * weighted_sum((label - predicted) * (label - predicted))
    expected = n * weighted_sum(label * label + predicted * predicted) - weighted_sum(
        2 * label
    ) * weighted_sum(predicted)
    return 1 - try_divide(observed.cast("double"), expected.cast("double"))


def accuracy(label: Column, predicted: Column) -> Column:
    return avg((label == predicted).cast("double"))


def weighted_f1(label: Column, predicted: Column, classes: int = NUM_CLASSES) -> Column:
    """Compute the support-weighted mean of the per-class F1 scores, treating an undefined F1 as 0."""

    def weighted_class_f1(class_index: int) -> Column:
        support = count_if(label == class_index)
        predicted_count = count_if(predicted == class_index)
        true_positives = count_if((label == class_index) & (predicted == class_index))
        return support * coalesce(
            try_divide(2 * true_positives, support + predicted_count), lit(0.0)
        )

    return try_divide(reduce(add, map(weighted_class_f1, range(classes))), count(label))


def mean_squared_error(label: Column, score: Column) -> Column:
    return avg((score - label) * (score - label))


def mean_absolute_error(label: Column, score: Column) -> Column:
    return avg(F.abs(score - label))


@dataclass(frozen=True)
class Metric:
    """A named aggregate over the label and a model output, with its optimization direction.

    ``judges`` is the output column to evaluate: ``predicted_group`` for the class or ``score`` for the raw score.
    """

    name: str
    aggregate: Callable[[Column, Column], Column]
    larger_is_better: bool = True
    judges: str = "predicted_group"

    def of(self, label: str) -> Column:
        return (
            self.aggregate(col(label), col(self.judges)).cast("double").alias(self.name)
        )


KAPPA = Metric("kappa", quadratic_kappa)
ACCURACY = Metric("accuracy", accuracy)
WEIGHTED_F1 = Metric("weighted_f1", weighted_f1)
MSE = Metric("mse", mean_squared_error, larger_is_better=False, judges="score")
MAE = Metric("mae", mean_absolute_error, larger_is_better=False, judges="score")
