"""Convert continuous scores and exceedance probabilities to ordinal classes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, col, get, lit, when

from playgauge.functions.values import nan_to_null

NUM_CLASSES = 4

# Weights of the two models in the final ensemble.
BLEND_WEIGHTS = {"tree_score": 0.7, "net_score": 0.3}


def midpoint_thresholds(classes: int = NUM_CLASSES) -> list[float]:
    """Return the thresholds that round a score to its nearest class: 0.5, 1.5, ..."""
    return [upper_class - 0.5 for upper_class in range(1, classes)]


def classify(
    score: Column, thresholds: Sequence[float | Column] | None = None
) -> Column:
    """Return the class as the number of thresholds strictly below the score, so ties go to the lower class.

    Returns null for a null or NaN score. The thresholds do not need to be sorted.
    """
    clean_score = nan_to_null(score)
    return reduce(
        add,
        [
            (clean_score > threshold).cast("int")
            for threshold in (
                midpoint_thresholds() if thresholds is None else thresholds
            )
        ],
    )


def blend(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the named score columns, or null if any of them is null or NaN."""
    total_weight = sum(weights.values())
    return nan_to_null(
        reduce(
            add,
            [col(name) * (weight / total_weight) for name, weight in weights.items()],
        )
    )


def class_probabilities(exceedance_probs: Sequence[Column]) -> list[Column]:
    """Derive class probabilities from the probabilities P(outcome > class) (Frank and Hall, 2001).

    The inputs come from separate models and may not be monotonic, so a result can be negative. If
    any input is null or NaN, all results are null.
    """
    all_present = reduce(
        and_, [nan_to_null(prob).isNotNull() for prob in exceedance_probs]
    )
    return [
        when(all_present, high - low)
        for high, low in pairwise([lit(1.0), *exceedance_probs, lit(0.0)])
    ]


def argmax(values: Sequence[Column], classes: Sequence[int] | None = None) -> Column:
    """Return the class with the largest value, taking the first on ties. Classes default to 0, 1, ..."""
    values_array = array(*values)
    index = (array_position(values_array, array_max(values_array)) - 1).cast("int")
    return index if classes is None else get(lit(list(classes)), index)
