"""A small classification tree over a few columns, trained with one aggregation per level.

MLlib's tree merges sibling leaves that predict the same class, which hides splits that reduce impurity.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    floor,
    lit,
    mode,
    posexplode,
    when,
)

from playgauge.sources.schemas import LABEL

# Bin values at a resolution of about one thousandth to bound the data collected to the driver.
_BINS_PER_UNIT = 1024


def fit_leaf_index(
    df: DataFrame, input_cols: Sequence[str], depth: int, label_col: str = LABEL
) -> Column:
    """Fit a tree by Gini gain and return an expression for a row's leaf index, from 0 to ``2**depth - 1``."""
    leaf = lit(0)
    values = array(*[col(name).cast("double") for name in input_cols])
    for _ in range(depth):
        counts_df = (
            df.select(
                leaf.alias("leaf"),
                col(label_col).alias("label"),
                posexplode(values).alias("input", "value"),
            )
            .groupBy(
                "leaf",
                "input",
                floor(asinh("value") * _BINS_PER_UNIT).alias("range"),
                "label",
            )
            .agg(
                count("*").alias("rows"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        goes_right = lit(False)
        for node, node_counts in counts_df.toArrow().to_pandas().groupby("leaf"):
            if split := _find_best_split(node_counts):
                goes_right = when(
                    leaf == int(node), col(input_cols[split[0]]) > split[1]
                ).otherwise(goes_right)
        leaf = 2 * leaf + goes_right.cast("int")
    return leaf


def _find_best_split(counts: pd.DataFrame) -> tuple[int, float] | None:
    """Return the feature index and threshold with the highest gain for a node, or None if no split reduces impurity."""

    def weighted_purity(class_counts: pd.DataFrame) -> pd.Series:
        return (class_counts**2).sum(axis=1) / class_counts.sum(axis=1)

    best_split, best_gain = None, 1e-9
    for feature, feature_counts in counts.groupby("input"):
        left = (
            feature_counts.pivot(index="range", columns="label", values="rows")
            .fillna(0)
            .astype(float)
            .cumsum()
        )
        gains = (
            weighted_purity(left)
            + weighted_purity(left.iloc[-1] - left)
            - weighted_purity(left).iloc[-1]
        ).to_numpy()[:-1]
        if len(gains) and gains.max() > best_gain:
            bins = feature_counts.groupby("range").agg({"low": "min", "high": "max"})
            best_bin = gains.argmax()
            best_split = (
                int(feature),
                float(bins["high"].iloc[best_bin] + bins["low"].iloc[best_bin + 1]) / 2,
            )
            best_gain = gains[best_bin]
    return best_split


def majority_label_by_leaf(
    df: DataFrame, leaf: Column, label_col: str = LABEL
) -> Column:
    """Return an expression mapping a row's leaf to its majority label in ``df``, breaking ties by lowest label."""
    leaf_labels = df.groupBy(leaf).agg(mode(label_col, deterministic=True)).collect()
    return coalesce(
        *[when(leaf == index, label) for index, label in leaf_labels],
        lit(None).cast("int"),
    )
