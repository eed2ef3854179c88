"""Feature vector assembly: imputation, log scaling, standardization and one-hot encoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    log1p,
    map_concat,
    map_entries,
    map_from_arrays,
    struct,
    transform,
    var_pop,
)
from pyspark.sql.types import MapType

from playgauge.functions.features import (
    CATEGORICAL_FEATURES,
    MODEL_INPUT_COLS,
    is_long_tailed,
)
from playgauge.functions.values import column, constant, zero_if_missing
from playgauge.ml.base import ParamDescriptor, BaseStage
from playgauge.ml.kernels.rows import to_list_array
from playgauge.operators.counts import MAX_FEATURES
from playgauge.operators.rows import collect_bounded, create_literal_df
from playgauge.session import ship_package

MISSING_CATEGORY = "missing"
_FEATURE_BLOCKS = ["num", "num_log", "cat"]


class FeatureSlot(NamedTuple):
    """One position in the feature vector, holding (value - mean) / scale. ``num_log`` slots apply log1p first."""

    name: str
    block: str
    mean: float
    scale: float


class _PreprocessorParams(BaseStage):
    input_cols = ParamDescriptor(
        "feature columns; a map column holds numeric features by name, absent ones 0",
        MODEL_INPUT_COLS,
    )
    categorical_cols = ParamDescriptor(
        "the input columns that get one indicator per category", CATEGORICAL_FEATURES
    )
    output_col = ParamDescriptor("the vector column to add", "features")

    def _numbers(self, df: DataFrame) -> Column:
        """Combine all numeric features into a single map column."""
        numeric_cols = [
            name
            for name in self.get("input_cols")
            if name not in self.get("categorical_cols")
        ]
        map_cols = [
            name
            for name in numeric_cols
            if isinstance(df.schema[name].dataType, MapType)
        ]
        scalar_cols = [name for name in numeric_cols if name not in map_cols]
        values = array(*[column(name).cast("double") for name in scalar_cols]).cast(
            "array<double>"
        )
        return map_concat(
            map_from_arrays(constant(scalar_cols, "array<string>"), values),
            *[column(name).cast("map<string, double>") for name in map_cols],
        )

    def _categories(self) -> Column:
        """Return an array column with the names of each row's active one-hot features."""
        names = [
            concat(
                lit(f"{name}="),
                coalesce(column(name).cast("string"), lit(MISSING_CATEGORY)),
            )
            for name in self.get("categorical_cols")
        ]
        return array(*names).cast("array<string>")


class Preprocessor(_PreprocessorParams, Estimator):
    """Learns the feature vector's layout and scaling in a single aggregation over the explicitly stored values.

    Missing numeric values are imputed with 0. Features are scaled by their population standard deviation, or by 1
    if constant. One-hot encoding keeps every category.
    """

    log_cols = ParamDescriptor(
        "the features to log-scale; by default the long-tailed counts and times"
    )
    max_features = ParamDescriptor(
        "more features and categories than this are an error", MAX_FEATURES
    )

    def _fit(self, df: DataFrame) -> PreprocessorModel:
        def make_entry(kind: str, name: Column, value: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), name.alias("name"), value.alias("value")
            )

        entries = concat(
            array(make_entry("row", lit(""), lit(1.0))),
            transform(
                self._categories(), lambda name: make_entry("category", name, lit(1.0))
            ),
            transform(
                map_entries(self._numbers(df)),
                lambda entry: make_entry("number", entry["key"], entry["value"]),
            ),
        )
        value = zero_if_missing(col("value"))
        exprs_by_block = {"num": value, "num_log": log1p(value)}
        stats_df = (
            df.select(inline(entries))
            .groupBy("kind", "name")
            .agg(
                count("*").alias("stored"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
                *[
                    array(avg(expr), var_pop(expr)).alias(block)
                    for block, expr in exprs_by_block.items()
                ],
            )
        )
        stats = collect_bounded(
            stats_df, self.get("max_features") + 1, "features and categories"
        )
        num_rows = sum(row["stored"] for row in stats if row["kind"] == "row")
        slots = [
            FeatureSlot(row["name"], "cat", 0.0, 1.0)
            for row in stats
            if row["kind"] == "category"
        ]
        slots += [
            self._numeric_slot(row, num_rows)
            for row in stats
            if row["kind"] == "number"
        ]
        slots.sort(key=lambda slot: (_FEATURE_BLOCKS.index(slot.block), slot.name))
        return self._copyValues(PreprocessorModel(fitted_slots=slots))

    def _numeric_slot(self, stats: Row, num_rows: int) -> FeatureSlot:
        name = stats["name"]
        log_cols = self.get("log_cols")
        block = (
            "num_log"
            if (is_long_tailed(name) if log_cols is None else name in log_cols)
            else "num"
        )
        if block == "num_log" and stats["least"] <= -1:
            raise ValueError(
                f"{name} cannot be log-scaled: it has the value {stats['least']}."
            )
        # Pool the stored values and the implicit zeros using the law of total variance.
        (mean, variance), density = stats[block], stats["stored"] / num_rows
        stddev = math.sqrt(density * (variance + (1 - density) * mean**2))
        is_constant = density == 1 and stats["least"] == stats["greatest"]
        return FeatureSlot(
            name, block, density * mean, 1.0 if is_constant or stddev == 0 else stddev
        )


class PreprocessorModel(_PreprocessorParams, Model):
    """Adds the feature vector column, ignoring features and categories not seen during training."""

    fitted_slots = ParamDescriptor("name, block, mean and scale of each slot, in order")

    def slots(self) -> list[FeatureSlot]:
        return [FeatureSlot(*slot) for slot in self.get("fitted_slots")]

    def slot_table(self, spark: SparkSession) -> DataFrame:
        indexed_slots = [(index, *slot) for index, slot in enumerate(self.slots())]
        return create_literal_df(
            spark,
            indexed_slots,
            "slot int, name string, block string, mean double, scale double",
        )

    def check_inputs(self, available_cols: Sequence[str]) -> None:
        """Raise ``ValueError`` if an input column is missing. Counts absent from a map column default to 0."""
        if missing := [
            name for name in self.get("input_cols") if name not in available_cols
        ]:
            raise ValueError(
                f"{len(missing)} of the model's inputs are missing, among them {missing[:10]}."
            )

    def values(self, df: DataFrame) -> Column:
        """Return the feature vector as an array column. Only stored values are scaled; the rest default to a scaled zero."""
        ship_package(df.sparkSession)
        slots = self.slots()
        means = np.array([slot.mean for slot in slots])
        scales = np.array([slot.scale for slot in slots])
        is_log_scaled = np.array([slot.block == "num_log" for slot in slots], bool)
        numeric_names = [slot.name for slot in slots if slot.block != "cat"]
        one_hot_names = [slot.name for slot in slots if slot.block == "cat"]

        def assemble_vectors(
            numeric_entries: pa.Array, categories: pa.Array
        ) -> pa.Array:
            matrix = np.tile((0 - means) / scales, (len(numeric_entries), 1))
            names, values = numeric_entries.flatten().flatten()
            is_known, row_idx, slot_idx = _locate_named_elements(
                numeric_entries, names, numeric_names
            )
            values = values.to_numpy(zero_copy_only=False)[is_known]
            values[np.isnan(values)] = 0
            if (values[is_log_scaled[slot_idx]] <= -1).any():
                raise ValueError("A log-scaled feature has a value of -1 or less.")
            matrix[row_idx, slot_idx] = (
                np.log1p(values, out=values, where=is_log_scaled[slot_idx])
                - means[slot_idx]
            ) / scales[slot_idx]
            _, row_idx, slot_idx = _locate_named_elements(
                categories, categories.flatten(), one_hot_names
            )
            matrix[row_idx, len(numeric_names) + slot_idx] = 1
            vectors = to_list_array(matrix.ravel(), np.full(len(matrix), len(means)))
            return (
                pc.if_else(numeric_entries.is_valid(), vectors, None)
                if numeric_entries.null_count
                else vectors
            )

        return arrow_udf(assemble_vectors, "array<double>")(
            map_entries(self._numbers(df)), self._categories()
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        attrs = [
            {"idx": index, "name": slot.name} for index, slot in enumerate(self.slots())
        ]
        metadata = {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
        return df.select(
            "*",
            array_to_vector(self.values(df)).alias(
                self.get("output_col"), metadata=metadata
            ),
        )


def _locate_named_elements(
    lists: pa.Array, names: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the list elements named in ``vocabulary``, and the row and vocabulary index of each match."""
    vocab_idx = (
        pc.index_in(names, pa.array(vocabulary, names.type)).fill_null(-1).to_numpy()
    )
    row_idx = np.arange(len(lists)).repeat(
        lists.value_lengths().fill_null(0).to_numpy()
    )
    is_known = vocab_idx >= 0
    return is_known, row_idx[is_known], vocab_idx[is_known]
