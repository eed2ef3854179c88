"""Helpers for estimators and models that process feature vectors as NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from playgauge.functions.values import seeded_hash
from playgauge.ml.base import PredictorStage, ParamDescriptor
from playgauge.ml.kernels.rows import to_list_array, to_matrix
from playgauge.session import ship_package
from playgauge.sources.schemas import EXAMPLE_KEY


class KeyedLearner(PredictorStage):
    """Learner whose randomness is derived from row keys, making it independent of row order and partitioning."""

    key_cols = ParamDescriptor("columns that identify a training row", EXAMPLE_KEY)
    seed = ParamDescriptor("seed of all random choices", 0)

    def _numeric_rows(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the hashed row key as ``id``, the ``label``, ``features`` as a float array, and ``extra_cols``."""
        ship_package(df.sparkSession)
        return df.select(
            seeded_hash(self.get("key_cols"), self.get("seed"), "row").alias("id"),
            col(self.getLabelCol()).cast("double").alias("label"),
            vector_to_array(col(self.getFeaturesCol()), "float32").alias("features"),
            *extra_cols,
        )


def map_matrix(
    df: DataFrame,
    vector_col: str,
    func: Callable[[np.ndarray], np.ndarray],
    dtype: str = "float32",
) -> Column:
    """Apply ``func`` to each batch's feature matrix and return the result as an ``array<double>`` column."""
    ship_package(df.sparkSession)

    def transform_batch(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors)).astype(np.float64)
        return to_list_array(result.ravel(), np.full(len(result), result.shape[1]))

    return arrow_udf(transform_batch, "array<double>")(
        vector_to_array(col(vector_col), dtype)
    )
