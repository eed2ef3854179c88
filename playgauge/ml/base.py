"""Base classes and helpers for pipeline stages: keyword params with defaults, and persistence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer

from playgauge.operators.rows import cached
from playgauge.sources.schemas import LABEL

_MIN_ROWS_PER_TASK = 4_096


class ParamDescriptor(Param):
    """A ``Param`` with a default value, named after the attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage configured with keyword params. Models also store fitted state in params so that it is persisted."""

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            **{
                param.name: param.default
                for param in self.params
                if isinstance(param, ParamDescriptor)
            }
        )
        self._set(**params)

    def get(self, name: str) -> Any:
        return self.getOrDefault(name)


class PredictorStage(BaseStage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """A stage with MLlib's standard ``featuresCol``, ``labelCol`` and ``predictionCol`` params."""

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(labelCol=LABEL)

    def column_settings(self) -> dict[str, str]:
        return {
            name: self.get(name)
            for name in ("featuresCol", "labelCol", "predictionCol")
        }


def copy_with_params(stage: Params, **params: Any):
    """Copy a stage from MLlib or this package, overriding the given params."""
    return stage.copy({stage.getParam(name): value for name, value in params.items()})


def describe(value: Any) -> Any:
    """Convert an estimator, its params and nested estimators to JSON-serializable values for change detection."""
    if isinstance(value, Params):
        # Exclude MLlib's defaults because its default seeds differ between Python processes.
        param_names = [
            param.name
            for param in value.params
            if value.isSet(param) or isinstance(param, ParamDescriptor)
        ]
        attrs = {
            name: attr
            for name, attr in vars(value).items()
            if isinstance(attr, Params | bool | int | float)
        }
        return describe(
            {
                "class": type(value).__name__,
                **attrs,
                **{name: value.getOrDefault(name) for name in param_names},
            }
        )
    if isinstance(value, Mapping):
        return {str(name): describe(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return list(map(describe, value))
    return value if isinstance(value, bool | int | float | None) else str(value)


@contextmanager
def for_mllib(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for an iterative MLlib fit, coalescing small partitions to reduce per-iteration task overhead."""
    with cached(rows) as cached_df:
        yield cached_df.coalesce(cached_df.count() // _MIN_ROWS_PER_TASK + 1)


class SupportsGridFit(PredictorStage):
    """An estimator that can fit multiple param combinations more cheaply together than separately."""

    # True if ``predict_variants`` stores its own representation of the input, so the caller need not cache it.
    keeps_rows = False

    def shared_settings(self) -> Sequence[str]:
        """Return the names of the params that may differ between variants fitted together."""
        raise NotImplementedError

    def predict_variants(
        self, rows: DataFrame, variants: Mapping[int, Estimator]
    ) -> Iterator[DataFrame]:
        """Fit the variants, keyed by id, on the rows that are not ``held_out``, and predict all rows.

        Yields predictions as variants finish, with the variant id as ``setting``, ``held_out``, the label
        column and the prediction column. Each DataFrame is valid until the next one is requested.
        """
        raise NotImplementedError

    def _by_variant(
        self, rows: DataFrame, variant_ids: Sequence[int], predictions: Column
    ) -> DataFrame:
        """Explode an array with one prediction per variant id into the ``predict_variants`` output schema."""
        passthrough_cols = ["held_out", self.getLabelCol()]
        prediction_col = self.getPredictionCol()
        exploded_df = rows.select(
            *passthrough_cols,
            posexplode_outer(predictions).alias("index", prediction_col),
        )
        return exploded_df.select(
            lit(list(variant_ids))[col("index")].alias("setting"),
            *passthrough_cols,
            prediction_col,
        )


class SupportsMultiFoldFit(PredictorStage):
    """An estimator that can fit one param combination on multiple folds more cheaply together than separately."""

    def predict_folds(
        self, folds: Mapping[int, DataFrame]
    ) -> AbstractContextManager[DataFrame]:
        """For each fold, fit a model on the rows that are not ``held_out``, and predict all of the fold's rows.

        The result has the fold id as ``fold``, ``held_out``, the label column and the prediction column.
        """
        raise NotImplementedError
