"""Ordinal models: a regressor with fitted thresholds, a blended regressor, and one classifier per threshold.

Each estimator wraps estimators from MLlib or this package, and fitting returns a plain ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playgauge.functions.features import COUNTS_COL
from playgauge.functions.ordinal import (
    NUM_CLASSES,
    argmax,
    blend,
    class_probabilities,
    classify,
)
from playgauge.ml.base import (
    PredictorStage,
    ParamDescriptor,
    BaseStage,
    copy_with_params,
    for_mllib,
)
from playgauge.operators.cuts import threshold_column_names, fit_thresholds
from playgauge.operators.labels import with_class_weights
from playgauge.operators.rows import cached
from playgauge.session import run_concurrently
from playgauge.sources.schemas import LABEL


def flatten_stages(model: Transformer) -> Iterator[Transformer]:
    """Yield a model's stages in order, flattening nested pipelines."""
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            yield from flatten_stages(stage)
    else:
        yield model


class ScoreThresholder(BaseStage, Transformer):
    """Adds threshold columns ``cut_1`` ... and ``predicted_group``, the number of thresholds strictly below ``score``."""

    cuts = ParamDescriptor("the ascending cuts")

    def _transform(self, df: DataFrame) -> DataFrame:
        thresholds = self.get("cuts")
        threshold_cols = dict(
            zip(
                threshold_column_names(len(thresholds) + 1),
                map(lit, thresholds),
                strict=True,
            )
        )
        return df.withColumns(
            {**threshold_cols, "predicted_group": classify(col("score"), thresholds)}
        )


class OrdinalRegressor(Estimator):
    """Fits a regressor, then the ``score`` thresholds that maximize kappa on the same training data."""

    def __init__(
        self, regressor: Estimator, classes: int = NUM_CLASSES, label: str = LABEL
    ):
        super().__init__()
        self.regressor = regressor
        self.classes = classes
        self.label = label

    def _fit(self, df: DataFrame) -> PipelineModel:
        # Drop the raw counts before caching: they are about as large as the feature vector built from them.
        with cached(
            df.drop(COUNTS_COL)
            if (COUNTS_COL, "map<string,bigint>") in df.dtypes
            else df
        ) as df:
            model = copy_with_params(
                self.regressor, labelCol=self.label, predictionCol="score"
            ).fit(df)
            best_thresholds = fit_thresholds(
                model.transform(df), label=self.label, classes=self.classes
            ).first()
        if best_thresholds is None:
            raise ValueError("The regressor gave no finite score to fit cuts on.")
        return PipelineModel(
            [
                model,
                ScoreThresholder(
                    cuts=[
                        best_thresholds[name]
                        for name in threshold_column_names(self.classes)
                    ]
                ),
            ]
        )


class WeightedMean(PredictorStage, Transformer):
    weights = ParamDescriptor("the weight of each score column")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getPredictionCol(), blend(self.get("weights")))


class BlendRegressor(PredictorStage, Estimator):
    """Fits regressors concurrently and averages their scores. ``members`` and ``weights`` are keyed by score column."""

    members = ParamDescriptor("the regressors")
    weights = ParamDescriptor("their weights")

    def _fit(self, df: DataFrame) -> PipelineModel:
        members = self.get("members")

        def fit_member(score_col: str) -> Transformer:
            return copy_with_params(
                members[score_col],
                **{**self.column_settings(), "predictionCol": score_col},
            ).fit(df)

        weighted_mean = WeightedMean(
            weights=dict(self.get("weights")), predictionCol=self.getPredictionCol()
        )
        return PipelineModel(
            [*run_concurrently(df.sparkSession, fit_member, members), weighted_mean]
        )


def _threshold_columns(threshold: int) -> Mapping[str, str]:
    return {
        param: f"_{param}_{threshold}"
        for param in ("probabilityCol", "rawPredictionCol", "predictionCol")
    }


class OrdinalProbabilityCombiner(BaseStage, Transformer):
    """Replaces the threshold models' outputs with class probabilities ``p_0`` ... and their argmax, ``predicted_group``."""

    classes = ParamDescriptor("the number of classes", NUM_CLASSES)

    def _transform(self, df: DataFrame) -> DataFrame:
        output_cols = [
            _threshold_columns(threshold)
            for threshold in range(self.get("classes") - 1)
        ]
        # Use 1 - P(negative): a model trained without positive examples has no second probability entry.
        exceedance_probs = [
            1 - vector_to_array(col(cols["probabilityCol"]))[0] for cols in output_cols
        ]
        class_probs = {
            f"p_{class_label}": prob
            for class_label, prob in enumerate(class_probabilities(exceedance_probs))
        }
        return (
            df.withColumns(class_probs)
            .withColumn("predicted_group", argmax(list(map(col, class_probs))))
            .drop(*[name for cols in output_cols for name in cols.values()])
        )


class OrdinalClassifier(Estimator):
    """Fits a probabilistic MLlib classifier to "label > i" for each threshold i (Frank and Hall, 2001).

    With ``balanced``, rows are weighted so that each original class has the same total weight.
    """

    def __init__(
        self,
        classifier: Estimator,
        balanced: bool = True,
        classes: int = NUM_CLASSES,
        label: str = LABEL,
    ):
        super().__init__()
        self.classifier = classifier
        self.balanced = balanced
        self.classes = classes
        self.label = label

    def _fit(self, df: DataFrame) -> PipelineModel:
        df = df.select(self.label, self.classifier.getFeaturesCol())
        weight_params = {"weightCol": "weight"} if self.balanced else {}
        with for_mllib(
            with_class_weights(df, self.label) if self.balanced else df
        ) as train_df:

            def fit_binary_classifier(threshold: int) -> Transformer:
                binary_df = train_df.withColumn(
                    "_above", (col(self.label) > threshold).cast("double")
                )
                column_params = {
                    "labelCol": "_above",
                    **weight_params,
                    **_threshold_columns(threshold),
                }
                return copy_with_params(self.classifier, **column_params).fit(binary_df)

            models = run_concurrently(
                df.sparkSession, fit_binary_classifier, range(self.classes - 1)
            )
        return PipelineModel(
            [*models, OrdinalProbabilityCombiner(classes=self.classes)]
        )
