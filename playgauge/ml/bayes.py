"""Multinomial naive Bayes fitted in a single aggregation. Unlike MLlib's, it does not smooth the class priors."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from playgauge.functions.ordinal import argmax
from playgauge.functions.values import column
from playgauge.ml.base import PredictorStage, ParamDescriptor
from playgauge.operators.labels import MAX_CLASSES
from playgauge.operators.rows import collect_bounded


class _BayesParams(PredictorStage):
    input_cols = ParamDescriptor("the feature columns; none is null or negative")


class MultinomialNaiveBayes(_BayesParams, Estimator):
    alpha = ParamDescriptor("added to every feature's sum in every class", 1.0)

    def _fit(self, df: DataFrame) -> MultinomialNaiveBayesModel:
        smoothed_sums = array(
            *[
                F.sum(column(name)) + self.get("alpha")
                for name in self.get("input_cols")
            ]
        )
        class_stats_df = df.groupBy(col(self.getLabelCol()).cast("int")).agg(
            F.count("*"), smoothed_sums
        )
        class_stats = sorted(collect_bounded(class_stats_df, MAX_CLASSES, "classes"))
        if not class_stats:
            raise ValueError("There are no rows to fit on.")
        total = sum(count for _, count, _ in class_stats)
        model = MultinomialNaiveBayesModel(
            classes=[label for label, _, _ in class_stats],
            log_priors=[math.log(count / total) for _, count, _ in class_stats],
            log_weights=[
                [math.log(value / sum(values)) for value in values]
                for _, _, values in class_stats
            ],
        )
        return self._copyValues(model)


class MultinomialNaiveBayesModel(_BayesParams, Model):
    """Predicts the class with the highest log score, breaking ties by lowest label."""

    classes = ParamDescriptor("the classes seen in fitting, ascending")
    log_priors = ParamDescriptor("the log of each class's share of the rows")
    log_weights = ParamDescriptor(
        "for each class, the log of each feature's smoothed share"
    )

    def log_scores(self) -> dict[int, Column]:
        """Return the joint log-likelihood of each class."""
        features = list(map(column, self.get("input_cols")))
        return {
            label: reduce(
                add,
                [
                    value * weight
                    for value, weight in zip(features, weights, strict=True)
                ],
                lit(prior),
            )
            for label, prior, weights in zip(
                *map(self.get, ("classes", "log_priors", "log_weights")), strict=True
            )
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = self.log_scores()
        return df.withColumn(
            self.getPredictionCol(), argmax(list(scores.values()), list(scores))
        )
