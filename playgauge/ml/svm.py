"""Multiclass support vector classifier with an approximate RBF kernel, trained in linear time.

The exact kernel requires all pairs of rows, so it is approximated with random Fourier features (Rahimi and
Recht, 2007). MLlib's ``LinearSVC`` is then fitted to each pair of classes, and prediction uses one-vs-one voting.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, var_pop

from playgauge.ml.base import PredictorStage, ParamDescriptor, for_mllib
from playgauge.ml.matrices import map_matrix
from playgauge.operators.labels import count_rows_by_class
from playgauge.session import run_concurrently


def fourier_features(inputs: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Compute random Fourier features, whose dot products approximate the kernel ``frequencies`` was sampled for."""
    phases = inputs @ frequencies
    return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(frequencies.shape[1])


class KernelSVM(PredictorStage, Estimator):
    cost = ParamDescriptor("factor on the summed hinge loss", 1.0)
    gamma = ParamDescriptor(
        "g in exp(-g * squared distance); by default 1 / (inputs * variance of all their values)"
    )
    frequency_count = ParamDescriptor(
        "random frequencies; more approximate the kernel better", 64
    )
    max_iter = ParamDescriptor("most solver steps for a pair of classes", 100)
    tolerance = ParamDescriptor("relative gain below which the solver stops", 1e-3)
    seed = ParamDescriptor("seed of the frequencies", 0)

    def _fit(self, df: DataFrame) -> KernelSVMModel:
        class_counts = count_rows_by_class(df, self.getLabelCol())
        if not class_counts:
            raise ValueError("There are no rows to fit on.")
        exploded_df = df.select(posexplode(vector_to_array(col(self.getFeaturesCol()))))
        num_features, variance = exploded_df.agg(
            F.max("pos") + 1, var_pop("col")
        ).first()
        gamma = self.get("gamma") or 1 / (num_features * variance or 1)
        rng = np.random.default_rng(self.get("seed"))
        frequencies = rng.normal(
            0, np.sqrt(2 * gamma), (num_features, self.get("frequency_count"))
        )
        feature_map = partial(fourier_features, frequencies=frequencies)
        mapped_features = array_to_vector(
            map_matrix(df, self.getFeaturesCol(), feature_map, "float64")
        )
        with for_mllib(
            df.select(self.getLabelCol(), mapped_features.alias("features"))
        ) as train_df:
            hyperplanes = run_concurrently(
                df.sparkSession,
                partial(self._separate, train_df, class_counts),
                combinations(class_counts, 2),
            )
        return KernelSVMModel(
            classes=list(class_counts),
            frequencies=frequencies.tolist(),
            planes=hyperplanes,
            **self.column_settings(),
        )

    def _separate(
        self,
        train_df: DataFrame,
        class_counts: Mapping[int, int],
        class_pair: tuple[int, int],
    ) -> list[float]:
        label = col(self.getLabelCol())
        svc = LinearSVC(
            labelCol="_upper",
            regParam=1
            / (
                self.get("cost")
                * sum(class_counts[class_label] for class_label in class_pair)
            ),
            standardization=False,
            maxIter=self.get("max_iter"),
            tol=self.get("tolerance"),
        )
        model = svc.fit(
            train_df.filter(label.isin(*class_pair)).withColumn(
                "_upper", (label == class_pair[1]).cast("int")
            )
        )
        return [*model.coefficients.toArray().tolist(), model.intercept]


class KernelSVMModel(PredictorStage, Model):
    """Predicts the class with the most one-vs-one votes, breaking ties by lowest label."""

    classes = ParamDescriptor("the classes seen in fitting, ascending")
    frequencies = ParamDescriptor("the random frequencies, one row per input")
    planes = ParamDescriptor(
        "for each pair of classes its weights, with the intercept last"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        classes, frequencies, hyperplanes = (
            np.array(self.get(name)) for name in ("classes", "frequencies", "planes")
        )

        def predict(inputs: np.ndarray) -> np.ndarray:
            mapped_features = fourier_features(inputs, frequencies)
            votes = np.zeros((len(inputs), len(classes)))
            for (lower, upper), hyperplane in zip(
                combinations(range(len(classes)), 2), hyperplanes, strict=True
            ):
                votes[
                    np.arange(len(inputs)),
                    np.where(
                        mapped_features @ hyperplane[:-1] + hyperplane[-1] > 0,
                        upper,
                        lower,
                    ),
                ] += 1
            return classes[votes.argmax(axis=1), None]

        return df.withColumn(
            self.getPredictionCol(),
            map_matrix(df, self.getFeaturesCol(), predict, "float64")[0],
        )
