"""L2-regularized logistic regression, where ``c`` scales the summed log loss (inverse regularization strength).

Fitting uses MLlib, except for large multinomial problems. MLlib scales each feature independently, so correlated
counts need many hundreds of passes per ``c``. Those fits are preconditioned with the full Hessian and share data passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    col,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from playgauge.functions.values import constant
from playgauge.ml.base import (
    PredictorStage,
    ParamDescriptor,
    SupportsGridFit,
    copy_with_params,
    for_mllib,
)
from playgauge.ml.kernels.rows import to_matrix
from playgauge.ml.kernels.softmax import LbfgsOptimizer, compute_losses_and_gradients
from playgauge.ml.matrices import map_matrix
from playgauge.operators.labels import count_rows_by_class
from playgauge.operators.rows import cached
from playgauge.session import run_concurrently, settle_worker, ship_package
from playgauge.sources.folders import scratch_tables

# Below this many values per task, task startup costs more than a solver iteration.
_TASK_VALUES = 1 << 21
# The Hessian grows quadratically with the number of features.
_MAX_SHARED_FIT_FEATURES = 2_048
_VALUES_PER_BLOCK = 1 << 18
_MAX_DIRECT_REDUCE_PARTITIONS = 16


class PenalizedLogistic(SupportsGridFit, Estimator):
    """Logistic regression that minimizes ``c * sum(log_loss) + ||weights||^2 / 2``."""

    c = ParamDescriptor("factor on the log loss; smaller means a stronger penalty", 1.0)
    one_vs_rest = ParamDescriptor(
        "fit each class against the others, instead of one multinomial model", False
    )
    penalize_intercept = ParamDescriptor(
        "whether the intercepts count as weights; only with one_vs_rest", False
    )
    max_iter = ParamDescriptor("most L-BFGS steps", 1000)
    tolerance = ParamDescriptor(
        "stop when the objective changes by less than this share", 1e-6
    )

    keeps_rows = True

    def fit_path(
        self, rows: DataFrame, values: Sequence[float]
    ) -> list[PenalizedLogisticModel]:
        """Fit the regularization path, returning one model per value of ``c``."""
        if self._shares_passes(rows):
            return self._shared_path(rows, values)
        with for_mllib(
            rows.select(self.getLabelCol(), self.getFeaturesCol())
        ) as train_df:
            return self._path(train_df, values)

    def _fit(self, rows: DataFrame) -> PenalizedLogisticModel:
        return (self._shared_path if self._shares_passes(rows) else self._path)(
            rows, [self.get("c")]
        )[0]

    def shared_settings(self) -> Sequence[str]:
        return ["c"]

    def predict_variants(
        self, rows: DataFrame, variants: Mapping[int, PenalizedLogistic]
    ) -> Iterator[DataFrame]:
        is_train = ~col("held_out")
        with scratch_tables(rows.sparkSession) as materialize:
            # Materialize to truncate the lineage, which MLlib serializes with every iteration of every fit.
            rows = (
                rows
                if self._shares_passes(rows.filter(is_train))
                else materialize(rows)
            )
            models = self.fit_path(
                rows.filter(is_train),
                [variant.get("c") for variant in variants.values()],
            )
            yield self._by_variant(
                rows,
                list(variants),
                _predict_classes(rows, self.getFeaturesCol(), models),
            )

    def _shares_passes(self, rows: DataFrame) -> bool:
        if (
            self.get("one_vs_rest")
            or self.get("penalize_intercept")
            or not (num_rows := rows.count())
        ):
            return False
        return (
            _TASK_VALUES / num_rows
            < len(rows.select(self.getFeaturesCol()).first()[0])
            <= _MAX_SHARED_FIT_FEATURES
        )

    def _shared_path(
        self, rows: DataFrame, values: Sequence[float]
    ) -> list[PenalizedLogisticModel]:
        """Fit all values of ``c`` together, evaluating the loss of every active fit in the same data pass."""
        classes = list(count_rows_by_class(rows, self.getLabelCol()))
        target = array_position(lit(classes), col(self.getLabelCol())) - 1
        blocks = _build_feature_blocks(
            rows, col(self.getFeaturesCol()), target
        ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            gram_matrix = _sum_arrays(blocks.map(lambda block: block[0].T @ block[0]))
            if not np.isfinite(gram_matrix).all():
                raise ValueError("The features must be finite.")
            optimizers = [
                LbfgsOptimizer(
                    gram_matrix,
                    len(classes),
                    c,
                    self.get("max_iter"),
                    self.get("tolerance"),
                )
                for c in values
            ]
            while active := [opt for opt in optimizers if opt.trial is not None]:
                for opt, loss_and_gradient in zip(
                    active,
                    _evaluate(blocks, np.array([opt.trial for opt in active])),
                    strict=True,
                ):
                    opt.advance(loss_and_gradient)
        finally:
            blocks.unpersist()
        model_params = [
            {
                "classes": classes,
                "weights": opt.weights.tolist(),
                "objectives": [opt.objective],
            }
            for opt in optimizers
        ]
        return [
            PenalizedLogisticModel(**params, **self.column_settings())
            for params in model_params
        ]

    def _path(
        self, rows: DataFrame, values: Sequence[float]
    ) -> list[PenalizedLogisticModel]:
        """Fit with MLlib, preparing the training data once for all classes and values of ``c``."""
        if self.get("penalize_intercept") and not self.get("one_vs_rest"):
            raise ValueError(
                "Only a model of one class against the rest can have its intercept penalized."
            )
        if not (class_counts := count_rows_by_class(rows, self.getLabelCol())):
            raise ValueError("There are no rows to fit on.")

        def fit_all(
            train_df: DataFrame, axes: np.ndarray | None
        ) -> list[PenalizedLogisticModel]:
            estimators = [copy_with_params(self, c=value) for value in values]
            return run_concurrently(
                rows.sparkSession,
                lambda estimator: estimator._solve(train_df, class_counts, axes),
                estimators,
                3,
            )

        label = col(self.getLabelCol()).alias("label")
        features = col(self.getFeaturesCol())
        if not self.get("penalize_intercept"):
            return fit_all(rows.select(label, features.alias("features")), None)
        # Append a constant feature of ones so that the intercept is penalized like any other weight.
        with_intercept = array_append(vector_to_array(features), 1.0)
        axes = _compute_principal_axes(rows, with_intercept)
        with scratch_tables(rows.sparkSession) as materialize:
            mirrored_df = materialize(
                _mirrored(rows, label, _project_onto_axes(with_intercept, axes))
            )
            with cached(
                mirrored_df.coalesce(
                    2 * sum(class_counts.values()) * len(axes) // _TASK_VALUES + 1
                )
            ) as train_df:
                return fit_all(train_df, axes)

    def _solve(
        self, rows: DataFrame, class_counts: Mapping[int, int], axes: np.ndarray | None
    ) -> PenalizedLogisticModel:
        # MLlib minimizes mean loss + regParam * penalty, which is our objective divided by c * n.
        objective_scale = self.get("c") * sum(class_counts.values())
        label = col("label")
        solver = LogisticRegression(
            family="binomial" if self.get("one_vs_rest") else "multinomial",
            regParam=1 / objective_scale,
            standardization=False,
            fitIntercept=not self.get("penalize_intercept"),
            maxIter=self.get("max_iter"),
            tol=self.get("tolerance"),
        )

        def fit_target(target: Column) -> tuple[np.ndarray, float]:
            if axes is None:
                model = solver.copy().fit(
                    rows.select(target.cast("double").alias("label"), "features")
                )
                intercepts = np.nan_to_num(model.interceptVector.toArray())
                weights = np.column_stack(
                    [model.coefficientMatrix.toArray(), intercepts]
                )
            else:
                binary_label = (target != col("is_mirrored")).cast("double")
                model = solver.copy().fit(
                    rows.select(binary_label.alias("label"), "features")
                )
                weights = model.coefficientMatrix.toArray() @ axes
            return weights, objective_scale * model.summary.objectiveHistory[-1]

        if self.get("one_vs_rest"):
            targets = [label == class_label for class_label in class_counts]
        else:
            targets = [array_position(lit(list(class_counts)), label) - 1]
        weights, objectives = zip(
            *run_concurrently(rows.sparkSession, fit_target, targets), strict=True
        )
        model_params = {
            "classes": list(class_counts),
            "weights": np.vstack(weights).tolist(),
            "objectives": list(objectives),
        }
        return PenalizedLogisticModel(**model_params, **self.column_settings())


def _build_feature_blocks(rows: DataFrame, features: Column, target: Column) -> RDD:
    """Build an RDD of small (feature matrix, targets) blocks, appending a column of ones to each matrix."""
    ship_package(rows.sparkSession)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = to_matrix(batch["features"])
            targets = batch["target"].to_numpy()
            num_blocks = matrix.size // _VALUES_PER_BLOCK + 1
            for block_features, block_targets in zip(
                np.array_split(matrix, num_blocks),
                np.array_split(targets, num_blocks),
                strict=True,
            ):
                block = (
                    np.column_stack([block_features, np.ones(len(block_features))]),
                    block_targets,
                )
                yield pa.record_batch([[pickle.dumps(block)]], ["block"])

    numeric_df = rows.select(
        vector_to_array(features).alias("features"), target.alias("target")
    )
    return numeric_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _evaluate(blocks: RDD, weights: np.ndarray) -> np.ndarray:
    def evaluate_block(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        settle_worker()
        return compute_losses_and_gradients(*block, weights)

    return _sum_arrays(blocks.map(evaluate_block))


def _sum_arrays(arrays: RDD) -> np.ndarray:
    return (
        arrays.reduce(np.add)
        if arrays.getNumPartitions() <= _MAX_DIRECT_REDUCE_PARTITIONS
        else arrays.treeReduce(np.add)
    )


def _compute_principal_axes(rows: DataFrame, values: Column) -> np.ndarray:
    """Return the Gram matrix's orthonormal eigenvectors, one per row, excluding its null space.

    Rotating the features onto these axes preserves the L2 penalty. Without it, the solver stops prematurely on
    collinear features, such as a total and its components, where only the penalty determines the solution.
    """
    exploded_df = rows.select(values.alias("values")).select(
        "values", posexplode("values").alias("slot", "value")
    )
    products = array_to_vector(transform("values", lambda x: x * col("value")))
    sums_by_feature = sorted(
        exploded_df.groupBy("slot").agg(Summarizer.sum(products)).collect()
    )
    gram_matrix = np.array([sums.toArray() for _, sums in sums_by_feature])
    scales = np.sqrt(np.diag(gram_matrix)) + (np.diag(gram_matrix) == 0)
    rank = np.linalg.matrix_rank(gram_matrix / np.outer(scales, scales), tol=1e-11)
    return np.linalg.eigh(gram_matrix)[1].T[-rank:]


def _project_onto_axes(values: Column, axes: np.ndarray) -> Column:
    def project(axis: Column) -> Column:
        return aggregate(
            zip_with(axis, values, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    return transform(constant(axes.tolist(), "array<array<double>>"), project)


def _mirrored(rows: DataFrame, label: Column, values: Column) -> DataFrame:
    """Augment each example with a copy that has negated features, to be fitted with the opposite target.

    Both have the same loss for any weights. This prevents constant features, which MLlib would ignore.
    """
    pairs = [(lit(False), values), (lit(True), transform(values, lambda value: -value))]
    structs = [
        struct(
            is_mirrored.alias("is_mirrored"),
            array_to_vector(features).alias("features"),
        )
        for is_mirrored, features in pairs
    ]
    return rows.select(label, inline(array(*structs)))


class PenalizedLogisticModel(PredictorStage, Model):
    """Predicts the most probable class, breaking ties by lowest label."""

    classes = ParamDescriptor("the classes seen in fitting, ascending")
    weights = ParamDescriptor("for each class its weights, with the intercept last")
    objectives = ParamDescriptor(
        "the minimized objective: of each class against the rest, or of the one model"
    )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.getPredictionCol(),
            _predict_classes(rows, self.getFeaturesCol(), [self])[0],
        )


def _predict_classes(
    rows: DataFrame, vector_col: str, models: Sequence[PenalizedLogisticModel]
) -> Column:
    """Return an array column with one predicted class per model."""
    model_params = [
        (np.array(model.get("weights")), np.array(model.get("classes")))
        for model in models
    ]

    def predict(features: np.ndarray) -> np.ndarray:
        predictions = [
            classes[(features @ weights[:, :-1].T + weights[:, -1]).argmax(axis=1)]
            for weights, classes in model_params
        ]
        return np.column_stack(predictions)

    return map_matrix(rows, vector_col, predict, "float64")
