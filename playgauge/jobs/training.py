"""Training jobs: fit a model, evaluate it on a holdout set, save it and inspect it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    posexplode_outer,
    row_number,
    when,
)

from playgauge.functions.features import MODEL_INPUT_COLS
from playgauge.functions.metrics import ACCURACY, KAPPA, Metric
from playgauge.functions.ordinal import BLEND_WEIGHTS, NUM_CLASSES
from playgauge.jobs.features import SavedFeatures, build_training_features
from playgauge.jobs.reports import read_report, write_report
from playgauge.ml.base import describe
from playgauge.ml.boosting import BoostedTrees, BoostedTreesModel
from playgauge.ml.network import NeuralRegressor, NeuralRegressorModel
from playgauge.ml.ordinal import (
    BlendRegressor,
    OrdinalClassifier,
    OrdinalRegressor,
    flatten_stages,
)
from playgauge.ml.preprocess import Preprocessor, PreprocessorModel
from playgauge.operators.splits import is_user_holdout
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL
from playgauge.sources.tables import Tables

# The earlier models use simpler preprocessing that log-scales only these features.
TOTAL_FEATURES = ["total_game_time", "total_event_count"]


def ordinal_pipeline(
    regressor: Estimator, log_cols: Sequence[str] | None = None
) -> Pipeline:
    """Build a pipeline that preprocesses features, fits ``regressor`` and thresholds its scores into classes."""
    return Pipeline(
        stages=[Preprocessor(log_cols=log_cols), OrdinalRegressor(regressor)]
    )


def early_trees() -> BoostedTrees:
    """Return a boosted trees estimator with the hyperparameters from the earlier experiments."""
    return BoostedTrees(
        trees=100,
        max_depth=7,
        learning_rate=0.1,
        row_share=1.0,
        feature_share=0.5,
        l1=0.0,
    )


def threshold_pipeline() -> Pipeline:
    """Build a pipeline that fits one class-balanced logistic regression per threshold."""
    return Pipeline(
        stages=[
            Preprocessor(),
            OrdinalClassifier(LogisticRegression(family="binomial", regParam=0.1)),
        ]
    )


def blend_pipeline() -> Pipeline:
    """Build the final pipeline, which blends boosted tree and neural network scores and thresholds the result."""
    regressors = {"tree_score": BoostedTrees(), "net_score": NeuralRegressor()}
    return ordinal_pipeline(BlendRegressor(members=regressors, weights=BLEND_WEIGHTS))


MODELS = {
    "blend": blend_pipeline,
    "boosted": lambda: ordinal_pipeline(BoostedTrees()),
    "network": lambda: ordinal_pipeline(NeuralRegressor()),
    "early-trees": lambda: ordinal_pipeline(early_trees(), TOTAL_FEATURES),
    "thresholds": threshold_pipeline,
}


def with_user_holdout(examples: DataFrame) -> DataFrame:
    return examples.withColumn("holdout", is_user_holdout())


@dataclass(frozen=True)
class SavedModel:
    """A completed training run, with its ``model``, ``predictions`` and report."""

    spark: SparkSession
    folder: str

    @classmethod
    def latest(cls, spark: SparkSession, output: str) -> SavedModel | None:
        folder = Ledger(spark, output).latest()
        return cls(spark, folder) if folder else None

    @classmethod
    def find(cls, spark: SparkSession, output: str) -> SavedModel:
        """Return the latest model from a training run's output, or the refitted best model from a tuning run's."""
        return cls.latest(spark, f"{output}/best") or cls(
            spark, Ledger(spark, output).require_latest()
        )

    def load(self) -> PipelineModel:
        return PipelineModel.read().session(self.spark).load(f"{self.folder}/model")

    def predictions(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/predictions")


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    PipelineModel(list(flatten_stages(model))).write().session(spark).save(
        f"{folder}/model"
    )


def build_holdout_report(predictions: DataFrame) -> dict[str, Any]:
    """Compute accuracy, kappa and the confusion matrix (rows are true classes) on the holdout set."""
    label = col(LABEL)
    predicted = col("predicted_group")
    classes = range(NUM_CLASSES)
    matrix = array(
        *[
            array(*[count_if((label == i) & (predicted == j)) for j in classes])
            for i in classes
        ]
    )
    metric_exprs = [
        count("*").alias("holdout_rows"),
        ACCURACY.of(LABEL),
        KAPPA.of(LABEL),
        matrix.alias("confusion"),
    ]
    return predictions.filter("holdout").agg(*metric_exprs).first().asDict()


def train_model(
    pipeline: Pipeline, examples: DataFrame, output: str, **metadata: Any
) -> SavedModel:
    """Fit on the examples that are not ``holdout``; save the model, all predictions and a holdout report.

    The report also includes ``metadata`` and a description of the pipeline.
    """
    spark = examples.sparkSession
    examples = examples.select(*EXAMPLE_KEY, LABEL, "holdout", *MODEL_INPUT_COLS)
    model = pipeline.fit(examples.filter(~col("holdout")))
    with Ledger(spark, output).commit() as run:
        predictions = run.write(
            "predictions", model.transform(examples).drop(*MODEL_INPUT_COLS, "features")
        )
        save_model(spark, model, run.folder)
        write_report(
            spark,
            run.folder,
            {
                **build_holdout_report(predictions),
                **metadata,
                "pipeline": describe(pipeline),
            },
        )
    return SavedModel(spark, run.folder)


def train_on_saved_features(
    features: SavedFeatures, output: str, pipeline: Pipeline | None = None
) -> SavedModel:
    """Train a model (the blend by default) on saved features, holding out about 5% of installations."""
    return train_model(
        pipeline or blend_pipeline(), with_user_holdout(features.examples()), output
    )


def train_final_model(
    tables: Tables, output: str, pipeline: Pipeline | None = None
) -> SavedModel:
    """Build the training features and train on them. A rerun reuses the output of completed steps.

    A saved model is not reused if ``pipeline`` is given and differs from the one that it was fitted with.
    """
    spark = tables.spark
    features_folder = f"{output}/features"
    model_folder = f"{output}/model"
    features = SavedFeatures.latest(spark, features_folder) or build_training_features(
        tables, features_folder
    )
    saved_model = SavedModel.latest(spark, model_folder)
    if saved_model and (
        pipeline is None
        or read_report(spark, saved_model.folder).get("pipeline") == describe(pipeline)
    ):
        return saved_model
    return train_on_saved_features(features, model_folder, pipeline)


def preprocess_for_holdout(
    examples: DataFrame,
) -> tuple[PreprocessorModel, DataFrame, DataFrame]:
    """Fit the preprocessor on non-holdout rows; return it, all transformed rows and their training subset."""
    is_train = ~col("holdout")
    preprocessor = Preprocessor().fit(examples.filter(is_train))
    transformed = preprocessor.transform(examples)
    return preprocessor, transformed, transformed.filter(is_train)


def compute_validation_curve(
    model: BoostedTreesModel | NeuralRegressorModel,
    df: DataFrame,
    stage_col: str,
    metrics: Sequence[Metric],
) -> DataFrame:
    """Compute each metric on the training and holdout splits after every training stage, numbered from 1."""
    splits = {"train": ~col("holdout"), "holdout": col("holdout")}
    metric_exprs = [
        metric.aggregate(
            when(in_split, col(LABEL)), when(in_split, col("score"))
        ).alias(f"{name}_{metric.name}")
        for name, in_split in splits.items()
        for metric in metrics
    ]
    staged_scores = df.select(
        LABEL,
        "holdout",
        posexplode_outer(model.staged_scores(df)).alias("index", "score"),
    )
    return staged_scores.groupBy((col("index") + 1).alias(stage_col)).agg(*metric_exprs)


def rank_features(
    spark: SparkSession,
    preprocessor: PreprocessorModel,
    trees: BoostedTreesModel,
    output: str,
    top_n: int = 50,
) -> DataFrame:
    """Save the tree nodes with their feature names and return the ``top_n`` features by split count."""
    with Ledger(spark, output).commit() as run:
        feature_names = preprocessor.slot_table(spark).select("slot", "name")
        nodes = run.write(
            "trees", trees.node_table(spark).join(feature_names, "slot", "left")
        )
    rank_window = Window.orderBy(desc("splits"), "name")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        nodes.dropna(subset=["name"])
        .groupBy("name")
        .agg(count("*").alias("splits"))
        .select(
            row_number().over(rank_window).alias("place"),
            "name",
            "splits",
            (col("splits") / F.sum("splits").over(unbounded_window)).alias("share"),
        )
        .filter(col("place") <= top_n)
    )
