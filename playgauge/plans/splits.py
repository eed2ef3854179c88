"""Queries for cross-validation folds, holdout splits and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs.features import find_training_anchors
from playgauge.operators import splits
from playgauge.sources.folders import materialize
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL
from playgauge.sources.tables import Tables


def _load_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        find_training_anchors(Tables(spark, folder)).select(*EXAMPLE_KEY, LABEL)
    )


def user_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign cross-validation folds and a holdout by installation so that no user's data leaks across splits."""
    labels = Tables(spark, folder)["train_labels"].select("seq", "installation_id")
    return splits.with_user_folds(labels).withColumn(
        "holdout", splits.is_user_holdout()
    )


def row_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training examples to ten unstratified folds and to five folds stratified by outcome."""
    return splits.with_stratified_folds(
        splits.with_plain_folds(_load_training_examples(spark, folder), EXAMPLE_KEY),
        EXAMPLE_KEY,
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training examples to random holdouts of exactly 25% and 5%, and to a 10% development set."""
    return splits.with_holdouts(_load_training_examples(spark, folder), EXAMPLE_KEY)


def sample_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 1,000 events."""
    return splits.sample_rows(Tables(spark, folder)["train_events"], ["seq"], 1000)
