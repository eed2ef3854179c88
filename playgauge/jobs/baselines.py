"""Baseline models for benchmarking the final model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    row_number,
    try_element_at,
    when,
)

from playgauge.functions.features import COUNTS_COL
from playgauge.functions.metrics import WEIGHTED_F1
from playgauge.functions.values import zero_if_missing
from playgauge.jobs.features import build_training_histories
from playgauge.jobs.reports import write_report
from playgauge.jobs.training import build_holdout_report
from playgauge.ml.gini_tree import majority_label_by_leaf, fit_leaf_index
from playgauge.ml.logistic import PenalizedLogistic
from playgauge.ml.neighbours import nearest_neighbours, vote
from playgauge.ml.search import Search
from playgauge.ml.svm import KernelSVM
from playgauge.operators.evaluation import evaluate
from playgauge.operators.rows import create_literal_df
from playgauge.operators.splits import HOLDOUTS, SplitFraction, with_holdouts
from playgauge.operators.summaries import installation_features
from playgauge.operators.timeline import join_labels_to_last_events
from playgauge.sources.folders import materialize
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL
from playgauge.sources.tables import Tables

SESSION_COUNTER_COLS = ["event_count", "event_code", "game_time"]
_HISTORY_COUNT_COLS = ["activity_ct", "game_ct", "assessment_ct", "clip_ct"]
HISTORY_INPUT_COLS = ["total_game_time", "unique_game_sessions", *_HISTORY_COUNT_COLS]

# Candidate values for the three hyperparameter sweeps.
C_VALUES = [0.0001, 0.001, 0.01, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0, 50.0, 100.0, 1000.0]
K_VALUES = [1, 3, 5, 7, 9, 11, 13]
ALPHA_VALUES = [0.001, 0.01, 0.1, 1.0, 10.0]

LEAKAGE_WARNING = (
    "The inputs come from the predicted session itself and are known only once it is over, "
    "so these figures say nothing about forecasting."
)


def _assemble_features(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Fill missing inputs with 0 and assemble them into the ``point`` array and the ``features`` vector."""
    filled_df = df.withColumns(
        {name: zero_if_missing(col(name)) for name in input_cols}
    )
    return filled_df.withColumns(
        {"point": array(*input_cols), "features": array_to_vector(array(*input_cols))}
    )


def _with_history_inputs(
    features: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    count_exprs = {
        name: try_element_at(COUNTS_COL, lit(name)) for name in _HISTORY_COUNT_COLS
    }
    return _assemble_features(
        materialize(
            features.withColumns(count_exprs).select(
                *passthrough_cols, *HISTORY_INPUT_COLS
            )
        ),
        HISTORY_INPUT_COLS,
    )


def build_history_training_set(tables: Tables) -> DataFrame:
    """Build the training examples with the six unscaled ``HISTORY_INPUT_COLS`` as features."""
    features = build_training_histories(tables).features(
        tables["assessment_rules"], sessions_only=True
    )
    return _with_history_inputs(features, [*EXAMPLE_KEY, LABEL])


def build_history_scoring_set(tables: Tables) -> DataFrame:
    """Build the same features as :func:`build_history_training_set` for the installations to be scored."""
    features = installation_features(
        tables["test_events"], tables["assessment_rules"], sessions_only=True
    )
    return _with_history_inputs(features, ["installation_id"])


def with_dev_set(examples: DataFrame) -> DataFrame:
    return with_holdouts(examples, EXAMPLE_KEY, {"dev": HOLDOUTS["dev"]})


def one_vs_rest_logistic() -> PenalizedLogistic:
    return PenalizedLogistic(one_vs_rest=True, penalize_intercept=True, tolerance=1e-13)


def sweep(
    estimator: Estimator,
    param_grid: Mapping[str, Sequence],
    examples: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Fit each parameter combination on the non-``dev`` rows and return its weighted F1 on the ``dev`` rows."""
    examples_with_fold = examples.withColumn("validation_fold", when(col("dev"), 0))
    ranking_df = Search(estimator, param_grid, [WEIGHTED_F1]).run(
        examples_with_fold, output_dir
    )
    return _flag_best_params(
        ranking_df.withColumnRenamed("mean_weighted_f1", "weighted_f1"),
        list(param_grid),
        examples,
    )


def sweep_neighbour_count(examples: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Sweep ``k`` for k-NN, as in :func:`sweep`. One neighbour search with the largest ``k`` is reused for all values."""
    is_dev = col("dev")
    columns = [*EXAMPLE_KEY, LABEL, "point"]
    neighbours = nearest_neighbours(
        examples.filter(is_dev).select(*columns),
        examples.filter(~is_dev).select(*columns),
        max(k_values),
    )
    scores = evaluate(
        vote(neighbours, [*EXAMPLE_KEY, LABEL], k_values), [WEIGHTED_F1], ["k"]
    )
    candidates = create_literal_df(
        examples.sparkSession, [(k,) for k in k_values], "k int"
    )
    return _flag_best_params(candidates.join(scores, "k", "left"), ["k"], examples)


def _flag_best_params(
    scores: DataFrame, param_cols: Sequence[str], examples: DataFrame
) -> DataFrame:
    is_best = row_number().over(Window.orderBy(desc("weighted_f1"), *param_cols)) == 1
    dev_row_count = lit(examples.filter("dev").count()).cast("long")
    return scores.fillna({"weighted_f1": 0.0}).select(
        *param_cols,
        dev_row_count.alias("dev_rows"),
        "weighted_f1",
        is_best.alias("best"),
    )


def run_session_baseline(
    tables: Tables, predict_fn: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Predict each label from its own session's final counters and write a report on a 25% holdout set."""
    joined_df = join_labels_to_last_events(
        tables["train_events"], tables["train_labels"]
    )
    examples = materialize(joined_df.select("label_seq", LABEL, *SESSION_COUNTER_COLS))
    examples = _assemble_features(
        with_holdouts(examples, ["label_seq"], {"holdout": SplitFraction(0.25)}),
        SESSION_COUNTER_COLS,
    )
    scored_df = predict_fn(examples).withColumn(
        "predicted_group", col("prediction").cast("int")
    )
    with Ledger(tables.spark, output_dir).commit() as commit:
        predictions = commit.write(
            "predictions",
            scored_df.drop(*SESSION_COUNTER_COLS, "point", "features", "prediction"),
        )
        write_report(
            tables.spark,
            commit.folder,
            {**build_holdout_report(predictions), "warning": LEAKAGE_WARNING},
        )
    return predictions


def predict_by_svm(examples: DataFrame) -> DataFrame:
    return KernelSVM().fit(examples.filter(~col("holdout"))).transform(examples)


def predict_by_tree(examples: DataFrame) -> DataFrame:
    """Predict with a decision tree of depth 2, also adding each row's ``leaf`` index."""
    train_df = examples.filter(~col("holdout"))
    leaf_index = fit_leaf_index(train_df, SESSION_COUNTER_COLS, depth=2)
    return examples.withColumns(
        {"leaf": leaf_index, "prediction": majority_label_by_leaf(train_df, leaf_index)}
    )


def predict_by_neighbours(examples: DataFrame, k: int = 7) -> DataFrame:
    """Predict by majority vote of the ``k`` nearest training rows. Only holdout rows get a prediction."""
    is_holdout = col("holdout")
    query_df = examples.filter(is_holdout).select("label_seq", "point")
    train_df = examples.filter(~is_holdout)
    votes = vote(
        nearest_neighbours(query_df, train_df.select("label_seq", LABEL, "point"), k),
        ["label_seq"],
        [k],
    )
    return examples.join(
        votes.select("label_seq", col("predicted_group").alias("prediction")),
        "label_seq",
        "left",
    )
