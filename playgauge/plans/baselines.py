"""Queries that run the baseline models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from playgauge.jobs import baselines
from playgauge.ml.bayes import MultinomialNaiveBayes
from playgauge.ml.neighbours import nearest_neighbours, vote
from playgauge.operators.rows import create_literal_df
from playgauge.plans.features import CELLS_CTE
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL
from playgauge.sources.tables import Tables

_FEATURE_VECTOR_SQL = ", ".join(
    f"coalesce(max(number_value) FILTER (name = '{name}'), 0)"
    for name in baselines.HISTORY_INPUT_COLS
)
_POINTS_CTE = f"""{CELLS_CTE},
points AS (SELECT dataset, installation_id, game_session, title, [{_FEATURE_VECTOR_SQL}] AS point FROM cells GROUP BY ALL),
examples AS (
    SELECT p.*, accuracy_group FROM points p JOIN anchors USING (installation_id, game_session, title)
    WHERE dataset = 'train')"""


def last_event_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Run the kernel SVM baseline on each labelled session's final counters."""
    output_dir = create_scratch_dir(spark, "baseline")
    return baselines.run_session_baseline(
        Tables(spark, folder), baselines.predict_by_svm, output_dir
    )


def last_event_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Run the decision tree baseline (depth 2) on each labelled session's final counters."""
    output_dir = create_scratch_dir(spark, "baseline")
    return baselines.run_session_baseline(
        Tables(spark, folder), baselines.predict_by_tree, output_dir
    )


def last_event_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Run the k-NN baseline (k=7) on each labelled session's final counters."""
    output_dir = create_scratch_dir(spark, "baseline")
    return baselines.run_session_baseline(
        Tables(spark, folder), baselines.predict_by_neighbours, output_dir
    )


def _load_dev_split(spark: SparkSession, folder: str) -> DataFrame:
    return baselines.with_dev_set(
        baselines.build_history_training_set(Tables(spark, folder))
    )


def logistic_c_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev set weighted F1 of the six-feature logistic regression baseline for each ``c``."""
    grid = {"c": baselines.C_VALUES}
    output_dir = create_scratch_dir(spark, "sweep")
    return baselines.sweep(
        baselines.one_vs_rest_logistic(),
        grid,
        _load_dev_split(spark, folder),
        output_dir,
    )


def knn_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev set weighted F1 of the six-feature k-NN baseline for each ``k``."""
    return baselines.sweep_neighbour_count(
        _load_dev_split(spark, folder), baselines.K_VALUES
    )


def naive_bayes_alpha_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev set weighted F1 of the six-feature naive Bayes baseline for each smoothing ``alpha``."""
    estimator = MultinomialNaiveBayes(input_cols=baselines.HISTORY_INPUT_COLS)
    grid = {"alpha": baselines.ALPHA_VALUES}
    return baselines.sweep(
        estimator,
        grid,
        _load_dev_split(spark, folder),
        create_scratch_dir(spark, "sweep"),
    )


def logistic_coefficient_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic baseline's objective and squared coefficient norm by class along the regularization path."""
    examples = baselines.build_history_training_set(Tables(spark, folder))
    models = baselines.one_vs_rest_logistic().fit_path(examples, baselines.C_VALUES)
    norms = [
        (c, label, objective, sum(weight**2 for weight in weights[:-1]))
        for c, model in zip(baselines.C_VALUES, models, strict=True)
        for label, objective, weights in zip(
            *map(model.get, ("classes", "objectives", "weights")), strict=True
        )
    ]
    return create_literal_df(
        spark, norms, f"c double, {LABEL} int, objective double, squared_norm double"
    )


def knn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each scoring installation's label by a vote of its seven nearest training examples."""
    tables, k = Tables(spark, folder), 7
    queries = baselines.build_history_scoring_set(tables).select(
        "installation_id", "point"
    )
    examples = baselines.build_history_training_set(tables).select(
        *EXAMPLE_KEY, LABEL, "point"
    )
    return vote(
        nearest_neighbours(queries, examples, k), ["installation_id"], [k]
    ).drop("k")


KNN_SCORING_SQL = f"""
WITH {_POINTS_CTE},
nearest AS (
    SELECT q.installation_id, unnest((
        SELECT list({{accuracy_group: accuracy_group, distance: list_distance(e.point, q.point)}}
                    ORDER BY round(list_distance(e.point, q.point) ^ 2, 6), e.installation_id, e.game_session,
                             e.title)[:7]
        FROM examples e), recursive := true)
    FROM points q WHERE dataset = 'test')
SELECT installation_id, accuracy_group AS predicted_group, count(*)::INT AS votes,
       max(max(distance)) OVER (PARTITION BY installation_id) AS radius
FROM nearest GROUP BY installation_id, accuracy_group
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY count(*) DESC, accuracy_group) = 1"""


def naive_bayes_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the naive Bayes log score per scoring installation and class, flagging the predicted class."""
    tables = Tables(spark, folder)
    model = MultinomialNaiveBayes(input_cols=baselines.HISTORY_INPUT_COLS).fit(
        baselines.build_history_training_set(tables)
    )
    scores = [struct(lit(label), score) for label, score in model.log_scores().items()]
    return (
        model.transform(baselines.build_history_scoring_set(tables))
        .select(
            "installation_id",
            "prediction",
            inline(array(*scores)).alias(LABEL, "log_score"),
        )
        .select(
            "installation_id",
            LABEL,
            "log_score",
            (col(LABEL) == col("prediction")).alias("predicted"),
        )
    )


NAIVE_BAYES_SCORING_SQL = f"""
WITH {_POINTS_CTE},
weights AS (
    SELECT accuracy_group, axis, count(*) / (SELECT count(*) FROM examples) AS prior,
           (sum(x) + 1) / (sum(sum(x)) OVER (PARTITION BY accuracy_group) + 6) AS weight
    FROM (SELECT accuracy_group, unnest(range(6)) AS axis, unnest(point) AS x FROM examples)
    GROUP BY accuracy_group, axis),
scores AS (
    SELECT installation_id, accuracy_group, ln(prior) + sum(x * ln(weight)) AS log_score
    FROM (SELECT installation_id, unnest(range(6)) AS axis, unnest(point) AS x FROM points WHERE dataset = 'test')
    JOIN weights USING (axis) GROUP BY installation_id, accuracy_group, prior)
SELECT *, row_number() OVER (PARTITION BY installation_id ORDER BY log_score DESC, accuracy_group) = 1 AS predicted
FROM scores"""
