"""Queries for assessment outcome labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs.inputs import add_class_weights
from playgauge.operators import labels
from playgauge.operators.rows import union_with_source
from playgauge.operators.timeline import join_labels_to_last_events
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.schemas import LABEL, OUTCOME_COLUMNS
from playgauge.sources.tables import Tables


def derive_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each assessment session's attempt counts and outcome from the raw train and test events."""
    tables = Tables(spark, folder)
    rules = tables["assessment_rules"]
    return union_with_source(
        {name: labels.derive_labels(log, rules) for name, log in tables.logs().items()},
        "dataset",
    )


DERIVE_LABELS_SQL = """
WITH attempts AS (
    SELECT e.* EXCLUDE (seq), min(seq) AS seq
    FROM (SELECT 'train' AS dataset, * FROM train_events UNION ALL SELECT 'test', * FROM test_events) e
    JOIN assessment_rules r ON r.title = e.title AND r.attempt_code = e.event_code GROUP BY ALL),
graded AS (
    SELECT dataset, installation_id, game_session, title,
           coalesce((try_cast(event_data AS JSON) -> 'correct')::VARCHAR = 'true', false) AS correct,
           row_number() OVER (PARTITION BY dataset, installation_id, game_session, title
                              ORDER BY client_time, seq) AS attempt
    FROM attempts)
SELECT dataset, installation_id, game_session, title, count_if(correct)::INT AS num_correct,
       count_if(NOT correct)::INT AS num_incorrect, avg(correct::INT) AS accuracy,
       CASE coalesce(min(attempt) FILTER (correct), 0) WHEN 0 THEN 0 WHEN 1 THEN 3 WHEN 2 THEN 2 ELSE 1 END
           AS accuracy_group
FROM graded GROUP BY dataset, installation_id, game_session, title"""


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the provided labels with the outcomes derived from the event log."""
    tables = Tables(spark, folder)
    derived_labels = labels.derive_labels(
        tables["train_events"], tables["assessment_rules"]
    )
    return labels.audit_labels(tables["train_labels"], derived_labels)


LABEL_AUDIT_SQL = f"""
WITH given AS (
    SELECT *, count(*) OVER w AS copies FROM train_labels
    WINDOW w AS (PARTITION BY installation_id, game_session, title) QUALIFY seq = min(seq) OVER w),
found AS (SELECT * FROM ({DERIVE_LABELS_SQL}) WHERE dataset = 'train')
SELECT installation_id, game_session, title, coalesce(copies, 0) AS label_rows,
       g.accuracy_group AS given_group, f.accuracy_group AS derived_group,
       CASE WHEN f.dataset IS NULL THEN 'label_only' WHEN g.seq IS NULL THEN 'log_only'
            WHEN g.num_correct = f.num_correct AND g.num_incorrect = f.num_incorrect
                 AND g.accuracy_group = f.accuracy_group THEN 'match' ELSE 'differs' END AS status
FROM given g FULL JOIN found f USING (installation_id, game_session, title)"""


def worst_score_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest-scoring label for each installation and assessment."""
    worst_labels = labels.select_worst_labels(Tables(spark, folder)["train_labels"])
    return worst_labels.select(
        "installation_id", "title", "seq", "game_session", *OUTCOME_COLUMNS
    )


WORST_SCORE_LABELS_SQL = """
SELECT installation_id, title, seq, game_session, num_correct, num_incorrect, accuracy, accuracy_group
FROM train_labels
QUALIFY row_number() OVER (PARTITION BY installation_id, title ORDER BY accuracy_group, seq) = 1"""


def last_event_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each label to its session's last ingested event to build the baseline models' training table."""
    tables = Tables(spark, folder)
    return join_labels_to_last_events(tables["train_events"], tables["train_labels"])


LAST_EVENT_LABELS_SQL = """
WITH closing AS (
    SELECT * FROM train_events
    WHERE installation_id IN (SELECT installation_id FROM train_events WHERE media_type = 'Assessment')
    QUALIFY seq = max(seq) OVER (PARTITION BY game_session))
SELECT l.seq AS label_seq, e.seq AS event_seq, e.installation_id, game_session, e.title, event_id,
       event_count, event_code, game_time, accuracy_group
FROM train_labels l JOIN closing e USING (game_session)"""


def label_means(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each assessment's difficulty by its mean attempt counts, accuracy and outcome."""
    return labels.compute_label_means(Tables(spark, folder)["train_labels"])


LABEL_MEANS_SQL = """
SELECT title, count(*) AS label_rows, avg(num_correct) AS mean_correct, avg(num_incorrect) AS mean_incorrect,
       avg(accuracy) FILTER (NOT isnan(accuracy)) AS mean_accuracy, avg(accuracy_group) AS mean_group
FROM train_labels GROUP BY title"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balanced class weights so that all outcome classes contribute equally to training."""
    return labels.class_weights(Tables(spark, folder)["train_labels"])


CLASS_WEIGHTS_SQL = """
SELECT accuracy_group, count(*) AS class_rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM train_labels GROUP BY accuracy_group"""


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label with its class weight from :func:`class_weights`."""
    weighted_labels = add_class_weights(
        Tables(spark, folder)["train_labels"], create_scratch_dir(spark, "weights")
    )
    return weighted_labels.select("seq", LABEL, "class_rows", "weight")


BALANCED_WEIGHTS_SQL = f"""
SELECT seq, accuracy_group, class_rows, weight
FROM train_labels JOIN ({CLASS_WEIGHTS_SQL}) USING (accuracy_group)"""
