"""Assessment labels: derivation from attempts, deduplication, auditing and class weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from playgauge.functions.events import payload_digest
from playgauge.functions.payloads import is_json_field_true
from playgauge.functions.values import nan_to_null
from playgauge.operators.rows import (
    collect_bounded,
    first_row_per_key,
    create_literal_df,
    top_n_per_key,
)
from playgauge.sources.schemas import EVENT_FIELDS, EXAMPLE_KEY, LABEL, TIME_ORDER

MAX_CLASSES = 1_000


def first_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate repeated and regraded labels, keeping the first delivered row for each assessment."""
    return first_row_per_key(labels, EXAMPLE_KEY, ["seq"])


def select_worst_labels(labels: DataFrame) -> DataFrame:
    """Select the lowest label for each installation and title, keeping the first delivered on ties."""
    return first_row_per_key(labels, ["installation_id", "title"], [LABEL, "seq"])


def find_attempts(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the assessment attempt events with a ``correct`` flag.

    The payload is replaced by its digest, which is enough to deduplicate re-sent attempts.
    """
    attempt_codes = rules.select("title", col("attempt_code").alias("event_code"))
    return events.join(attempt_codes, ["title", "event_code"]).withColumns(
        {
            "correct": is_json_field_true(col("event_data"), "correct"),
            "event_data": payload_digest(),
        }
    )


def grade_attempts(attempts: DataFrame) -> DataFrame:
    """Compute one label per attempted session and title, deduplicating attempts that differ only in ``seq``.

    The outcome is 3 if solved on the first attempt, 2 on the second, 1 on a later one and 0 if never solved.
    """
    deduplicated = attempts.groupBy(*EVENT_FIELDS, "correct").agg(
        F.min("seq").alias("seq")
    )
    is_correct = col("correct")
    sort_key = struct(*TIME_ORDER)
    totals = deduplicated.groupBy(*EXAMPLE_KEY).agg(
        count_if(is_correct).cast("int").alias("num_correct"),
        count_if(~is_correct).cast("int").alias("num_incorrect"),
        avg(is_correct.cast("double")).alias("accuracy"),
        min_by(is_correct, sort_key).alias("first_correct"),
    )
    first_two_results = (
        top_n_per_key(deduplicated, EXAMPLE_KEY, TIME_ORDER, 2)
        .groupBy(*EXAMPLE_KEY)
        .agg(bool_or(is_correct).alias("solved_within_two"))
    )
    outcome = (
        when(col("first_correct"), 3)
        .when(col("solved_within_two"), 2)
        .when(col("num_correct") > 0, 1)
        .otherwise(0)
    )
    return (
        totals.join(first_two_results, EXAMPLE_KEY)
        .withColumn(LABEL, outcome)
        .drop("first_correct", "solved_within_two")
    )


def derive_labels(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive labels from the attempts in the event log."""
    return grade_attempts(find_attempts(events, rules))


def audit_labels(labels: DataFrame, derived: DataFrame) -> DataFrame:
    """Reconcile delivered and derived labels as ``match``, ``differs``, ``label_only`` or ``log_only``."""
    result = struct("num_correct", "num_incorrect", LABEL)
    delivered = labels.groupBy(*EXAMPLE_KEY).agg(
        F.count("*").alias("label_rows"), min_by(result, "seq").alias("given")
    )
    delivered_result = col("given")
    derived_result = col("found")
    status = (
        when(derived_result.isNull(), "label_only")
        .when(delivered_result.isNull(), "log_only")
        .when(delivered_result == derived_result, "match")
        .otherwise("differs")
    )
    return delivered.join(
        derived.select(*EXAMPLE_KEY, result.alias("found")), EXAMPLE_KEY, "full"
    ).select(
        *EXAMPLE_KEY,
        coalesce("label_rows", lit(0)).alias("label_rows"),
        delivered_result[LABEL].alias("given_group"),
        derived_result[LABEL].alias("derived_group"),
        status.alias("status"),
    )


def compute_label_means(labels: DataFrame) -> DataFrame:
    """Compute each title's mean attempt counts, accuracy and outcome over all its label rows."""
    return labels.groupBy("title").agg(
        F.count("*").alias("label_rows"),
        avg("num_correct").alias("mean_correct"),
        avg("num_incorrect").alias("mean_incorrect"),
        avg(nan_to_null(col("accuracy"))).alias("mean_accuracy"),
        avg(LABEL).alias("mean_group"),
    )


def count_rows_by_class(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Return the row count of each observed class, in ascending class order."""
    counts = df.groupBy(col(label).cast("int")).count()
    return dict(sorted(collect_bounded(counts, MAX_CLASSES, f"classes in {label}")))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row per class with its balanced ``weight``, n / (K * ``class_rows``)."""
    counts = count_rows_by_class(df, label)
    weights = [
        (class_id, count, sum(counts.values()) / (len(counts) * count))
        for class_id, count in counts.items()
    ]
    return create_literal_df(
        df.sparkSession, weights, f"{label} int, class_rows bigint, weight double"
    )


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the ``class_rows`` and ``weight`` of each row's class."""
    return df.join(broadcast(class_weights(df, label)), label)
