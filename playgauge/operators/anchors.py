"""Find the anchor (start event) of each labelled assessment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, lit, struct

from playgauge.operators.labels import first_labels
from playgauge.sources.schemas import (
    EXAMPLE_KEY,
    OUTCOME_COLUMNS,
    SESSION_KEY,
    TIME_ORDER,
)


def flag_start_markers(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add an ``is_marker`` column indicating whether ``event_id`` is the start event of any assessment."""
    markers_df = rules.select(
        col("start_event_id").alias("event_id"), lit(True).alias("is_marker")
    )
    return df.join(markers_df.distinct(), "event_id", "left").fillna(
        {"is_marker": False}
    )


def get_start_markers(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return assessment start events with only the columns needed by :func:`join_labels_to_anchors`."""
    markers_df = events.join(
        rules, events["event_id"] == rules["start_event_id"], "left_semi"
    )
    return markers_df.select(*SESSION_KEY, *TIME_ORDER, "event_id")


def join_labels_to_anchors(
    events: DataFrame, labels: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return deduplicated labels with their outcome and their anchor's ``client_time`` and ``seq`` (null if unmatched).

    The anchor is the session's latest start marker for the label's title, so a restart supersedes earlier starts.
    A title without a rule matches the start marker of any assessment.
    """
    # The collected list is bounded: at most one entry per rule, regardless of the session's event count.
    session_starts_df = (
        get_start_markers(events, rules)
        .groupBy(*SESSION_KEY, "event_id")
        .agg(F.max(struct(*TIME_ORDER, "event_id")).alias("start"))
        .groupBy(*SESSION_KEY)
        .agg(collect_list("start").alias("starts"))
    )
    start_event_id = col("start_event_id")
    anchor = array_max(
        F.filter(
            "starts",
            lambda start: start_event_id.isNull()
            | (start["event_id"] == start_event_id),
        )
    )
    return (
        first_labels(labels)
        .join(rules.select("title", "start_event_id"), "title", "left")
        .join(session_starts_df, SESSION_KEY, "left")
        .select(
            *EXAMPLE_KEY,
            *OUTCOME_COLUMNS,
            *[anchor[name].alias(name) for name in TIME_ORDER],
        )
    )


def find_anchors(events: DataFrame, labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows of :func:`join_labels_to_anchors` that have an anchor, one per training example."""
    return join_labels_to_anchors(events, labels, rules).filter(col("seq").isNotNull())
