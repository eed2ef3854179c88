"""Data quality checks for rows that would break or distort features. Failures are ``(check_name, seq)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from playgauge.functions.events import is_assessment_title, is_clip, payload_digest
from playgauge.operators.anchors import find_anchors
from playgauge.operators.rows import skew_join
from playgauge.operators.timeline import with_clip_length
from playgauge.sources.folders import Materializer
from playgauge.sources.schemas import EVENT_FIELDS, EXAMPLE_KEY

EVENT_CHECKS = (
    "resent",
    "unlisted_clip",
    "unknown_event_type",
    "null_counter",
    "no_assessment",
)
LABEL_CHECKS = ("repeated", "unknown_title", "no_events", "no_anchor")


def summarize_installations(events: DataFrame) -> DataFrame:
    """Return each installation's event count (``rows``) and whether it has an assessment event (``assessed``)."""
    assessed = bool_or(is_assessment_title(col("title"))).alias("assessed")
    return events.groupBy("installation_id").agg(count("*").alias("rows"), assessed)


def _flag_unmatched(df: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true for rows with no match in ``lookup``. The lookup rows must be distinct."""
    return skew_join(
        df, lookup.withColumn(flag_col, lit(False)), lookup.columns, "left"
    ).fillna({flag_col: True})


def _flag_duplicates(df: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true when a row with a lower ``seq`` has the same non-null ``identity``."""
    first_seqs = (
        df.dropna(subset="identity")
        .groupBy("identity")
        .agg(F.min("seq").alias("seq"))
        .select("seq")
    )
    # Join on the unique seq to avoid skew from heavily duplicated rows.
    flagged = _flag_unmatched(df, first_seqs, flag_col)
    return flagged.withColumn(flag_col, col(flag_col) & col("identity").isNotNull())


def _unpivot_failed_checks(df: DataFrame, checks: Sequence[str]) -> DataFrame:
    return (
        df.unpivot("seq", list(checks), "check_name", "failed")
        .filter("failed")
        .select("check_name", "seq")
    )


def validate_events(
    events: DataFrame,
    installations: DataFrame,
    catalog: DataFrame,
    specs: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Run all ``EVENT_CHECKS`` on a single projection of the log and return the failures.

    Only events whose non-payload columns repeat can be duplicates, so only those are compared in full.
    """
    non_payload_cols = [name for name in EVENT_FIELDS if name != "event_data"]
    hashed = events.withColumns(
        {"likeness": xxhash64(*non_payload_cols), "event_data": payload_digest()}
    )
    duplicate_hashes = materialize(
        hashed.groupBy("likeness").count().filter(col("count") > 1).drop("count")
    )
    df = _flag_unmatched(
        with_clip_length(hashed, catalog),
        specs.select("event_id"),
        "unknown_event_type",
    )
    df = df.withColumns(
        {
            "unlisted_clip": is_clip() & col("clip_length").isNull(),
            "null_counter": col("event_count").isNull() | col("game_time").isNull(),
            "identity": struct(*EVENT_FIELDS),
        }
    )
    df = _flag_unmatched(
        df, installations.filter("assessed").select("installation_id"), "no_assessment"
    )
    df = _flag_unmatched(df, duplicate_hashes, "single").withColumn(
        "identity", when(~col("single"), col("identity"))
    )
    flag_cols = EVENT_CHECKS[1:]
    candidates = materialize(
        df.filter(greatest(~col("single"), *flag_cols)).select(
            "seq", "identity", *flag_cols
        )
    )
    return _unpivot_failed_checks(_flag_duplicates(candidates, "resent"), EVENT_CHECKS)


def validate_labels(
    labels: DataFrame, events: DataFrame, installations: DataFrame, rules: DataFrame
) -> DataFrame:
    """Run all ``LABEL_CHECKS`` and return the failures."""
    df = _flag_duplicates(
        labels.withColumn("identity", struct(*EXAMPLE_KEY)), "repeated"
    )
    df = _flag_unmatched(df, rules.select("title"), "unknown_title")
    df = _flag_unmatched(df, installations.select("installation_id"), "no_events")
    df = _flag_unmatched(
        df, find_anchors(events, labels, rules).select(*EXAMPLE_KEY), "no_anchor"
    )
    return _unpivot_failed_checks(df, LABEL_CHECKS)
