"""Jobs that validate, clean and prepare the inputs before features are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from playgauge.jobs.reports import write_report
from playgauge.operators.labels import class_weights
from playgauge.operators.payloads import parse_payload_fields
from playgauge.operators.rows import create_literal_df, union_with_source
from playgauge.operators.timeline import (
    count_assessed_events,
    filter_assessed_installations,
)
from playgauge.operators.validation import (
    EVENT_CHECKS,
    LABEL_CHECKS,
    validate_events,
    validate_labels,
    summarize_installations,
)
from playgauge.session import run_concurrently
from playgauge.sources.folders import scratch_tables
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import LABEL
from playgauge.sources.tables import Tables


def validate_inputs(tables: Tables, output: str) -> DataFrame:
    """Write every failing row to ``findings`` and return one summary row per table and check.

    A missing or mistyped column fails the job before any row is read.
    """
    event_tables = ["train_events", "test_events"]
    tables.check_schemas(
        *event_tables,
        "train_labels",
        "assessment_rules",
        "media_catalog",
        "event_specs",
    )
    with Ledger(tables.spark, output).commit() as run, scratch_tables(
        tables.spark
    ) as materializer:

        def validate_event_table(name: str) -> tuple[DataFrame, DataFrame, int]:
            installations = materializer(summarize_installations(tables[name]))
            failures = validate_events(
                tables[name],
                installations,
                tables["media_catalog"],
                tables["event_specs"],
                materializer,
            )
            return (
                failures,
                installations,
                installations.agg(F.sum("rows")).first()[0] or 0,
            )

        event_failures, (train_installations, _), event_counts = zip(
            *run_concurrently(tables.spark, validate_event_table, event_tables),
            strict=True,
        )
        label_failures = validate_labels(
            tables["train_labels"],
            tables["train_events"],
            train_installations,
            tables["assessment_rules"],
        )
        failures_by_table = dict(
            zip(event_tables, event_failures, strict=True), train_labels=label_failures
        )
        findings = run.write(
            "findings", union_with_source(failures_by_table, "table_name")
        )

    row_counts = dict(
        zip(event_tables, event_counts, strict=True),
        train_labels=tables["train_labels"].count(),
    )
    key_cols = ["table_name", "check_name"]
    checks = dict(dict.fromkeys(event_tables, EVENT_CHECKS), train_labels=LABEL_CHECKS)
    checked_counts = create_literal_df(
        tables.spark,
        [
            (table, check, row_counts[table])
            for table in checks
            for check in checks[table]
        ],
        "table_name string, check_name string, checked_rows bigint",
    )
    failure_counts = findings.groupBy(*key_cols).agg(
        count("*").alias("failed_rows"), F.min("seq").alias("first_seq")
    )
    return checked_counts.join(failure_counts, key_cols, "left").fillna(
        {"failed_rows": 0}
    )


def clean_event_logs(tables: Tables, output: str) -> DataFrame:
    """Drop installations that never started an assessment from both event logs, and report the row counts."""
    logs = tables.logs()
    row_counts = union_with_source(
        {name: count_assessed_events(log) for name, log in logs.items()}, "dataset"
    ).collect()
    with Ledger(tables.spark, output).commit() as run:
        write_report(
            tables.spark, run.folder, {"logs": [row.asDict() for row in row_counts]}
        )
    return union_with_source(
        {name: filter_assessed_installations(log) for name, log in logs.items()},
        "dataset",
    )


def add_class_weights(labels: DataFrame, output: str) -> DataFrame:
    """Add balanced class weights to the labels and write the per-class weights to ``class_weights``."""
    weights = class_weights(labels)
    with Ledger(labels.sparkSession, output).commit() as run:
        run.write("class_weights", weights)
    return labels.join(broadcast(weights), LABEL)


def extract_payloads(events: DataFrame, output: str) -> DataFrame:
    """Parse every payload once and return the typed fields; malformed payloads are written to ``quarantine``."""
    is_valid = col("unreadable").isNull()
    with Ledger(events.sparkSession, output).commit() as run:
        # Keep valid and malformed rows in one table: a partitioned write would make every task sort full-width rows.
        parsed = run.write("parsed", parse_payload_fields(events))
        run.write(
            "quarantine",
            parsed.filter(~is_valid).selectExpr(
                "seq", "event_id", "unreadable AS event_data"
            ),
        )
    return parsed.filter(is_valid).drop("unreadable")
