import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from playgauge.jobs.inputs import clean_event_logs, extract_payloads, validate_inputs
from playgauge.jobs.reports import read_report
from playgauge.operators.profiling import estimate_audience, profile_tables
from playgauge.operators.rows import create_literal_df
from playgauge.sources.ledger import Ledger
from playgauge.sources.tables import SchemaMismatchError, Tables
from tests.support import assert_same_rows


def test_audience_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(120_000).select(
        (col("id") % 50_000).cast("string").alias("installation_id"),
        col("id").cast("string").alias("game_session"),
        when(col("id") < 70, "small").when(col("id") < 100_000, "large").alias("world"),
    )
    baseline_df, with_duplicates_df = (
        estimate_audience(df, ["world"])
        for df in (events_df, events_df.union(events_df).repartition(5))
    )
    estimates = {row["value"]: row[2:] for row in baseline_df.collect()}
    assert estimates.pop("small") == (70, 70, 70)
    assert estimates.pop("large") == pytest.approx((99_930, 50_000, 99_930), rel=0.03)
    assert estimates == {"": pytest.approx((120_000, 50_000, 120_000), rel=0.03)}
    assert_same_rows(baseline_df.drop("events"), with_duplicates_df.drop("events"))


def test_validation_writes_every_failing_row(awkward, tmp_path):
    summary = validate_inputs(awkward, str(tmp_path)).collect()
    findings_df = Ledger(awkward.spark, str(tmp_path)).appended("findings")
    assert findings_df.columns == ["table_name", "check_name", "seq"]
    assert findings_df.count() == sum(row["failed_rows"] for row in summary) > 0


def test_schema_mismatch_error_lists_mistyped_and_missing_columns(
    spark, sample, tmp_path
):
    invalid_df = sample["train_labels"].drop("title").withColumn("seq", lit("1"))
    invalid_df.write.parquet(f"{tmp_path}/train_labels.parquet")
    with pytest.raises(
        SchemaMismatchError, match="seq is string, expected bigint.*title is missing"
    ):
        Tables(spark, str(tmp_path)).check_schemas("train_labels")


def test_cleaning_reports_row_counts_before_and_after(awkward, tmp_path):
    cleaned_counts = dict(
        clean_event_logs(awkward, str(tmp_path)).groupBy("dataset").count().collect()
    )
    report = read_report(awkward.spark, Ledger(awkward.spark, str(tmp_path)).latest())
    reported_counts = {
        log["dataset"]: (log["rows_before"], log["rows_after"])
        for log in report["logs"]
    }
    assert reported_counts == {
        "train": (500, cleaned_counts["train"]),
        "test": (200, cleaned_counts["test"]),
    }


def test_only_strict_json_objects_are_flattened(spark, tmp_path):
    # Synthetic payloads that are deliberately invalid.
    invalid_payloads = [
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        '{"a":1},0] x',
        "1",
        "",
    ]
    events_df = create_literal_df(
        spark,
        enumerate([' {"a":1}\n', None, *invalid_payloads]),
        "seq bigint, event_data string",
    )
    fields_df = extract_payloads(
        events_df.withColumn("event_id", lit("e")), str(tmp_path)
    )
    assert fields_df.select("seq", "field", "number_value").collect() == [(0, "a", 1.0)]
    quarantine_df = Ledger(spark, str(tmp_path)).appended("quarantine")
    assert sorted(row["event_data"] for row in quarantine_df.collect()) == sorted(
        invalid_payloads
    )


def test_profiling_repartitions_by_row_count_before_distinct_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr("playgauge.operators.rows._TASK_ROWS", 400)
    df = (
        spark.range(30_000)
        .selectExpr("id", "IF(id % 3 = 0, NULL, repeat('x', id % 50)) AS `a.b`")
        .coalesce(1)
    )
    profile_df = profile_tables({"t": df})
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    num_partitions = max(76, spark.sparkContext.defaultParallelism)
    assert "Aggregate" not in plan.split(f", {num_partitions}), REPARTITION_BY_NUM")[1]
    assert sorted(profile_df.collect()) == [
        ("t", "a.b", 30_000, 10_000, 50),
        ("t", "id", 30_000, 0, 30_000),
    ]
