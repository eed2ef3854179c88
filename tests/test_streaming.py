"""Tests for streaming tables across stops and restarts. Final contents are covered by the reference SQL tests."""

import threading
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date
from playgauge.jobs.refresh import IncrementalFeatureTable
from playgauge.operators import resuming
from playgauge.plans import features
from playgauge.sources import ledger
from tests.support import assert_same_rows, run_sql


def run_stream_until_crash(monkeypatch, stream, output, after_commit):
    """Run the stream and inject a failure just before or just after its second batch commits."""
    write_marker = ledger.write_bytes

    def write_with_injected_failure(spark, path):
        if after_commit or not path.endswith("batch-1"):
            write_marker(spark, path)
        if path.endswith("batch-1"):
            raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(ledger, "write_bytes", write_with_injected_failure)
        stream.catch_up(output)


def test_refresh_rebuilds_only_affected_installations_and_is_idempotent(
    awkward, tmp_path
):
    events_df = awkward["train_events"]
    labels_df = awkward["train_labels"]
    is_late = (col("installation_id") == "u2") & (col("seq") % 2 == 0)
    store = IncrementalFeatureTable(
        str(tmp_path), awkward["assessment_rules"], awkward["media_catalog"]
    )
    store.apply("first", events_df.filter(~is_late), labels_df)
    for _ in range(2):
        store.apply("late", events_df.filter(is_late), labels_df.limit(0))
    assert store.applied_batches() == ["first", "late"]
    rewritten_df = awkward.spark.read.parquet(
        f"{ledger.Ledger(awkward.spark, str(tmp_path)).latest()}/features"
    )
    assert {row["installation_id"] for row in rewritten_df.collect()} == {"u2"}
    assert_same_rows(
        store.table(), run_sql(features.INCREMENTAL_FEATURE_REFRESH_SQL, awkward.folder)
    )


def test_refresh_resumes_from_daily_state_with_sliced_histories(awkward, tmp_path):
    events_df = awkward["train_events"]
    labels_df = awkward["train_labels"]
    client_time = col("client_time")
    cutoff = lit(
        str(events_df.orderBy(client_time).offset(300).first()["client_time"])
    ).cast("timestamp_ntz")
    store = IncrementalFeatureTable(
        str(tmp_path), awkward["assessment_rules"], awkward["media_catalog"]
    )
    store.apply("early", events_df.filter(client_time < cutoff), labels_df)
    store.apply(
        "later",
        events_df.filter(client_time >= cutoff),
        labels_df.limit(0),
        slice_rows=10,
    )
    assert_same_rows(
        store.table(), run_sql(features.INCREMENTAL_FEATURE_REFRESH_SQL, awkward.folder)
    )


def test_refresh_of_busiest_installation_replays_only_recent_days_and_reads_one_bucket(
    sample, tmp_path, monkeypatch
):
    events_df = sample["train_events"]
    labels_df = sample["train_labels"]
    busiest_id, event_count, latest_time = (
        events_df.groupBy("installation_id")
        .agg(count("*").alias("n"), F.max("client_time"))
        .orderBy("n")
        .tail(1)[0]
    )
    is_new = (col("installation_id") == busiest_id) & (
        col("client_time") > str(latest_time - timedelta(days=2))
    )
    store = IncrementalFeatureTable(
        str(tmp_path), sample["assessment_rules"], sample["media_catalog"]
    )
    store.apply("history", events_df.filter(~is_new), labels_df)

    read_dfs = []
    replay_counts = []
    original_read = ledger._read
    original_segments = resuming.Segments
    monkeypatch.setattr(
        ledger,
        "_read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    monkeypatch.setattr(
        resuming,
        "Segments",
        lambda df, *args: replay_counts.append(df.count())
        or original_segments(df, *args),
    )
    store.apply("new", events_df.filter(is_new), labels_df.limit(0))
    assert (
        len({path.split("/")[-2] for df in read_dfs for path in df.inputFiles()}) == 1
    )
    # The refresh replays the days with new events, plus the last active day before them.
    event_days = (
        events_df.filter(col("installation_id") == busiest_id)
        .select(to_date("client_time"), is_new)
        .collect()
    )
    first_changed_day = min(day for day, is_new_event in event_days if is_new_event)
    previous_active_day = max(day for day, _ in event_days if day < first_changed_day)
    assert (
        replay_counts == [sum(day >= previous_active_day for day, _ in event_days)]
        and replay_counts[0] <= event_count / 2
    )
    assert_same_rows(
        store.table(), run_sql(features.INCREMENTAL_FEATURE_REFRESH_SQL, sample.folder)
    )
