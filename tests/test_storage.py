"""Tests for the commit log and scratch storage."""

from types import SimpleNamespace

import pytest

from playgauge.operators.rows import create_literal_df, with_prefix_sum
from playgauge.sources.folders import (
    get_checkpoint_dir,
    list_names,
    materialize,
    releasing_scratch,
)
from playgauge.sources.ledger import Ledger
from tests.support import stages_of


def test_uncommitted_output_of_interrupted_run_is_ignored(spark, tmp_path):
    commit_log = Ledger(spark, str(tmp_path))

    def upsert(commit, *records):
        commit.upsert(
            "table", create_literal_df(spark, records, "key string, value int"), ["key"]
        )

    with commit_log.commit("first") as commit:
        upsert(commit, ("a", 1), ("b", 1))
    with pytest.raises(KeyboardInterrupt), commit_log.commit("second") as commit:
        upsert(commit, ("a", 99), ("z", 99))
        raise KeyboardInterrupt
    with commit_log.commit("second") as commit:
        upsert(commit, ("a", 2))
    assert commit_log.names() == ["first", "second"]
    assert dict(commit_log.upserted("table", ["key"]).collect()) == {"a": 2, "b": 1}


def test_compaction_preserves_table_contents_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playgauge.sources.ledger._MERGE_EVERY", 2)
    commit_log = Ledger(spark, str(tmp_path))
    for batch_id in range(7):
        batch_df = create_literal_df(
            spark, [(batch_id % 5, batch_id)], "key int, value int"
        )
        with commit_log.commit() as commit:
            _, log_df = commit.append("log", batch_df)
            commit.upsert("latest", batch_df, ["key"])
        assert sorted(value for _, value in log_df.collect()) == list(
            range(batch_id + 1)
        )
    assert len({path.rpartition("/")[0] for path in log_df.inputFiles()}) == 3
    assert dict(commit_log.upserted("latest", ["key"]).collect()) == {
        0: 5,
        1: 6,
        2: 2,
        3: 3,
        4: 4,
    }


def test_installation_state_reads_are_pruned_to_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playgauge.sources.ledger._MERGE_EVERY", 2)
    commit_log = Ledger(spark, str(tmp_path))
    installations_df = spark.range(200).selectExpr("string(id) AS installation_id")
    for batch_df in (
        installations_df,
        *[
            installations_df.filter(f"installation_id = '{installation_id}'")
            for installation_id in (7, 8)
        ],
    ):
        with commit_log.commit() as commit:
            _, state_df = commit.touching(batch_df).append("state", batch_df)
    assert (
        len({path.split("/")[-2] for path in state_df.inputFiles()}) == 1
        and state_df.count() < 30
    )
    assert state_df.filter("installation_id = '8'").count() == 2


def test_prefix_sum_spans_range_partitions_and_scratch_tables_are_cleaned_up(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with releasing_scratch(session):
        prefix_sum_df, total = with_prefix_sum(
            session.range(100).repartition(3), ["id"], "id"
        )
        assert total == 4950 and sorted(prefix_sum_df.collect()) == [
            (n, n * (n - 1) // 2) for n in range(100)
        ]
        scratch_dir = prefix_sum_df.inputFiles()[0].rpartition("/")[0]
    assert list_names(session, scratch_dir) == []


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_listing_all_state_buckets_does_not_trigger_spark_job(spark, tmp_path):
    commit_log = Ledger(spark, str(tmp_path))
    installations_df = spark.range(200).selectExpr("string(id) AS installation_id")
    for _ in range(3):
        with commit_log.commit() as commit:
            commit.add_by_installation("state", installations_df)
    state = commit.touching(installations_df)
    with stages_of(spark) as stages:
        state_df = state.whole("state", installations_df)
    assert stages == [] and sorted(state_df.collect()) == sorted(
        installations_df.collect() * 3
    )
