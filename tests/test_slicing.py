"""Tests that slicing skewed keys bounds task size without changing results."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from playgauge.functions.features import COUNTS_COL
from playgauge.jobs.features import find_training_anchors
from playgauge.operators import timeline
from playgauge.operators.custom import BatchedHistoryFunction, apply_to_histories
from playgauge.operators.history import AnchorHistories
from playgauge.operators.rhythm import RHYTHM_SCHEMA, play_rhythm
from playgauge.operators.rows import skew_join
from playgauge.operators.slicing import SLICE, RunningAggregate, SlicePartitioner
from playgauge.plans import events, features, labels
from playgauge.sources.schemas import EXAMPLE_KEY, TIME_ORDER
from tests.support import assert_same_rows, run_sql


def test_slices_are_bounded_and_contiguous_with_identical_timestamps(spark):
    events_df = spark.range(60_000).select(
        col("id").alias("seq"),
        when(col("id") % 3 == 0, "cloned")
        .otherwise((col("id") % 1000).cast("string"))
        .alias("installation_id"),
        lit(datetime(2024, 1, 1)).cast("timestamp_ntz").alias("client_time"),
    )
    sliced_df = SlicePartitioner(events_df, slice_rows=1000).assign(events_df)
    slice_stats_df = sliced_df.groupBy("installation_id", SLICE).agg(
        count("*").alias("n"), F.min("seq"), F.max("seq")
    )
    hot_key_slices = sorted(
        slice_stats_df.filter("installation_id = 'cloned'").collect()
    )
    assert len(hot_key_slices) > 10 and max(row["n"] for row in hot_key_slices) < 2000
    assert all(
        prev["max(seq)"] < curr["min(seq)"]
        for prev, curr in zip(hot_key_slices, hot_key_slices[1:], strict=False)
    )
    assert slice_stats_df.filter(
        f"installation_id <> 'cloned' AND {SLICE} > 0"
    ).isEmpty()


@pytest.mark.parametrize(
    ("within", "backwards"), [([], False), (["game_session"], True)]
)
def test_running_aggregates_match_unsliced_window(awkward, within, backwards):
    events_df = awkward["train_events"]
    value = col("game_time")
    order = [desc(name) if backwards else name for name in TIME_ORDER]
    window = Window.partitionBy("installation_id", *within).orderBy(*order)
    builtin_aggs = {
        "sum": F.sum(value),
        "max": F.max(value),
        "first": first(value, True),
        "last": last(value, True),
    }
    cases = [
        (f"{kind}_{exclude_current}", kind, exclude_current)
        for kind in builtin_aggs
        for exclude_current in (False, True)
    ]

    partitioner = SlicePartitioner(events_df, slice_rows=7)
    aggregates = {
        name: RunningAggregate(kind, value, exclude_current)
        for name, kind, exclude_current in cases
    }
    result_df = partitioner.running(
        partitioner.assign(events_df), aggregates, within=within, backwards=backwards
    )
    expected_cols = [
        builtin_aggs[kind]
        .over(window.rowsBetween(Window.unboundedPreceding, -exclude_current))
        .alias(name)
        for name, kind, exclude_current in cases
    ]
    assert partitioner.is_split
    assert_same_rows(
        result_df.select("seq", *aggregates), events_df.select("seq", *expected_cols)
    )


@pytest.fixture(scope="module")
def histories(awkward):
    return AnchorHistories(
        awkward["train_events"], find_training_anchors(awkward), slice_rows=9
    )


def test_sliced_point_in_time_features(awkward, histories):
    features_df = histories.features(
        awkward["assessment_rules"], awkward["media_catalog"]
    )
    counts_df = features_df.select(
        *EXAMPLE_KEY, explode(COUNTS_COL).alias("name", "value")
    )
    assert_same_rows(
        features_df.drop(COUNTS_COL),
        run_sql(features.ASSESSMENT_FEATURES_SQL, awkward.folder),
    )
    assert_same_rows(counts_df, run_sql(features.HISTORY_COUNTS_SQL, awkward.folder))


def test_sliced_counts_and_vocabulary(awkward, histories):
    rules_df = awkward["assessment_rules"]
    expected = run_sql(features.HISTORY_COUNTS_SQL, awkward.folder)
    assert_same_rows(histories.counts(rules_df), expected)
    assert {name for (name,) in histories.count_names(rules_df).collect()} == set(
        expected["name"].to_pylist()
    )


def test_sliced_history_sizes(awkward, histories):
    columns = [*EXAMPLE_KEY, "history_events", "later_events"]
    expected = run_sql(features.ASSESSMENT_ANCHORS_SQL, awkward.folder)
    assert_same_rows(histories.sizes().select(*columns), expected.select(columns))


def test_sliced_next_anchors(awkward, histories):
    expected = run_sql(features.EVENT_NEXT_ASSESSMENT_SQL, awkward.folder)
    assert_same_rows(histories.next_anchors().select(*expected.column_names), expected)


def test_sliced_joins(awkward):
    events_df = awkward["train_events"]
    reference_sql = f"SELECT * EXCLUDE (dataset) FROM ({events.ASSESSED_INSTALLATION_EVENTS_SQL}) WHERE dataset = 'train'"
    assert_same_rows(
        timeline.filter_assessed_installations(events_df, slice_rows=5),
        run_sql(reference_sql, awkward.folder),
    )
    joined_df = timeline.join_labels_to_last_events(
        events_df, awkward["train_labels"], slice_rows=5
    )
    assert_same_rows(joined_df, run_sql(labels.LAST_EVENT_LABELS_SQL, awkward.folder))


def test_piecewise_history_function_covers_full_history_across_slices(awkward):
    result_df = apply_to_histories(
        awkward["train_events"], play_rhythm, RHYTHM_SCHEMA, slice_rows=2
    )
    assert_same_rows(
        result_df,
        run_sql(features.CUSTOM_HISTORY_FEATURE_SQL, awkward.folder).drop(
            ["log_event_rows"]
        ),
    )


def test_plain_history_function_receives_ordered_rows(awkward):
    def get_last_seq(installation_id, history):
        return {"echo": installation_id, "last_seq": history["seq"].iloc[-1]}

    events_df = awkward["train_events"]
    schema = "echo string, last_seq bigint"
    last_seq = max_by("seq", struct(*TIME_ORDER)).alias("last_seq")
    expected_df = events_df.groupBy(
        "installation_id", col("installation_id").alias("echo")
    ).agg(last_seq)
    assert_same_rows(apply_to_histories(events_df, get_last_seq, schema), expected_df)


def test_large_history_is_fully_processed_in_one_batch_or_bounded_batches(spark):
    def summarize_batches(_installation_id, batches):
        batch_stats = [(len(batch), batch["seq"].iloc[0]) for batch in batches]
        return {
            "rows": sum(size for size, _ in batch_stats),
            "largest": max(batch_stats)[0],
            "ordered": batch_stats == sorted(batch_stats, key=lambda stats: stats[1]),
        }

    events_df = spark.range(1_500_000).selectExpr(
        "-id AS seq",
        "'cloned' AS installation_id",
        "TIMESTAMP_NTZ '2024-01-01' AS client_time",
    )
    schema = "rows bigint, largest bigint, ordered boolean"
    batched_fn = BatchedHistoryFunction(summarize_batches)
    assert apply_to_histories(events_df, batched_fn.__call__, schema).collect() == [
        ("cloned", 1_500_000, 1_500_000, True)
    ]
    assert apply_to_histories(events_df, batched_fn, schema).collect() == [
        ("cloned", 1_500_000, 10_000, True)
    ]


def test_hot_join_key_is_spread_across_partitions_after_shuffle_join(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    events_df = session.range(0, 80_000, 1, 8).selectExpr(
        "id AS seq",
        "IF(id % 10 > 0, -1, id % 999) AS installation_id",
        "TIMESTAMP_NTZ '2024-01-01' AS client_time",
    )
    keys_df = events_df.select("installation_id").distinct()

    def get_max_partition_size(df):
        sizes = (
            df.groupBy(spark_partition_id()).agg(count("*"), F.max("total")).collect()
        )
        return max(size for _, size, _ in sizes)

    salted_sum = F.sum("seq").over(
        Window.partitionBy("installation_id", col("seq") % 50)
    )
    joined_df = skew_join(events_df, keys_df, ["installation_id"], "left_semi")
    assert get_max_partition_size(joined_df.withColumn("total", col("seq"))) < 25_000
    assert get_max_partition_size(joined_df.withColumn("total", salted_sum)) < 25_000
    partitioner = SlicePartitioner(events_df, slice_rows=1000)
    aggregates = {"total": RunningAggregate("sum", col("seq"))}
    assert (
        get_max_partition_size(
            partitioner.running(
                partitioner.assign(events_df.repartition("installation_id")), aggregates
            )
        )
        < 25_000
    )
