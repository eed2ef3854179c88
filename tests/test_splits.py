import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from playgauge.operators import splits
from playgauge.operators.rows import collect_bounded, assign_row_numbers
from playgauge.plans.splits import holdout_split, row_folds, sample_events, user_folds
from playgauge.sources.schemas import EXAMPLE_KEY


def is_within_binomial_tolerance(count, trials, probability):
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_user_folds_are_grouped_by_installation(spark, larger_sample):
    folds_pdf = user_folds(spark, larger_sample.folder).toPandas()
    users_pdf = folds_pdf.drop(columns="seq").drop_duplicates()
    assert (
        len(folds_pdf) == larger_sample["train_labels"].count()
        and users_pdf["installation_id"].is_unique
    )
    assert all(
        is_within_binomial_tolerance(
            (users_pdf["bucket"] == bucket).sum(), len(users_pdf), 0.1
        )
        for bucket in range(10)
    )
    assert is_within_binomial_tolerance(
        users_pdf["holdout"].sum(), len(users_pdf), 0.05
    )
    assert users_pdf["validation_fold"].equals(
        users_pdf["bucket"].where(users_pdf["bucket"] < 5)
    )


def test_user_folds_reject_more_folds_than_buckets(sample):
    with pytest.raises(ValueError, match="folds cannot"):
        splits.with_user_folds(sample["train_labels"], folds=5, validation_share=0.25)


def test_plain_folds_are_contiguous_and_stratified_folds_are_balanced(
    spark, larger_sample
):
    folds_pdf = (
        row_folds(spark, larger_sample.folder).toPandas().sort_values(EXAMPLE_KEY)
    )
    size, remainder = divmod(len(folds_pdf), 10)
    assert folds_pdf["plain_fold"].tolist() == [
        fold for fold in range(10) for _ in range(size + (fold < remainder))
    ]
    for group in [
        folds_pdf,
        *(stratum for _, stratum in folds_pdf.groupby("accuracy_group")),
    ]:
        sizes = [(group["stratified_fold"] == fold).sum() for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_fewer_rows_than_folds(spark):
    assert sorted(splits.with_plain_folds(spark.range(3), ["id"]).collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, row_count = assign_row_numbers(
        session.range(5000), [desc("id")], "number"
    )
    assert row_count == 5000 and len(numbered_df.inputFiles()) > 1
    assert numbered_df.where("number <> 4999 - id").isEmpty()


def test_holdouts_have_exact_sizes_and_are_independent(spark, larger_sample):
    splits_pdf = holdout_split(spark, larger_sample.folder).toPandas()
    n = len(splits_pdf)
    assert splits_pdf[["holdout_25", "holdout_5", "dev"]].sum().tolist() == [
        -(-n // 4),
        -(-n // 20),
        n // 10,
    ]
    assert is_within_binomial_tolerance(
        (splits_pdf["holdout_25"] & splits_pdf["dev"]).sum(), n, 0.025
    )


def test_sampling_is_independent_of_row_order_and_search_depth(spark, monkeypatch):
    def collect_sample(df, seed=0):
        return sorted(splits.sample_rows(df, ["id"], 777, seed).collect())

    expected = collect_sample(spark.range(50_000))
    monkeypatch.setattr(splits, "_SORTABLE_ROWS", 1)
    assert len(expected) == 777
    assert (
        collect_sample(spark.range(50_000).repartition(3))
        == expected
        != collect_sample(spark.range(50_000), seed=1)
    )


@pytest.mark.parametrize(
    ("rows", "size", "expected"), [(0, 5, 0), (3, 5, 3), (3, 0, 0), (3, 1, 1)]
)
def test_sampling_handles_empty_and_small_inputs(spark, rows, size, expected):
    assert splits.sample_rows(spark.range(rows), ["id"], size).count() == expected


def test_sampled_events_are_unchanged_and_uniform(spark, larger_sample):
    events = larger_sample["train_events"].collect()
    sampled = sample_events(spark, larger_sample.folder).collect()
    assert len(set(sampled)) == len(sampled) == 1000 and set(sampled) <= set(events)
    ((busiest_id, event_count),) = Counter(
        row["installation_id"] for row in events
    ).most_common(1)
    assert is_within_binomial_tolerance(
        sum(row["installation_id"] == busiest_id for row in sampled),
        1000,
        event_count / len(events),
    )
    median_seq = sorted(row["seq"] for row in events)[len(events) // 2]
    assert is_within_binomial_tolerance(
        sum(row["seq"] < median_seq for row in sampled), 1000, 0.5
    )


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
