"""Incrementally refresh the training features as batches of events and labels arrive."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playgauge.functions.features import SCALAR_FEATURES
from playgauge.operators.anchors import find_anchors, get_start_markers
from playgauge.operators.resuming import (
    DAILY_KEY,
    DAILY_SCHEMA,
    update_totals_incrementally,
)
from playgauge.operators.rows import skew_join
from playgauge.session import run_concurrently
from playgauge.sources.folders import releasing_scratch
from playgauge.sources.ledger import CommitEntry, Ledger
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL
from playgauge.sources.tables import Tables

_INSTALLATION_KEY = ["installation_id"]


class IncrementalFeatureTable:
    """A persisted feature table, stored with its source events, labels and daily summaries."""

    def __init__(self, output: str, rules: DataFrame, catalog: DataFrame):
        self._ledger = Ledger(rules.sparkSession, output)
        self._rules, self._catalog = rules, catalog

    def applied_batches(self) -> list[str]:
        return self._ledger.names()

    def table(self) -> DataFrame:
        return self._ledger.upserted("features", EXAMPLE_KEY)

    def apply(
        self,
        batch_id: str,
        events: DataFrame,
        labels: DataFrame,
        slice_rows: int | None = None,
    ) -> None:
        """Apply a batch and recompute the affected installations. Reapplying a ``batch_id`` is a no-op.

        Late-arriving events can fall anywhere in an installation's history, so each affected installation is
        recomputed from its earliest changed day. Earlier days are read from the daily summaries, and earlier
        examples are unchanged. Anchors can move but are never deleted, so rows are only inserted or updated.
        """
        if batch_id in self.applied_batches():
            return
        spark = events.sparkSession
        day = col("client_time").cast("date").alias("day")
        with self._ledger.commit(batch_id) as entry, releasing_scratch(
            spark
        ) as materializer:
            new_events = entry.add_by_installation(
                "events", events.select("*", day).drop("event_data")
            )
            incoming_keys = new_events.select(*_INSTALLATION_KEY, "day").unionByName(
                labels.select(*_INSTALLATION_KEY), True
            )
            affected = materializer(_first_day_per_installation(incoming_keys))
            state = entry.touching(affected)
            appends = [
                ("markers", get_start_markers(new_events, self._rules)),
                ("labels", labels),
            ]
            markers, all_labels = run_concurrently(
                spark,
                lambda args: _filter_by_installations(affected, state.append(*args)[1]),
                appends,
            )
            anchors = materializer(
                find_anchors(markers, all_labels, self._rules).select("*", day)
            )

            newly_labelled = anchors.join(labels, EXAMPLE_KEY, "left_semi").select(
                *_INSTALLATION_KEY, "day"
            )
            first_changed_days = _first_day_per_installation(
                affected.unionByName(newly_labelled)
            ).dropna()
            previous_summaries = state.upserted_before(
                spark, "daily", DAILY_SCHEMA, DAILY_KEY
            )
            totals, summaries = update_totals_incrementally(
                state.whole("events", new_events),
                previous_summaries,
                anchors,
                first_changed_days,
                self._catalog,
                materializer,
                slice_rows,
            )
            features = totals.select(*EXAMPLE_KEY, LABEL, *SCALAR_FEATURES)
            upserts = [
                (state, "daily", summaries, DAILY_KEY),
                (entry, "features", features, EXAMPLE_KEY),
            ]
            run_concurrently(spark, lambda args: CommitEntry.upsert(*args), upserts)


def _first_day_per_installation(df: DataFrame) -> DataFrame:
    return df.groupBy(*_INSTALLATION_KEY).agg(F.min("day").alias("day"))


def _filter_by_installations(installations: DataFrame, df: DataFrame) -> DataFrame:
    return skew_join(df, installations, _INSTALLATION_KEY, "left_semi")


def split_by_seq(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ``seq`` ranges."""
    min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).fillna(0).first()
    bounds = [
        min_seq + (max_seq - min_seq) * i // num_batches
        for i in range(1, num_batches + 1)
    ]
    return [
        df.filter(col("seq").between(start + 1, end))
        for start, end in pairwise([min_seq - 1, *bounds])
    ]


def refresh_in_batches(tables: Tables, output: str, num_batches: int = 3) -> DataFrame:
    """Backfill an incremental feature table from the full inputs; a rerun resumes after the last applied batch."""
    feature_table = IncrementalFeatureTable(
        output, tables["assessment_rules"], tables["media_catalog"]
    )
    batches = zip(
        *(
            split_by_seq(tables[name], num_batches)
            for name in ("train_events", "train_labels")
        ),
        strict=True,
    )
    for batch_number, (events, labels) in enumerate(batches, start=1):
        feature_table.apply(f"backfill-{batch_number}-of-{num_batches}", events, labels)
    return feature_table.table()
