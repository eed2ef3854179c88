"""Ingest uploaded CSV and ZIP files into an event table and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from playgauge.operators.rows import broadcast_if_small, cached
from playgauge.sources.archives import parse_archives, read_archives
from playgauge.sources.csv_lines import LINE_KEY, parse_lines, read_lines
from playgauge.sources.ledger import CommitEntry, Ledger
from playgauge.sources.schemas import EVENT_FIELDS


class EventStore(Ledger):
    """An output folder holding the append-only ``events`` and ``quarantine`` tables."""

    def events(self) -> DataFrame:
        return self.appended("events")

    def quarantine(self) -> DataFrame:
        return self.appended("quarantine")

    def verdicts(self, key_cols: Sequence[str]) -> DataFrame:
        """Return every ingested line with its ``status`` and, for valid lines, its event fields."""
        valid_lines = self.events().withColumn("status", lit("ok"))
        all_lines = valid_lines.unionByName(self.quarantine(), allowMissingColumns=True)
        return all_lines.select(*key_cols, "status", *EVENT_FIELDS)


def store_parsed(load: CommitEntry, parsed: DataFrame) -> None:
    """Write valid lines to ``events`` and invalid lines, with their raw text and status, to ``quarantine``."""
    is_ok = col("status") == "ok"
    with cached(parsed.withColumn("raw_line", when(~is_ok, col("raw_line")))) as lines:
        load.write("events", lines.filter(is_ok).drop("raw_line", "status"))
        load.write("quarantine", lines.filter(~is_ok).drop(*EVENT_FIELDS))


def ingest_lines(lines: DataFrame, output: str) -> EventStore:
    """Ingest numbered CSV lines, skipping any that have already been ingested."""
    store = EventStore(lines.sparkSession, output)
    lines = lines.dropDuplicates(LINE_KEY)
    if store.latest():
        lines = lines.join(store.verdicts(LINE_KEY), LINE_KEY, "left_anti")
    with store.commit("load") as load:
        store_parsed(load, parse_lines(lines))
    return store


def ingest_archives(archives: DataFrame, output: str) -> EventStore:
    """Ingest ZIP archives of CSV files, skipping any that have already been ingested."""
    store = EventStore(archives.sparkSession, output)
    key_cols = ["archive_name"]
    archive_counts = archives.groupBy(*key_cols).count()
    if store.latest():
        archive_counts = archive_counts.join(
            store.appended("archives"), key_cols, "left_anti"
        )
    with store.commit("load") as load:
        # Detect duplicates by name so that only duplicated archives need to be shuffled.
        new_archives = load.write("archives", archive_counts)
        unique = archives.join(
            broadcast_if_small(new_archives.filter("count = 1")), key_cols, "left_semi"
        )
        duplicates = archives.join(
            broadcast_if_small(new_archives.filter("count > 1")), key_cols, "left_semi"
        )
        store_parsed(
            load, parse_archives(unique.union(duplicates.dropDuplicates(key_cols)))
        )
    return store


def ingest_csv_files(spark: SparkSession, path: str, output: str) -> EventStore:
    """Ingest a CSV event file, or a folder of them."""
    return ingest_lines(read_lines(spark, path), output)


def ingest_zip_files(spark: SparkSession, path: str, output: str) -> EventStore:
    """Ingest a ZIP archive of CSV event files, or a folder of them."""
    return ingest_archives(read_archives(spark, path), output)
