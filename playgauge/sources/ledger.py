"""Atomic output commits, so that an interrupted job can safely be rerun.

Each attempt writes to a new folder and creates a commit marker on success. Readers only read folders
that have a marker, so partial output is never visible and nothing has to be overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playgauge.operators.rows import first_row_per_key
from playgauge.sources.folders import list_names, write_and_read, write_bytes

_COMMIT_MARKER_DIR = "_committed"
_VERSION_COLUMN = "_version"
_COMPACTED_SUFFIX = ".merged"
_MERGE_EVERY = 16
_BUCKET_COLUMN = "installation_bucket"
_NUM_BUCKETS = 16


def _installation_bucket() -> Column:
    return pmod(xxhash64("installation_id"), lit(_NUM_BUCKETS))


@dataclass(frozen=True)
class CommitEntry:
    """The output of one run or batch: its folder of tables, and the folders of all earlier commits."""

    folder: str
    earlier: tuple[str, ...]
    buckets: frozenset[int] | None = None

    def touching(self, rows: DataFrame) -> CommitEntry:
        """Return a copy of this entry for state that is bucketed by installation.

        Writes are partitioned by installation bucket, and reads are pruned to the buckets present in ``rows``.
        """
        return replace(
            self,
            buckets=frozenset(
                bucket
                for (bucket,) in rows.select(_installation_bucket())
                .distinct()
                .collect()
            ),
        )

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this entry's part of a table and return that part."""
        return write_and_read(rows, f"{self.folder}/{table}")

    def append(
        self,
        table: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Append to a table that every entry appends to; return the new rows and the full table including them.

        Recent parts are periodically compacted into one additional part, applying ``compact`` if given, so that
        even a long-running stream has few folders to read.
        """
        part_path = self._add(table, rows, compact)
        return _read(rows.sparkSession, [part_path], rows.schema), self.whole(
            table, rows
        )

    def add_by_installation(self, table: str, rows: DataFrame) -> DataFrame:
        """Append to a bucketed table before the affected buckets are known; return the new rows."""
        return _read(
            rows.sparkSession,
            [replace(self, buckets=frozenset())._add(table, rows, None)],
            rows.schema,
        )

    def whole(self, table: str, appended_df: DataFrame) -> DataFrame:
        """Read the table across this entry and all earlier ones, using the schema of ``appended_df``."""
        return _read(
            appended_df.sparkSession,
            list(_parts([*self.earlier, self.folder], table)),
            appended_df.schema,
            self.buckets,
        )

    def _add(
        self,
        table: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None,
    ) -> str:
        part_path = self._write_part(table, rows)
        if (span := _compaction_span(len(self.earlier) + 1)) > 1:
            recent_df = _read(
                rows.sparkSession,
                [*_parts(self.earlier[1 - span :], table), part_path],
                rows.schema,
            )
            self._write_part(
                table + _COMPACTED_SUFFIX, compact(recent_df) if compact else recent_df
            )
        return part_path

    def _write_part(self, table: str, rows: DataFrame) -> str:
        path = f"{self.folder}/{table}"
        if self.buckets is None:
            rows.write.parquet(path)
        else:
            # Rebalancing splits a skewed bucket across tasks. Sorting enables data skipping by day and installation.
            sort_columns = [
                _BUCKET_COLUMN,
                *[name for name in ("day", "installation_id") if name in rows.columns],
            ]
            rebalanced_df = rows.withColumn(
                _BUCKET_COLUMN, _installation_bucket()
            ).hint("rebalance", _BUCKET_COLUMN)
            rebalanced_df.sortWithinPartitions(*sort_columns).write.partitionBy(
                _BUCKET_COLUMN
            ).parquet(path)
        return path

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows that supersede earlier rows with the same keys."""
        self._add(
            table,
            rows.withColumn(_VERSION_COLUMN, lit(len(self.earlier))),
            partial(_get_latest_records, keys=keys),
        )

    def upsert_and_read(
        self, table: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Call :meth:`upsert`, then return the current snapshot of the table."""
        self.upsert(table, rows, keys)
        return _get_latest_records(
            self.whole(table, rows.withColumn(_VERSION_COLUMN, lit(0))), keys
        ).drop(_VERSION_COLUMN)

    def upserted_before(
        self, spark: SparkSession, table: str, schema: str, keys: Sequence[str]
    ) -> DataFrame:
        """Read a table written with :meth:`upsert` as of the previous commit; empty if there is none."""
        versioned_schema = StructType.fromDDL(f"{schema}, {_VERSION_COLUMN} int")
        return _get_latest_records(
            _read(
                spark, list(_parts(self.earlier, table)), versioned_schema, self.buckets
            ),
            keys,
        ).drop(_VERSION_COLUMN)


class Ledger:
    """The ordered log of entries committed to one output folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _markers(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}")

    def names(self) -> list[str]:
        """Return the names of the committed entries."""
        return [marker.split(".", 2)[2] for marker in self._markers()]

    def folders(self) -> list[str]:
        """Return the folders of the committed entries."""
        return [f"{self.folder}/{marker}" for marker in self._markers()]

    def latest(self) -> str | None:
        """Return the folder of the latest entry, if any."""
        return next(reversed(self.folders()), None)

    def require_latest(self) -> str:
        """Return the folder of the latest entry, or raise ``FileNotFoundError`` if there is none."""
        if folder := self.latest():
            return folder
        raise FileNotFoundError(f"Nothing has been committed to {self.folder}.")

    @contextmanager
    def commit(self, name: str = "run") -> Iterator[CommitEntry]:
        """Open a new entry. It is committed only if the ``with`` block exits without an exception."""
        if not name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"An entry name takes letters, digits, '-' and '_' only, not {name!r}."
            )
        committed_folders = tuple(self.folders())
        marker = f"{len(committed_folders):09d}.{uuid.uuid4().hex[:12]}.{name}"
        yield CommitEntry(f"{self.folder}/{marker}", committed_folders)
        write_bytes(self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/{marker}")

    def appended(self, table: str) -> DataFrame:
        """Read all rows that committed entries wrote to a table."""
        self.require_latest()
        return self.spark.read.parquet(
            *[f"{folder}/{table}" for folder in self.folders()]
        )

    def upserted(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read the latest record for each key of a table written with :meth:`CommitEntry.upsert`."""
        self.require_latest()
        return _get_latest_records(
            self.spark.read.parquet(*_parts(self.folders(), table)), keys
        ).drop(_VERSION_COLUMN)


def _compaction_span(entry_number: int) -> int:
    """Return how many entries the given entry (1-based) compacts, up to and including itself."""
    return (
        _MERGE_EVERY * _compaction_span(entry_number // _MERGE_EVERY)
        if entry_number % _MERGE_EVERY == 0
        else 1
    )


def _parts(folders: Sequence[str], table: str) -> Iterator[str]:
    """Yield the minimal set of paths that covers everything these entries appended to a table."""
    entry_number = len(folders)
    while entry_number:
        span = _compaction_span(entry_number)
        yield f"{folders[entry_number - 1]}/{table}{_COMPACTED_SUFFIX if span > 1 else ''}"
        entry_number -= span


def _read(
    spark: SparkSession,
    parts: Sequence[str],
    schema: StructType,
    buckets: frozenset[int] | None = None,
) -> DataFrame:
    """Read the given parts. If ``buckets`` is set, other buckets are pruned before their files are listed."""
    # Given many folders, Spark launches a file listing job with one task per folder.
    if buckets is not None and len(buckets) < _NUM_BUCKETS:
        partition_dirs = {f"{_BUCKET_COLUMN}={bucket}" for bucket in buckets}
        parts = [
            f"{part}/{name}"
            for part in parts
            for name in list_names(spark, part)
            if name in partition_dirs
        ]
    if not parts:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*parts, recursiveFileLookup=True)


def _get_latest_records(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_row_per_key(versions, keys, [desc(_VERSION_COLUMN)])
