"""Read input tables from a folder where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playgauge.session import run_concurrently
from playgauge.sources.schemas import TABLE_SCHEMAS, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing from a table or has the wrong type."""


@dataclass(frozen=True)
class Tables:
    """Reads tables with their declared schemas, e.g. ``Tables(spark, folder)["train_events"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning across all cores if it has too few partitions."""
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if 2 * df.rdd.getNumPartitions() > parallelism
            else df.repartition(parallelism)
        )

    def logs(self) -> dict[str, DataFrame]:
        """Return the two event logs, keyed by ``train`` and ``test``."""
        return {"train": self["train_events"], "test": self["test_events"]}

    def row_counts(self, *names: str) -> dict[str, int]:
        return dict(
            zip(
                names,
                run_concurrently(self.spark, lambda name: self[name].count(), names),
                strict=True,
            )
        )

    def check_schemas(self, *names: str) -> None:
        """Raise :class:`SchemaMismatchError` listing any columns that are missing or have the wrong type."""
        errors = [
            error
            for table_errors in run_concurrently(self.spark, self._problems, names)
            for error in table_errors
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in TABLE_SCHEMAS[name].items()
            if actual_types.get(column) != expected_type
        ]
