"""Spark session setup and distribution of this package to the executors."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from playgauge.sources.folders import create_scratch_dir, write_bytes

T = TypeVar("T")
R = TypeVar("R")

# The feature query plans are large, and refresh and streaming jobs rebuild and rerun them for every batch.
_STARTUP_CONFIG = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Streaming queries never drop late rows, so keep their state off-heap unless the cluster config overrides it.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, applying any overrides in ``settings``."""
    builder = SparkSession.builder.appName("playgauge").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _STREAM_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive was submitted with --py-files and is already on the executors.
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-shipped.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's existing objects from garbage collection, once per process.

    Workers run GC after every task, and scanning the imported libraries takes longer than a short task does.
    """
    gc.collect()
    gc.freeze()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run the Spark jobs of ``action`` concurrently across ``items`` and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
