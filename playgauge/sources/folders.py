"""Hadoop file system helpers and scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

# Writes a DataFrame to storage once and returns a DataFrame that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]

_temporary_materializer: ContextVar[Materializer | None] = ContextVar(
    "short_lived", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, raising an error if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="playgauge-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    root = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{root}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage once and read the result back.

    The result survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
    """
    if materializer := _temporary_materializer.get():
        return materializer(rows)
    return write_and_read(
        rows, f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory from :func:`create_scratch_dir` and delete it when the ``with`` block exits."""
    temp_dir = create_scratch_dir(spark, "tables")
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: write_and_read(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Like :func:`scratch_tables`, but also delete the tables this thread creates with :func:`materialize`.

    Streaming queries need this to release scratch storage after each micro-batch.
    """
    with scratch_tables(spark) as materializer:
        token = _temporary_materializer.set(materializer)
        try:
            yield materializer
        finally:
            _temporary_materializer.reset(token)


def drop_checkpoint(spark: SparkSession, stale_rdd: RDD) -> None:
    """Delete the checkpoint this run wrote for an RDD, once a newer checkpoint has replaced it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, stale_rdd.getCheckpointFile())
    fs.delete(hadoop_path, True)
