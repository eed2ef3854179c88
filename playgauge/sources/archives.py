"""Read zipped CSV event files. Python only decompresses them; Spark distributes and parses the lines."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, split, when
from pyspark.sql.pandas.types import from_arrow_schema

from playgauge.operators.rows import repartition_by_key
from playgauge.session import ship_package
from playgauge.sources.csv_lines import parse_lines

T = TypeVar("T")

ARCHIVE_LINE_KEY = ["archive_name", "member_name", "line_no"]

_CHUNK_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "member_name": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
    }
)
_CHUNK_CHARACTERS = 1 << 20
_LARGEST_CELL_BYTES = 32 << 20
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """List the matching files at ``path`` by ``uri``, loading ``content`` for small files only.

    Large files have ``streamed`` set to true, so :func:`open_file` can read them incrementally regardless of size.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    is_large = col("length") > _LARGEST_CELL_BYTES
    uri = col("_metadata.file_path").alias("uri")
    small_files = files.where(~is_large).select(
        "path", uri, "content", lit(False).alias("streamed")
    )
    return small_files.union(
        files.where(is_large).select("path", uri, lit(None), lit(True))
    )


def open_file(
    content: bytes | None, uri: str | None = None, streamed: bool = False
) -> BinaryIO:
    """Open a seekable file from the in-memory ``content``, or from ``uri`` if ``streamed`` is true."""
    if not streamed:
        return io.BytesIO(content or b"")
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def read_if_intact(
    file: BinaryIO, reader: Callable[[BinaryIO], Iterator[T]]
) -> Iterator[T] | None:
    """Return ``reader(file)``, or None if the file is corrupt.

    Corruption may only be detected at the end of the file, so it is read twice: first to validate, then to consume.
    """
    try:
        deque(reader(file), maxlen=0)
    except _CORRUPT_FILE_ERRORS:
        return None
    file.seek(0)
    return reader(file)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP files at ``path`` as ``archive_name`` and ``zip_bytes``, flagging large ones for streaming."""
    files = list_files(spark, path, "*.[zZ][iI][pP]")
    return files.withColumnsRenamed({"path": "archive_name", "content": "zip_bytes"})


def extract_archive_lines(archives: DataFrame) -> DataFrame:
    """Extract the numbered lines of each archive. A corrupt archive yields a single null line numbered 0."""
    ship_package(archives.sparkSession)
    # Repartition the chunks so that even a single large archive is parsed by many tasks.
    chunks = repartition_by_key(
        archives.mapInArrow(_extract_archive_batches, from_arrow_schema(_CHUNK_SCHEMA)),
        _CHUNK_SCHEMA.names[:3],
    )
    return chunks.select(
        "*", posexplode_outer(split("text", "\n")).alias("offset", "raw_line")
    ).select(
        "archive_name",
        "member_name",
        (col("first_line") + coalesce("offset", lit(0))).alias("line_no"),
        "raw_line",
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the event lines of each archive. A corrupt archive yields a single ``bad_archive`` row."""
    status = when(col("line_no") == 0, "bad_archive").otherwise(col("status"))
    return parse_lines(extract_archive_lines(archives)).withColumn("status", status)


def _extract_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for archive in (row for batch in batches for row in batch.to_pylist()):
        with open_file(
            archive["zip_bytes"], archive.get("uri"), archive.get("streamed")
        ) as file:
            for chunk in read_if_intact(file, _iter_line_chunks) or [("", 0, None)]:
                yield pa.record_batch(
                    [[value] for value in (archive["archive_name"], *chunk)],
                    schema=_CHUNK_SCHEMA,
                )


def _iter_line_chunks(file: BinaryIO) -> Iterator[tuple[str, int, str]]:
    """Yield chunks of complete lines as (member name, first line number, text) tuples."""
    with zipfile.ZipFile(file) as archive:
        for member in archive.infolist():
            with io.TextIOWrapper(
                archive.open(member), encoding="utf-8", newline="\n"
            ) as stream:
                line_no = 1
                while lines := stream.readlines(_CHUNK_CHARACTERS):
                    yield member.filename, line_no, "".join(lines).removesuffix("\n")
                    line_no += len(lines)
