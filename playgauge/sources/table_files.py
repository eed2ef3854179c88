"""Parse raw label, spec, catalog and template CSV files: quoted, optionally zipped, with multiline records.

Python only decompresses each file and finds its record boundaries. Chunks of records are then repartitioned,
and Spark splits, validates and casts the fields.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, posexplode, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from playgauge.operators.rows import repartition_by_key, with_opaque_columns
from playgauge.session import ship_package
from playgauge.sources.archives import open_file, read_if_intact
from playgauge.sources.csv_lines import get_csv_field, split_csv_fields
from playgauge.sources.schemas import TABLE_SCHEMAS

# The tables delivered as raw CSV files, mapped to their nullable fields.
OPTIONAL_FIELDS = {
    "train_labels": ["accuracy"],
    "event_specs": ["info", "args"],
    "media_catalog": ["duration"],
    "submission_template": ["accuracy_group"],
}
FIELD_TYPES = {
    name: data_type
    for table in OPTIONAL_FIELDS
    for name, data_type in TABLE_SCHEMAS[table].items()
    if name != "seq"
}
# CSV header names, where they differ from the column names.
CSV_NAMES = {"media_type": "type"}

_NUMBER_PATTERNS = {
    "int": "[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}
_RECORDS_PER_CHUNK = 4096
_CHUNK_SCHEMA = pa.schema(
    {
        "file_no": pa.int64(),
        "table_name": pa.string(),
        "file_name": pa.string(),
        "first_record": pa.int64(),
        "header": pa.list_(pa.string()),
        "records": pa.list_(pa.string()),
    }
)


def _iter_csv_records(lines: Iterable[str]) -> Iterator[str]:
    """Yield records by joining lines until their quotes balance. An unterminated final record is yielded as is."""
    buffer, in_quotes = [], False
    for line in lines:
        buffer.append(line)
        if not (in_quotes := in_quotes ^ (line.count('"') % 2)):
            yield "".join(buffer).removesuffix("\n").removesuffix("\r")
            buffer = []
    if buffer:
        yield "".join(buffer)


def _iter_record_chunks(
    file: BinaryIO, table: str, zipped: bool
) -> Iterator[tuple[int, list[str], list[str]]]:
    """Yield the first record number, the file's header and the records of each chunk."""
    with ExitStack() as stack:
        if zipped:
            archive = stack.enter_context(zipfile.ZipFile(file))
            (member,) = [entry for entry in archive.infolist() if not entry.is_dir()]
            file = stack.enter_context(archive.open(member))
        text_stream = io.TextIOWrapper(file, encoding="utf-8-sig", newline="\n")
        stack.callback(text_stream.detach)
        records = _iter_csv_records(text_stream)
        try:
            header = next(csv.reader([next(records, "")], strict=True))
        except csv.Error as error:
            raise ValueError("The header cannot be read.") from error
        if sorted(header) != sorted(
            CSV_NAMES.get(name, name) for name in TABLE_SCHEMAS[table] if name != "seq"
        ):
            raise ValueError("The header is not the declared one.")
        non_empty_records, first_record_no = filter(None, records), 1
        while chunk := list(islice(non_empty_records, _RECORDS_PER_CHUNK)):
            yield first_record_no, header, chunk
            first_record_no += len(chunk)


def _extract_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        read_chunks = partial(
            _iter_record_chunks,
            table=row["table_name"],
            zipped=row["file_name"].lower().endswith(".zip"),
        )
        with open_file(row["file_bytes"], row.get("uri"), row.get("streamed")) as file:
            for chunk in read_if_intact(file, read_chunks) or [(0, None, [None])]:
                yield pa.record_batch(
                    [
                        [value]
                        for value in (*map(row.get, _CHUNK_SCHEMA.names[:3]), *chunk)
                    ],
                    schema=_CHUNK_SCHEMA,
                )


def _cast_field(name: str) -> Column:
    raw_value = col(name)
    data_type = FIELD_TYPES[name]
    if data_type == "string":
        return raw_value
    numeric_value = when(
        raw_value.rlike(rf"\A{_NUMBER_PATTERNS[data_type]}\z"), raw_value
    ).try_cast(data_type)
    return when(F.abs(numeric_value) < float("inf"), numeric_value)


def parse_table_files(files_df: DataFrame) -> DataFrame:
    """Return one row per record with its ``record_no``, ``status``, ``raw_record`` and, if ``ok``, its typed fields.

    The status is the first match among ``malformed`` (an unclosed quote, or the wrong number of fields),
    ``missing`` (a required field is empty), ``bad_number`` and ``ok``. A file that cannot be fully decompressed
    and decoded, or whose header does not match its table's columns (in any order), produces only a record 0
    with status ``bad_file``.
    """
    ship_package(files_df.sparkSession)
    chunks_df = repartition_by_key(
        files_df.mapInArrow(_extract_record_batches, from_arrow_schema(_CHUNK_SCHEMA)),
        ["file_no", "first_record"],
    )
    records_df = chunks_df.select(
        *_CHUNK_SCHEMA.names[:-1], posexplode("records").alias("offset", "raw_record")
    )
    split_df = split_csv_fields(records_df, col("raw_record"), size("header"))
    field_indices = {
        name: (array_position("header", CSV_NAMES.get(name, name)) - 1).cast("int")
        for name in FIELD_TYPES
    }
    fields_df = with_opaque_columns(
        split_df, {name: get_csv_field(index) for name, index in field_indices.items()}
    )

    def is_missing(name: str) -> Column:
        tables_requiring_field = [
            table
            for table, optional in OPTIONAL_FIELDS.items()
            if name in TABLE_SCHEMAS[table].keys() - optional
        ]
        return col("table_name").isin(tables_requiring_field) & col(name).isNull()

    status = (
        when(col("first_record") == 0, "bad_file")
        .when(~col("well_formed"), "malformed")
        .when(greatest(*map(is_missing, FIELD_TYPES)), "missing")
        .when(
            greatest(
                *[
                    col(name).isNotNull() & _cast_field(name).isNull()
                    for name in FIELD_TYPES
                ]
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    typed_columns = [
        when(col("status") == "ok", _cast_field(name)).alias(name)
        for name in FIELD_TYPES
    ]
    record_no = (col("first_record") + col("offset")).alias("record_no")
    validated_df = with_opaque_columns(fields_df, {"status": status})
    return validated_df.select(
        "file_no",
        record_no,
        "table_name",
        "status",
        "file_name",
        "raw_record",
        *typed_columns,
    )
