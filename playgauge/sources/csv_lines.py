"""Read raw CSV event files as numbered lines and strictly parse them into typed events.

Spark's CSV reader repairs or drops malformed records. This module assigns every line a status instead, so
that invalid lines can be quarantined with a reason. Parsing uses built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    try_validate_utf8,
    when,
)

from playgauge.operators.rows import with_opaque_columns
from playgauge.sources.folders import materialize
from playgauge.sources.schemas import EVENT_FIELDS

LINE_KEY = ["file_name", "line_no"]

# The header line of an event file.
HEADER = "event_id,game_session,timestamp,event_data,installation_id,event_count,event_code,game_time,title,type,world"

_OPTIONAL_FIELDS = ("event_data", "event_count", "game_time", "world")

# Matches one quoted or unquoted field and its trailing comma, anchored at the end of the previous match.
# Possessive quantifiers keep matching linear and avoid a stack overflow on long payloads.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
# Required formats for the non-string fields.
_FIELD_PATTERNS = {
    "client_time": r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z",
    "event_count": r"\d+",
    "event_code": r"\d+",
    "game_time": r"\d+",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of ``file_name``, ``line_no`` and ``raw_line``.

    Large files are read in splits, so line numbers are derived from the cumulative line counts of the
    splits. ``raw_line`` is null for lines that are not valid UTF-8.
    """
    split_key = ["file_name", "split"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            try_validate_utf8("value").alias("raw_line"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("lines")
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.min("row").alias("first_row"))
        .select(*split_key, (lines_before - col("first_row") + 1).alias("shift"))
    )
    line_no = (col("row") + col("shift")).alias("line_no")
    return lines.join(materialize(split_offsets), split_key).select(
        "file_name", line_no, "raw_line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and typed event columns, skipping headers and empty lines.

    The status is the first match among ``malformed`` (not eleven correctly quoted fields), ``missing`` (a
    required field is empty), ``bad_time``, ``bad_number`` and ``ok``. Only ``ok`` rows have event values.
    """
    line = col("line")
    trimmed_df = with_opaque_columns(
        lines, {"line": regexp_replace("raw_line", r"\r\z", "")}
    )
    split_df = split_csv_fields(
        trimmed_df.filter(line.isNull() | ~line.isin("", HEADER)),
        line,
        len(EVENT_FIELDS),
    )
    fields_df = with_opaque_columns(
        split_df,
        {name: get_csv_field(index) for index, name in enumerate(EVENT_FIELDS)},
    )

    typed_cols = {name: col(f"typed_{name}") for name in _FIELD_PATTERNS}
    casts = {
        f"typed_{name}": _null_if_invalid(name).try_cast(EVENT_FIELDS[name])
        for name in _FIELD_PATTERNS
    }
    status = (
        when(~col("well_formed"), "malformed")
        .when(
            _any_of(
                col(name).isNull()
                for name in EVENT_FIELDS
                if name not in _OPTIONAL_FIELDS
            ),
            "missing",
        )
        .when(typed_cols["client_time"].isNull(), "bad_time")
        .when(
            _any_of(
                col(name).isNotNull() & value.isNull()
                for name, value in typed_cols.items()
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    event_cols = [
        when(col("status") == "ok", typed_cols.get(name, col(name))).alias(name)
        for name in EVENT_FIELDS
    ]
    return (
        with_opaque_columns(fields_df, casts)
        .withColumn("status", status)
        .select(*lines.columns, "status", *event_cols)
    )


def split_csv_fields(
    df: DataFrame, record: Column, num_fields: Column | int
) -> DataFrame:
    """Split a CSV record into ``parts`` for :func:`get_csv_field`.

    Also adds ``well_formed``, which is true if the entire record parses into exactly ``num_fields`` fields.
    """
    parts = col("parts")
    split_df = df.withColumn(
        "parts", regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD_PATTERN))
    )
    is_fully_parsed = octet_length(array_join(parts, ",")) == octet_length(record)
    return split_df.withColumn(
        "well_formed", (is_fully_parsed & (size(parts) == num_fields)).eqNullSafe(True)
    )


def get_csv_field(index: Column | int) -> Column:
    """Return the unquoted value of the field at ``index`` in a split record, or null if it is empty."""
    field = get("parts", index)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _null_if_invalid(name: str) -> Column:
    return when(col(name).rlike(rf"\A{_FIELD_PATTERNS[name]}\z"), col(name))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
