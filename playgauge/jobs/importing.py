"""Import exported CSV files as the Parquet input tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
)

from playgauge.jobs.ingest import ingest_csv_files, ingest_zip_files
from playgauge.operators.rows import assign_row_numbers
from playgauge.sources.archives import (
    ARCHIVE_LINE_KEY,
    read_archives,
    extract_archive_lines,
)
from playgauge.sources.csv_lines import LINE_KEY
from playgauge.sources.feature_tables import CSV_OPTIONS
from playgauge.sources.schemas import TABLE_SCHEMAS, to_ddl
from playgauge.sources.table_files import CSV_NAMES
from playgauge.sources.tables import Tables

EVENT_LOG_TABLES = ("train_events", "test_events")


def _csv_schema(table: str) -> dict[str, str]:
    return {
        CSV_NAMES.get(name, name): data_type
        for name, data_type in TABLE_SCHEMAS[table].items()
        if name != "seq"
    }


def _read_plain_csv(spark: SparkSession, table: str, source: str) -> DataFrame:
    # Only event_specs has multiline fields. Leaving multiLine off keeps all other files splittable.
    reader = spark.read.schema(to_ddl(_csv_schema(table))).options(
        **CSV_OPTIONS, multiLine=table == "event_specs"
    )
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return reader.csv(source, mode="FAILFAST", enforceSchema=False).select(
        "*", position.alias("position")
    )


def _read_zipped_csv(spark: SparkSession, table: str, source: str) -> DataFrame:
    if table == "event_specs":
        raise ValueError("The specs have records that span lines; unpack them first.")
    schema = _csv_schema(table)
    line = regexp_replace("raw_line", r"\r\z", "")
    validated_line = coalesce(
        line, raise_error(concat(lit("Damaged archive: "), "archive_name"))
    )
    record = from_csv(
        validated_line, to_ddl(schema), {"escape": '"', "mode": "FAILFAST"}
    )
    return (
        extract_archive_lines(read_archives(spark, source))
        .filter(line.isNull() | ~line.isin("", ",".join(schema)))
        .select(inline(array(record)), struct(*ARCHIVE_LINE_KEY).alias("position"))
    )


def import_table(tables: Tables, table: str, source: str, zipped: bool = False) -> None:
    """Create a table from quoted CSV files with a header. If it has a ``seq`` column, assign it in file order.

    Malformed event log lines are quarantined in ``<table>.ingest``. In any other table they raise an error.
    """
    if table in EVENT_LOG_TABLES:
        ingest_fn, line_key = (
            (ingest_zip_files, ARCHIVE_LINE_KEY)
            if zipped
            else (ingest_csv_files, LINE_KEY)
        )
        df = ingest_fn(tables.spark, source, f"{tables.folder}/{table}.ingest").events()
        df = df.withColumn("position", struct(*line_key))
    else:
        df = (_read_zipped_csv if zipped else _read_plain_csv)(
            tables.spark, table, source
        )
        df = df.withColumnsRenamed(
            {csv_name: name for name, csv_name in CSV_NAMES.items()}
        )
    if "seq" in TABLE_SCHEMAS[table]:
        df, _ = assign_row_numbers(df, ["position"], "seq")
    df.select(*TABLE_SCHEMAS[table]).write.parquet(tables.path(table))
