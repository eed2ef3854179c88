"""Import label, spec, catalogue and template files into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, substring_index, when

from playgauge.functions.values import constant
from playgauge.jobs.reports import write_report
from playgauge.operators.rows import (
    broadcast_if_small,
    assign_row_numbers,
    with_prefix_sum,
)
from playgauge.session import run_concurrently
from playgauge.sources.archives import list_files
from playgauge.sources.folders import scratch_tables
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import TABLE_SCHEMAS
from playgauge.sources.table_files import (
    FIELD_TYPES,
    OPTIONAL_FIELDS,
    parse_table_files,
)

_RECORD_POSITION_COLS = ["file_no", "record_no"]


def import_table_files(files: DataFrame, output: str) -> DataFrame:
    """Write valid records to ``<table>.parquet`` and invalid ones to ``quarantine``; return all with their status.

    ``files`` has ``file_no``, ``table_name``, ``file_name`` and ``file_bytes``, and is deduplicated on ``file_no``.
    ``seq`` numbers each table's valid records from 1 in file order. The run's folder can be read as input tables.
    """
    spark = files.sparkSession
    is_ok = col("status") == "ok"
    table_col = col("table_name")
    with Ledger(spark, output).commit() as run, scratch_tables(spark) as materializer:
        parsed = parse_table_files(files.dropDuplicates(["file_no"]))
        parsed = materializer(
            parsed.withColumn("raw_record", when(~is_ok, col("raw_record")))
        )
        parsed = parsed.withColumn("good", is_ok.cast("int"))
        row_counts = dict.fromkeys(OPTIONAL_FIELDS, 0) | dict(
            parsed.groupBy(table_col).agg(F.sum("good")).collect()
        )
        table_offsets = {
            name: sum(count for other, count in row_counts.items() if other < name)
            for name in row_counts
        }
        prefix_sum_df, _ = with_prefix_sum(
            parsed, ["table_name", *_RECORD_POSITION_COLS], "good", materializer
        )
        seq = when(
            is_ok,
            col("before")
            - constant(table_offsets, "map<string, bigint>")[table_col]
            + 1,
        )
        records = run.write(
            "records",
            prefix_sum_df.select(
                *_RECORD_POSITION_COLS,
                table_col,
                "status",
                seq.alias("seq"),
                *FIELD_TYPES,
            ),
        )

        outputs = {
            f"{name}.parquet": records.filter(is_ok & (table_col == name)).select(
                *TABLE_SCHEMAS[name]
            )
            for name in row_counts
        }
        outputs["quarantine"] = parsed.filter(~is_ok).drop("good", *FIELD_TYPES)
        run_concurrently(spark, lambda name: run.write(name, outputs[name]), outputs)
        shapes = {
            name: {"rows": count, "columns": len(TABLE_SCHEMAS[name])}
            for name, count in row_counts.items()
        }
        write_report(spark, run.folder, shapes)
    return records


def import_table_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Run :func:`import_table_files` on a folder's CSV and ZIP files, numbered in filename order.

    Files are matched to tables by filename prefix, as in ``train_labels_07.csv``; unmatched files are ignored.
    """
    file_name = substring_index("path", "/", -1)
    table_col = regexp_extract(file_name, f"^({'|'.join(OPTIONAL_FIELDS)})", 1)
    files = list_files(spark, folder, "*.{csv,CSV,zip,ZIP}").withColumns(
        {"file_name": file_name, "table_name": table_col}
    )
    files = files.filter(table_col != "").withColumnRenamed("content", "file_bytes")
    file_numbers, _ = assign_row_numbers(files.select("path"), ["path"], "file_no")
    return import_table_files(
        files.join(broadcast_if_small(file_numbers), "path"), output
    )
