"""Queries that ingest raw uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs.ingest import ingest_archives, ingest_lines
from playgauge.jobs.table_import import import_table_files
from playgauge.sources.archives import ARCHIVE_LINE_KEY
from playgauge.sources.csv_lines import HEADER, LINE_KEY
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.tables import Tables


def csv_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the uploaded CSV lines; return each line's status and, if valid, its parsed event."""
    event_store = ingest_lines(
        Tables(spark, folder)["upload_lines"], create_scratch_dir(spark, "events")
    )
    return event_store.verdicts(LINE_KEY)


CSV_EVENT_INGEST_SQL = rf"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM upload_lines),
split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){{11}}') AS well_formed,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM lines WHERE line IS NULL OR line NOT IN ('', '{HEADER}')),
typed AS (
    SELECT *, try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%gZ') AS moment,
           [if(regexp_full_match(x, '[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n FROM split),
judged AS (
    SELECT *, CASE
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN list_count([f[1], f[2], f[3], f[5], f[7], f[9], f[10]]) < 7 THEN 'missing'
        WHEN strftime(moment, '%Y-%m-%dT%H:%M:%S.%gZ') IS DISTINCT FROM f[3] OR year(moment) < 1 THEN 'bad_time'
        WHEN list_count(n[6:8]) < list_count(f[6:8]) OR n[7] > 2147483647 THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM typed)
SELECT file_name, line_no, status, f[1] AS event_id, f[2] AS game_session, moment AS client_time,
       f[4] AS event_data, f[5] AS installation_id, n[6] AS event_count, n[7]::INT AS event_code,
       n[8] AS game_time, f[9] AS title, f[10] AS media_type, f[11] AS world
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT file_name, line_no, status FROM judged WHERE status <> 'ok'"""


def zip_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the uploaded archives; return each line's status and parsed event, plus a row per corrupt archive."""
    event_store = ingest_archives(
        Tables(spark, folder)["upload_archives"], create_scratch_dir(spark, "events")
    )
    return event_store.verdicts(ARCHIVE_LINE_KEY)


def csv_table_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the uploaded labels, specs, catalog and template; return each record's status and typed fields."""
    return import_table_files(
        Tables(spark, folder)["table_files"], create_scratch_dir(spark, "tables")
    )
