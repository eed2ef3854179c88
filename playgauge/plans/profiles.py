"""Queries that profile, explore and validate the input tables and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, log

from playgauge.functions.features import MODEL_INPUT_COLS
from playgauge.jobs.features import build_scoring_features, build_training_examples
from playgauge.jobs.inputs import validate_inputs
from playgauge.operators import feature_reports, profiling
from playgauge.plans.events import ASSESSED_INSTALLATION_EVENTS_SQL
from playgauge.plans.features import CELLS_CTE, HISTORIES_CTE
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.schemas import EVENT_FIELDS, TABLE_SCHEMAS
from playgauge.sources.tables import Tables

_PROFILED_TABLES = ["train_events", "test_events", "train_labels", "event_specs"]
_DIMENSIONS = ["media_type", "world", "title"]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the event, label and spec tables."""
    tables = Tables(spark, folder)
    return profiling.profile_tables({name: tables[name] for name in _PROFILED_TABLES})


TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count FROM {table}"
    for table in _PROFILED_TABLES
    for name in TABLE_SCHEMAS[table]
)


def exploration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cleaned train and test event distributions by media type, world and title."""
    return profiling.compare_log_distributions(
        Tables(spark, folder).logs(), _DIMENSIONS
    )


EXPLORATION_JOB_SQL = f"""
WITH shares AS (
    SELECT dataset, dimension, value, count(*) AS events,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset, dimension) AS share,
           (rank() OVER (PARTITION BY dataset, dimension ORDER BY count(*) DESC))::INT AS frequency_rank
    FROM ({ASSESSED_INSTALLATION_EVENTS_SQL}) UNPIVOT (value FOR dimension IN (media_type, world, title))
    GROUP BY dataset, dimension, value)
SELECT a.*, coalesce(b.share, 0) AS other_share
FROM shares a LEFT JOIN shares b ON a.dimension = b.dimension AND a.value = b.value AND a.dataset <> b.dataset"""


def approx_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct installation and session counts per media type, world, title and event type."""
    return profiling.estimate_audience(
        Tables(spark, folder)["train_events"], [*_DIMENSIONS, "event_id"]
    )


def frequency_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate kernel densities of events per installation, events per event type and titles per installation.

    Event counts are log-transformed.
    """
    tables = Tables(spark, folder)
    events = tables["train_events"]
    log_count = log(count("*"))
    counts_by_series = {
        "events_per_installation": events.groupBy("installation_id").agg(log_count),
        "events_per_event_id": events.groupBy("event_id").agg(log_count),
        "titles_per_installation": tables["train_labels"]
        .groupBy("installation_id")
        .agg(count_distinct("title")),
    }
    return profiling.estimate_kernel_density(
        {name: df.toDF("key", "value") for name, df in counts_by_series.items()}
    )


FREQUENCY_DENSITY_SQL = """
WITH observed AS (
    SELECT 'events_per_installation' AS series, ln(count(*)) AS value FROM train_events GROUP BY installation_id
    UNION ALL SELECT 'events_per_event_id', ln(count(*)) FROM train_events GROUP BY event_id
    UNION ALL SELECT 'titles_per_installation', count(DISTINCT title) FROM train_labels GROUP BY installation_id),
shapes AS (
    SELECT series, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, min(value) AS low, max(value) AS high
    FROM observed GROUP BY series HAVING low < high),
grid AS (
    SELECT series, point::INT AS point, low - 3 * bandwidth + (high - low + 6 * bandwidth) * point / 99 AS x,
           bandwidth
    FROM (SELECT *, unnest(range(100)) AS point FROM shapes))
SELECT series, point, x, bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM grid JOIN observed USING (series) GROUP BY series, point, x, bandwidth"""


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the event and label rows that would break or distort the features, per data quality check."""
    return validate_inputs(
        Tables(spark, folder), create_scratch_dir(spark, "validation")
    )


INPUT_VALIDATION_SQL = f"""
WITH {HISTORIES_CTE},
logs AS (SELECT 'train_events' AS table_name, * FROM train_events
         UNION ALL SELECT 'test_events', * FROM test_events),
log_checks AS (
    SELECT table_name, seq, seq > min(seq) OVER (PARTITION BY table_name, {", ".join(EVENT_FIELDS)}) AS resent,
           media_type = 'Clip' AND title NOT IN (
               SELECT title FROM media_catalog WHERE media_type = 'Clip' AND duration > 0 AND NOT isnan(duration))
               AS unlisted_clip,
           event_id NOT IN (SELECT event_id FROM event_specs) AS unknown_event_type,
           event_count IS NULL OR game_time IS NULL AS null_counter,
           NOT bool_or(title ILIKE '%assessment%') OVER (PARTITION BY table_name, installation_id)
               AS no_assessment
    FROM logs),
label_checks AS (
    SELECT 'train_labels' AS table_name, seq, seq NOT IN (SELECT seq FROM first_labels) AS repeated,
           title NOT IN (SELECT title FROM assessment_rules) AS unknown_title,
           installation_id NOT IN (SELECT installation_id FROM train_events) AS no_events,
           anchor_seq IS NULL AS no_anchor
    FROM train_labels LEFT JOIN anchors USING (installation_id, game_session, title))
SELECT table_name, check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
       min(seq) FILTER (failed) AS first_seq
FROM (FROM log_checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (table_name, seq))))
      UNION ALL FROM label_checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (table_name, seq)))))
GROUP BY table_name, check_name"""


def feature_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each feature column appears in training and scoring, and whether it is too sparse to keep."""
    tables = Tables(spark, folder)
    train = build_training_examples(tables)
    test = build_scoring_features(tables)
    return feature_reports.compare_columns(
        train.select(*MODEL_INPUT_COLS), test.select(*MODEL_INPUT_COLS)
    )


FEATURE_COLUMN_REPORT_SQL = f"""
WITH {CELLS_CTE},
filled AS (SELECT name, count(number_value) + count(text_value) AS n
           FROM dense_cells WHERE dataset = 'train' GROUP BY name)
SELECT name, bool_or(dataset = 'train') AS in_train, bool_or(dataset = 'test') AS in_test,
       coalesce(n, 0) AS train_filled,
       count(*) FILTER (dataset = 'train' AND (number_value <> 0 OR text_value IS NOT NULL)) AS train_nonzero,
       count(*) FILTER (dataset = 'test' AND (number_value <> 0 OR text_value IS NOT NULL)) AS test_nonzero,
       train_filled >= 2 AS kept
FROM cells LEFT JOIN filled USING (name) GROUP BY name, n"""


def feature_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log-scale histograms of the zero-inflated, log-normal clip, time and event-type features."""
    name = col("name")
    feature_filter = (
        name.contains("clip") | name.endswith("game_time") | name.startswith("eid_")
    )
    return feature_reports.log_histogram(
        build_training_examples(Tables(spark, folder)).select(*MODEL_INPUT_COLS),
        feature_filter,
    )


FEATURE_LOG_HISTOGRAM_SQL = f"""
WITH {CELLS_CTE}
SELECT name, bin, row_count, row_count / sum(row_count) OVER (PARTITION BY name) AS share
FROM (SELECT name, floor(4 * ln(1 + number_value))::INT AS bin, count(*) AS row_count FROM dense_cells
      WHERE dataset = 'train' AND number_value IS NOT NULL AND regexp_matches(name, 'clip|game_time$|^eid_')
      GROUP BY ALL)
QUALIFY sum(row_count) OVER (PARTITION BY name) >= 2"""


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of every numeric training feature to identify zero-inflated or long-tailed ones."""
    features = build_training_examples(Tables(spark, folder)).select(*MODEL_INPUT_COLS)
    return feature_reports.approximate_quantiles(features, [25, 50, 75, 90, 99])
