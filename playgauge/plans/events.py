"""Queries on the event logs: sessions, gaps, clips, previews and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs.inputs import clean_event_logs, extract_payloads
from playgauge.operators import payloads, timeline
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.tables import Tables


def assessed_installation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train and test events for installations with at least one assessment event."""
    return clean_event_logs(Tables(spark, folder), create_scratch_dir(spark, "clean"))


ASSESSED_INSTALLATION_EVENTS_SQL = """
SELECT * FROM (SELECT 'train' AS dataset, * FROM train_events UNION ALL SELECT 'test', * FROM test_events)
QUALIFY bool_or(media_type = 'Assessment') OVER (PARTITION BY dataset, installation_id)"""


def session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session, with its time range and maximum counters."""
    return timeline.roll_up_sessions(Tables(spark, folder)["train_events"])


SESSION_ROLLUP_SQL = """
SELECT installation_id, game_session, first(title ORDER BY client_time, seq) AS title,
       first(media_type ORDER BY client_time, seq) AS media_type,
       min(client_time) AS started_at, max(client_time) AS ended_at, count(*) AS event_rows,
       coalesce(max(event_count), 0) AS event_count, coalesce(max(game_time), 0) / 1000 AS game_seconds
FROM train_events GROUP BY installation_id, game_session"""


def next_event_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time from each event to the next event of the same installation."""
    gaps = timeline.with_next_event(Tables(spark, folder)["train_events"])
    return gaps.select("seq", "installation_id", "next_seq", "gap_seconds")


NEXT_EVENT_GAP_SQL = """
SELECT seq, installation_id, lead(seq) OVER w AS next_seq,
       (epoch_us(lead(client_time) OVER w) - epoch_us(client_time)) / 1e6 AS gap_seconds
FROM train_events WINDOW w AS (PARTITION BY installation_id ORDER BY client_time, seq)"""


def clip_title_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return view, skip and watch time metrics for each clip title."""
    tables = Tables(spark, folder)
    return timeline.build_clip_report(tables["train_events"], tables["media_catalog"])


CLIP_TITLE_REPORT_SQL = f"""
WITH clips AS (
    SELECT e.title, c.duration, gap_seconds AS gap,
           gap IS NOT NULL AND c.duration > 0 AND NOT isnan(c.duration) AS is_measured
    FROM train_events e JOIN ({NEXT_EVENT_GAP_SQL}) USING (seq)
    LEFT JOIN media_catalog c ON c.title = e.title AND c.media_type = 'Clip'
    WHERE e.media_type = 'Clip')
SELECT title, duration, count(*) AS views, count(*) FILTER (is_measured) AS measured,
       count(*) FILTER (is_measured AND gap < duration) AS skipped, skipped / views AS skip_rate,
       coalesce(sum(least(gap, duration)) FILTER (is_measured), 0) AS watch_seconds,
       avg(if(is_measured, least(gap / duration, 1), NULL)) AS watched_share
FROM clips GROUP BY title, duration"""


def last_event_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the last event types in the truncated test logs to identify assessment start markers."""
    tables = Tables(spark, folder)
    return timeline.count_last_event_types(
        tables["test_events"], tables["assessment_rules"]
    )


LAST_EVENT_FREQUENCY_SQL = """
SELECT event_id, count(*) AS installations, count(*) / sum(count(*)) OVER () AS share,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS frequency_rank,
       event_id IN (SELECT start_event_id FROM assessment_rules) AS known_marker
FROM (SELECT last(event_id ORDER BY client_time, seq) AS event_id FROM test_events GROUP BY installation_id)
GROUP BY event_id"""


def installation_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 1,000 events of the most active installation with their session labels."""
    tables = Tables(spark, folder)
    return timeline.preview_installation(tables["train_events"], tables["train_labels"])


INSTALLATION_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY client_time, seq))::INT AS place, installation_id, seq, client_time,
       game_session, title, event_code, accuracy_group
FROM train_events
LEFT JOIN (SELECT installation_id, game_session, arg_min(accuracy_group, seq) AS accuracy_group
           FROM train_labels GROUP BY ALL) USING (installation_id, game_session)
WHERE installation_id = (SELECT installation_id FROM train_events GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
QUALIFY place <= 1000"""


def events_with_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with the spec for its event type."""
    tables = Tables(spark, folder)
    enriched = payloads.with_specs(tables["train_events"], tables["event_specs"])
    return enriched.select(
        "seq", "event_id", "event_code", "has_spec", "info", "declared_args"
    )


_ARGUMENT_LISTS_SQL = """
SELECT event_id, listed FROM (SELECT event_id, try_cast(args AS JSON) AS listed FROM event_specs)
WHERE json_type(listed) = 'ARRAY'"""

EVENTS_WITH_SPECS_SQL = f"""
SELECT seq, e.event_id, event_code, s.event_id IS NOT NULL AS has_spec, info,
       json_array_length(listed)::INT AS declared_args
FROM train_events e LEFT JOIN event_specs s ON s.event_id = e.event_id
LEFT JOIN ({_ARGUMENT_LISTS_SQL}) a ON a.event_id = e.event_id"""


def spec_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared arguments of each event type, with the event count for that type."""
    tables = Tables(spark, folder)
    return payloads.count_argument_usage(tables["event_specs"], tables["train_events"])


SPEC_ARGUMENTS_SQL = f"""
SELECT event_id, (arg.key::INT + 1)::INT AS arg_no, arg.value ->> 'name' AS name,
       arg.value ->> 'type' AS arg_type, arg.value ->> 'info' AS info,
       (SELECT count(*) FROM train_events e WHERE e.event_id = a.event_id) AS events
FROM ({_ARGUMENT_LISTS_SQL}) a, LATERAL json_each(listed) arg"""


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the JSON event payloads into one typed row per field."""
    return extract_payloads(
        Tables(spark, folder).spread("train_events"),
        create_scratch_dir(spark, "payloads"),
    )


_PAYLOADS_SQL = """
SELECT * FROM (SELECT seq, event_id, try_cast(event_data AS JSON) AS payload FROM train_events)
WHERE json_type(payload) = 'OBJECT'"""

PAYLOAD_FIELDS_SQL = f"""
SELECT seq, f.key AS field, event_id,
       CASE WHEN f.type = 'VARCHAR' THEN 'string' WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS json_type,
       CASE WHEN f.type IN ('VARCHAR', 'BOOLEAN') THEN f.value ->> '$' END AS text_value,
       CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN f.value::DOUBLE END AS number_value,
       (CASE f.type WHEN 'ARRAY' THEN json_array_length(f.value)
                    WHEN 'OBJECT' THEN len(json_keys(f.value)) END)::INT AS item_count
FROM ({_PAYLOADS_SQL}), LATERAL json_each(payload) f"""


def payload_spec_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the observed payload fields with those declared in the event specs."""
    tables = Tables(spark, folder)
    return payloads.compute_field_coverage(
        tables.spread("train_events"), tables["event_specs"]
    )


PAYLOAD_SPEC_COVERAGE_SQL = f"""
WITH mentions AS (
    SELECT event_id, unnest(json_keys(payload)) AS field, false AS in_spec FROM ({_PAYLOADS_SQL})
    UNION ALL SELECT event_id, name, true FROM ({SPEC_ARGUMENTS_SQL}) WHERE name IS NOT NULL)
SELECT event_id, field, bool_or(in_spec) AS declared, payloads, count(*) FILTER (NOT in_spec) AS present,
       present / payloads AS coverage
FROM mentions JOIN (SELECT event_id, count(*) AS payloads FROM ({_PAYLOADS_SQL}) GROUP BY 1) USING (event_id)
GROUP BY event_id, field, payloads"""
