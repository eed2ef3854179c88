"""Queries that build features from the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from playgauge.functions.features import ACTIVITY_FEATURES, CLIP_FEATURES
from playgauge.jobs.backtest import build_backtest
from playgauge.jobs.features import (
    build_features,
    build_worst_score_features,
    load_vocabulary,
    save_vocabulary,
    build_training_histories,
)
from playgauge.jobs.refresh import refresh_in_batches
from playgauge.operators.counts import align_counts
from playgauge.operators.custom import apply_to_histories, apply_to_columns
from playgauge.operators.rhythm import RHYTHM_SCHEMA, RHYTHM_INPUT_COLUMNS, play_rhythm
from playgauge.operators.summaries import installation_counts, installation_totals
from playgauge.sources.folders import create_scratch_dir
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL
from playgauge.sources.tables import Tables

# Join each anchor to its full event history. A scoring installation's history is its entire log.
HISTORIES_CTE = """
first_labels AS (
    SELECT * FROM train_labels
    QUALIFY row_number() OVER (PARTITION BY installation_id, game_session, title ORDER BY seq) = 1),
anchors AS (
    SELECT l.* EXCLUDE (seq), e.seq AS anchor_seq, e.client_time AS anchor_time
    FROM first_labels l
    JOIN train_events e ON e.installation_id = l.installation_id AND e.game_session = l.game_session
    LEFT JOIN assessment_rules r ON r.title = l.title
    WHERE e.event_id = r.start_event_id
       OR (r.title IS NULL AND e.event_id IN (SELECT start_event_id FROM assessment_rules))
    QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY e.client_time DESC, e.seq DESC) = 1),
histories AS (
    SELECT {dataset: 'train', installation_id: a.installation_id, game_session: a.game_session,
            title: a.title} AS owner, e.* EXCLUDE (event_data)
    FROM anchors a JOIN train_events e ON e.installation_id = a.installation_id
    WHERE e.client_time < a.anchor_time OR (e.client_time = a.anchor_time AND e.seq <= a.anchor_seq)
    UNION ALL
    SELECT {dataset: 'test', installation_id: installation_id, game_session: '', title: ''},
           * EXCLUDE (event_data)
    FROM test_events)"""

# Scalar features and non-zero count features for each history.
FEATURES_CTE = f"""{HISTORIES_CTE},
sessions AS (
    SELECT owner, lower(first(media_type ORDER BY client_time, seq)) AS kind,
           coalesce(max(event_count), 0) AS events, coalesce(max(game_time), 0) AS millis
    FROM histories GROUP BY owner, game_session),
played AS (
    SELECT owner,
           sum(if(kind = 'activity', events, 0))::BIGINT AS activity_event_count,
           sum(if(kind = 'game', events, 0))::BIGINT AS game_event_count,
           sum(if(kind = 'assessment', events, 0))::BIGINT AS assessment_event_count,
           sum(if(kind = 'clip', events, 0))::BIGINT AS clip_event_count,
           sum(events)::BIGINT AS total_event_count,
           sum(if(kind = 'activity', millis, 0)) / 1000 AS activity_game_time,
           sum(if(kind = 'game', millis, 0)) / 1000 AS game_game_time,
           sum(if(kind = 'assessment', millis, 0)) / 1000 AS assessment_game_time,
           sum(millis) / 1000 AS total_game_time,
           count(*) AS unique_game_sessions
    FROM sessions GROUP BY owner),
spans AS (
    SELECT owner, count(DISTINCT client_time::DATE) AS num_unique_days,
           date_diff('day', min(client_time)::DATE, max(client_time)::DATE) AS elapsed_days,
           last(world ORDER BY client_time, seq) AS last_world,
           last(title ORDER BY client_time, seq) FILTER (title ILIKE '%assessment%') AS last_assessment
    FROM histories GROUP BY owner),
views AS (
    SELECT owner, h.media_type = 'Clip' AS is_clip, c.duration,
           (epoch_us(lead(client_time) OVER (PARTITION BY owner ORDER BY client_time, seq))
            - epoch_us(client_time)) / 1e6 AS gap,
           is_clip AND gap IS NOT NULL AND c.duration > 0 AND NOT isnan(c.duration) AS measured
    FROM histories h LEFT JOIN media_catalog c ON c.title = h.title AND c.media_type = 'Clip'),
watched AS (
    SELECT owner, coalesce(sum(least(gap, duration)) FILTER (measured), 0) AS clip_game_time,
           if(bool_or(is_clip), count(*) FILTER (measured AND gap < duration) / count(*) FILTER (is_clip), 0)
               AS clip_skip_rate,
           if(bool_or(is_clip), avg(if(measured, least(gap / duration, 1), NULL)), 0) AS clip_avg_watch_length
    FROM views GROUP BY owner),
scalars AS (
    SELECT unnest(owner), * EXCLUDE (owner) FROM played JOIN spans USING (owner) JOIN watched USING (owner)),
named_counts AS (
    SELECT owner, lower(media_type) || '_ct' AS name, count(DISTINCT game_session) AS value
    FROM histories GROUP BY owner, media_type
    UNION ALL SELECT owner, replace(lower(title), ' ', '_') || '_ct', count(DISTINCT game_session)
    FROM histories GROUP BY owner, title
    UNION ALL SELECT owner, 'event_' || event_code || '_ct', count(*) FROM histories GROUP BY ALL
    UNION ALL SELECT DISTINCT owner, 'non_zero_event_' || event_code || '_ct', 1 FROM histories
    UNION ALL SELECT owner, 'eid_' || event_id || '_ct', count(*) FROM histories GROUP BY ALL
    UNION ALL SELECT owner, title, count(*) FROM histories
    WHERE event_id IN (SELECT start_event_id FROM assessment_rules) GROUP BY ALL),
counts AS (
    SELECT unnest(owner), name, value
    FROM (SELECT owner, name, sum(value)::BIGINT AS value FROM named_counts GROUP BY ALL)),
vocabulary AS (SELECT DISTINCT name FROM counts WHERE dataset = 'train')"""

# All stored feature values in long format, plus a dense version zero-filled over the training vocabulary.
CELLS_CTE = f"""{FEATURES_CTE},
scalar_cells AS (
    SELECT dataset, installation_id, game_session, title, name, number_value, NULL::VARCHAR AS text_value
    FROM (SELECT dataset, installation_id, game_session, title,
                 COLUMNS(* EXCLUDE (dataset, installation_id, game_session, title, last_world,
                                    last_assessment))::DOUBLE FROM scalars)
    UNPIVOT INCLUDE NULLS (
        number_value FOR name IN (COLUMNS(* EXCLUDE (dataset, installation_id, game_session, title))))
    UNION ALL
    SELECT dataset, installation_id, game_session, title, name, NULL, text_value
    FROM scalars UNPIVOT INCLUDE NULLS (text_value FOR name IN (last_world, last_assessment))),
cells AS (FROM scalar_cells UNION ALL SELECT *, NULL FROM counts),
dense_cells AS (
    FROM scalar_cells
    UNION ALL
    SELECT dataset, installation_id, game_session, title, name, coalesce(value, 0), NULL
    FROM (SELECT dataset, installation_id, game_session, title,
                 unnest((SELECT list(name) FROM vocabulary)) AS name FROM scalars)
    LEFT JOIN counts USING (dataset, installation_id, game_session, title, name))"""

_EXAMPLE_KEY_SQL = ", ".join(EXAMPLE_KEY)
_LABEL_CELLS_SQL = f"""
SELECT 'labels' AS dataset, {_EXAMPLE_KEY_SQL}, name, number_value, NULL::VARCHAR AS text_value
FROM (SELECT {_EXAMPLE_KEY_SQL}, COLUMNS(['num_correct', 'num_incorrect', 'accuracy', 'accuracy_group'])::DOUBLE
      FROM anchors)
UNPIVOT INCLUDE NULLS (number_value FOR name IN (num_correct, num_incorrect, accuracy, accuracy_group))"""


def assessment_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled assessment's start event, with the installation's event counts up to and after it."""
    return (
        build_training_histories(Tables(spark, folder))
        .sizes()
        .withColumnsRenamed({"seq": "anchor_seq", "client_time": "anchor_time"})
        .select(
            *EXAMPLE_KEY,
            LABEL,
            "anchor_seq",
            "anchor_time",
            "history_events",
            "later_events",
        )
    )


ASSESSMENT_ANCHORS_SQL = f"""
WITH {HISTORIES_CTE},
sizes AS (SELECT unnest(owner), n FROM (SELECT owner, count(*) AS n FROM histories GROUP BY owner)),
logs AS (SELECT installation_id, count(*) AS total FROM train_events GROUP BY ALL)
SELECT {_EXAMPLE_KEY_SQL}, accuracy_group, anchor_seq, anchor_time, n AS history_events, total - n AS later_events
FROM anchors JOIN sizes USING ({_EXAMPLE_KEY_SQL}) JOIN logs USING (installation_id) WHERE dataset = 'train'"""


def event_next_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Map each event to the first labelled assessment whose history includes it, or null if there is none."""
    tagged = build_training_histories(Tables(spark, folder)).next_anchors()
    return tagged.select(
        "seq", "installation_id", "anchor_session", "anchor_seq", "anchor_time"
    )


EVENT_NEXT_ASSESSMENT_SQL = f"""
WITH {HISTORIES_CTE}
SELECT e.seq, e.installation_id, a.game_session AS anchor_session, anchor_seq, anchor_time
FROM train_events e LEFT JOIN anchors a ON a.installation_id = e.installation_id
 AND (e.client_time < anchor_time OR (e.client_time = anchor_time AND e.seq <= anchor_seq))
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY anchor_time, anchor_seq) = 1"""


def assessment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time activity and clip features for each labelled assessment, with its label columns."""
    tables = Tables(spark, folder)
    return build_training_histories(tables).totals(tables["media_catalog"])


ASSESSMENT_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT {_EXAMPLE_KEY_SQL}, num_correct, num_incorrect, accuracy, accuracy_group, s.* EXCLUDE (dataset, {_EXAMPLE_KEY_SQL})
FROM anchors JOIN scalars s USING ({_EXAMPLE_KEY_SQL}) WHERE dataset = 'train'"""


def history_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the installation's activity features as of the start of each labelled assessment."""
    return (
        build_training_histories(Tables(spark, folder))
        .totals()
        .select(*EXAMPLE_KEY, *ACTIVITY_FEATURES)
    )


HISTORY_TOTALS_SQL = f"""
WITH {FEATURES_CTE} SELECT {_EXAMPLE_KEY_SQL}, {", ".join(ACTIVITY_FEATURES)} FROM scalars WHERE dataset = 'train'"""


def clip_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Return watch time, skip rate and watched share for clips viewed before each labelled assessment."""
    return assessment_features(spark, folder).select(*EXAMPLE_KEY, *CLIP_FEATURES)


CLIP_ENGAGEMENT_SQL = f"""
WITH {FEATURES_CTE} SELECT {_EXAMPLE_KEY_SQL}, {", ".join(CLIP_FEATURES)} FROM scalars WHERE dataset = 'train'"""


def history_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero count features for each labelled assessment's history, in long format."""
    tables = Tables(spark, folder)
    return build_training_histories(tables).counts(tables["assessment_rules"])


HISTORY_COUNTS_SQL = f"WITH {FEATURES_CTE} SELECT {_EXAMPLE_KEY_SQL}, name, value FROM counts WHERE dataset = 'train'"


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scalar features for each scoring installation over its entire log."""
    tables = Tables(spark, folder)
    return installation_totals(tables["test_events"], tables["media_catalog"])


SCORING_FEATURES_SQL = f"""
WITH {FEATURES_CTE} SELECT * EXCLUDE (dataset, game_session, title) FROM scalars WHERE dataset = 'test'"""


def scoring_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count features for each scoring installation, aligned to the saved training vocabulary."""
    tables = Tables(spark, folder)
    output_dir = create_scratch_dir(spark, "vocabulary")
    save_vocabulary(tables, output_dir)
    counts = installation_counts(tables["test_events"], tables["assessment_rules"])
    return align_counts(counts, ["installation_id"], load_vocabulary(spark, output_dir))


SCORING_COUNTS_SQL = f"""
WITH {CELLS_CTE}
SELECT installation_id, name, number_value::BIGINT AS value
FROM dense_cells SEMI JOIN vocabulary USING (name) WHERE dataset = 'test'"""


def feature_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job and read back its three output tables in long format."""
    feature_tables = build_features(
        Tables(spark, folder), create_scratch_dir(spark, "features")
    )
    return feature_tables.cells(["train", "labels", "test"])


FEATURE_BUILD_JOB_SQL = f"""
WITH {CELLS_CTE}
FROM scalar_cells
UNION ALL SELECT *, NULL FROM counts SEMI JOIN vocabulary USING (name)
UNION ALL {_LABEL_CELLS_SQL}"""


def worst_score_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job on the worst score per installation and title; read back its output in long format."""
    feature_tables = build_worst_score_features(
        Tables(spark, folder), create_scratch_dir(spark, "features")
    )
    return feature_tables.cells(["train", "labels"])


WORST_SCORE_FEATURE_JOB_SQL = f"""
WITH train_labels AS (
    SELECT * FROM main.train_labels
    QUALIFY row_number() OVER (PARTITION BY installation_id, title ORDER BY accuracy_group, seq) = 1),
{CELLS_CTE}
FROM cells WHERE dataset = 'train' UNION ALL {_LABEL_CELLS_SQL}"""


def incremental_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training events and labels in three incremental batches and return the refreshed feature table."""
    return refresh_in_batches(
        Tables(spark, folder), create_scratch_dir(spark, "refresh")
    )


INCREMENTAL_FEATURE_REFRESH_SQL = f"""
SELECT * EXCLUDE (num_correct, num_incorrect, accuracy) FROM ({ASSESSMENT_FEATURES_SQL})"""


def backtest_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training installation's events up to the start of a randomly sampled assessment, with its label."""
    return build_backtest(Tables(spark, folder), create_scratch_dir(spark, "backtest"))


def custom_history_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute event count, run length and gap features per installation using custom history and column functions."""
    events = Tables(spark, folder)["train_events"].select(*RHYTHM_INPUT_COLUMNS)
    rhythm_features = apply_to_histories(events, play_rhythm, RHYTHM_SCHEMA)
    return apply_to_columns(rhythm_features, log1p, {"event_rows": "log_event_rows"})


CUSTOM_HISTORY_FEATURE_SQL = """
WITH steps AS (
    SELECT installation_id, title, (epoch_us(client_time) - epoch_us(lag(client_time) OVER w)) / 1e6 AS gap,
           row_number() OVER w
           - row_number() OVER (PARTITION BY installation_id, title ORDER BY client_time, seq) AS island
    FROM train_events WINDOW w AS (PARTITION BY installation_id ORDER BY client_time, seq))
SELECT installation_id, count(*) AS event_rows, max(run) AS longest_title_run,
       median(gap) AS median_gap_seconds, ln(1 + count(*)) AS log_event_rows
FROM (SELECT *, count(*) OVER (PARTITION BY installation_id, title, island) AS run FROM steps)
GROUP BY installation_id"""
