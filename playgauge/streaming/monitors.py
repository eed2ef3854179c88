"""Live tables backed by Spark-managed state: ingestion, sessions, daily activity and model quality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from playgauge.functions.events import SESSION_START_CODE
from playgauge.functions.metrics import ACCURACY, KAPPA, MSE
from playgauge.functions.ordinal import BLEND_WEIGHTS, blend
from playgauge.jobs.ingest import store_parsed
from playgauge.operators.anchors import flag_start_markers
from playgauge.operators.evaluation import unpivot_model_scores, evaluate
from playgauge.operators.timeline import roll_up_sessions
from playgauge.sources.csv_lines import LINE_KEY, parse_lines
from playgauge.sources.schemas import SESSION_KEY
from playgauge.streaming.live import LiveTable


def live_events(lines: DataFrame) -> LiveTable:
    """Parse a stream of CSV lines into typed events. Each line is stored or quarantined exactly once."""
    return LiveTable(
        parse_lines(lines.dropDuplicates(LINE_KEY)),
        store_parsed,
        lambda commit_log: commit_log.appended("events"),
    )


def live_sessions(events: DataFrame) -> LiveTable:
    """Aggregate events into one row per game session, with its time span and maximum counter values."""
    return LiveTable.keyed(roll_up_sessions(events), SESSION_KEY)


def live_daily_activity(events: DataFrame, rules: DataFrame) -> LiveTable:
    """Count events, session starts and assessment starts by date, world and media type."""
    keys = ["event_date", "world", "media_type"]
    counts_df = (
        flag_start_markers(events, rules)
        .withColumn("event_date", col("client_time").cast("date"))
        .fillna({"world": "missing"})
        .groupBy(*keys)
        .agg(
            count("*").alias("events"),
            count_if(col("event_code") == SESSION_START_CODE).alias("session_starts"),
            count_if("is_marker").alias("assessment_starts"),
        )
    )
    return LiveTable.keyed(counts_df, keys)


def live_blend_quality(
    scores: DataFrame, weights: Mapping[str, float] = BLEND_WEIGHTS
) -> LiveTable:
    """Compute daily accuracy, MSE and kappa for the blended model."""
    blend_scores_df = unpivot_model_scores(
        scores, {"blend": blend(weights)}
    ).withColumn("score_date", col("scored_at").cast("date"))
    return LiveTable.keyed(
        evaluate(blend_scores_df, [ACCURACY, MSE, KAPPA], ["score_date"]),
        ["score_date"],
    )
