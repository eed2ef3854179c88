"""Incrementally update point-in-time totals from stored summaries, without replaying the full history.

Summaries have one row per installation, day and session. Each row depends only on events up to and including
that day, so it remains valid until an event arrives for that day or an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from playgauge.functions.events import is_assessment_title
from playgauge.functions.features import session_contributions
from playgauge.operators.rows import broadcast_if_small, skew_join, sum_aggregates
from playgauge.operators.running_totals import (
    EVENT_SUMS,
    compute_running_totals,
    aggregate_segment_visits,
)
from playgauge.operators.segments import SEGMENT_KEY, Segments
from playgauge.operators.slicing import SLICE, SlicePartitioner
from playgauge.sources.folders import Materializer
from playgauge.sources.schemas import SESSION_KEY, TIME_ORDER

DAILY_KEY = [*SESSION_KEY, "day"]
DAILY_SCHEMA = """
    installation_id string, game_session string, day date,
    first struct<day: date, slice: int, place: int, media_type: string>,
    assessment struct<day: date, slice: int, place: int, title: string>,
    event_count bigint, game_time bigint, rows bigint, num_unique_days bigint, elapsed_days bigint, clips bigint,
    measured bigint, skipped bigint, watched_nanos double, watched_parts double"""

_INSTALLATION_KEY = ["installation_id"]
_EVENT_COLUMNS = [
    *DAILY_KEY,
    *TIME_ORDER,
    "title",
    "media_type",
    "world",
    "event_count",
    "game_time",
]


def update_totals_incrementally(
    events: DataFrame,
    daily_summaries: DataFrame,
    anchors: DataFrame,
    first_changed_days: DataFrame,
    catalog: DataFrame,
    materializer: Materializer,
    slice_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return anchors with scalar features, and daily summaries, from each installation's first changed day onward.

    ``events``, ``anchors`` and ``first_changed_days`` must have a ``day`` column. Earlier events are read only
    for the last active day before the change, because the first changed event depends on its predecessor.
    """
    day = col("day")
    cutoffs = materializer(first_changed_days.withColumnRenamed("day", "since"))
    unchanged = skew_join(
        daily_summaries, broadcast_if_small(cutoffs), _INSTALLATION_KEY, "inner"
    ).filter(day < col("since"))
    sessions = materializer(
        unchanged.groupBy(*SESSION_KEY).agg(
            F.max("day").alias("day"), *_session_merge_aggregates()
        )
    )
    last_active_days = sessions.groupBy(*_INSTALLATION_KEY).agg(
        F.max("day").alias("eve")
    )
    bounds = materializer(
        cutoffs.join(last_active_days, _INSTALLATION_KEY, "left").withColumn(
            "eve", coalesce("eve", "since")
        )
    )

    min_day = lit(bounds.agg(F.min("eve")).first()[0]).cast("date")
    bounds = broadcast_if_small(bounds)
    recent_events = skew_join(
        events.filter(day >= min_day), bounds, _INSTALLATION_KEY, "inner"
    ).filter(day >= col("eve"))
    recent_events = materializer(
        recent_events.select(*_EVENT_COLUMNS, (day >= col("since")).alias("is_changed"))
    )
    affected_anchors = (
        skew_join(anchors, bounds, _INSTALLATION_KEY, "inner")
        .filter(day >= col("since"))
        .select(*anchors.columns)
    )
    segments = Segments(recent_events, affected_anchors, slice_rows)
    visits = materializer(
        aggregate_segment_visits(segments, catalog, ["day", "is_changed"]).filter(
            "is_changed"
        )
    )

    # Summarize every changed day, but compute totals only for installations with an affected anchor.
    installation_ids = broadcast_if_small(
        materializer(segments.anchors.select(*_INSTALLATION_KEY).distinct())
    )
    required_visits, prior_sessions = (
        skew_join(df, installation_ids, _INSTALLATION_KEY, "left_semi")
        for df in (visits, sessions)
    )
    ongoing_sessions, initial_totals = _build_initial_state(
        prior_sessions, required_visits, segments.slicing
    )
    totals = compute_running_totals(
        required_visits.unionByName(ongoing_sessions, allowMissingColumns=True),
        segments.slicing,
        initial_totals,
    )
    return segments.anchors.join(totals.drop(SLICE), SEGMENT_KEY), _aggregate_by_day(
        visits
    )


def _session_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial summaries of the same session."""
    max_aggregates = [
        F.max(name).alias(name) for name in ("assessment", "event_count", "game_time")
    ]
    return [
        F.min("first").alias("first"),
        *max_aggregates,
        *sum_aggregates(["rows", *EVENT_SUMS]),
    ]


def _aggregate_by_day(visits: DataFrame) -> DataFrame:
    first_event = struct("day", SLICE, col("first_place").alias("place"), "media_type")
    last_event = struct("day", SLICE, col("last_place").alias("place"), "title")
    with_positions = visits.withColumns(
        {
            "first": first_event,
            "assessment": when(is_assessment_title(col("title")), last_event),
        }
    )
    return with_positions.groupBy(*DAILY_KEY).agg(*_session_merge_aggregates())


def _build_initial_state(
    sessions: DataFrame, visits: DataFrame, partitioner: SlicePartitioner
) -> tuple[DataFrame, DataFrame]:
    """Represent the prior history as an initial segment that sorts before all others.

    Ongoing sessions keep one row each, since their counters may still increase. All other sessions are
    aggregated into one row per installation.
    """

    def with_initial_segment(df: DataFrame) -> DataFrame:
        position_cols = {SLICE: least("last_slice", lit(1)), "segment": lit(-1)}
        return (
            partitioner.with_last_slice(df)
            .withColumns(position_cols)
            .drop("last_slice")
        )

    active_keys = visits.select(*SESSION_KEY, lit(True).alias("continued")).distinct()
    flagged_sessions = sessions.join(active_keys, SESSION_KEY, "left")
    is_finished = col("continued").isNull()
    ongoing_sessions = flagged_sessions.filter("continued").select(
        *SESSION_KEY,
        "first.media_type",
        lit(0).alias("first_place"),
        "event_count",
        "game_time",
        "rows",
        *EVENT_SUMS,
    )
    counters = [coalesce(name, lit(0)) for name in ("event_count", "game_time")]
    contributions = {
        **session_contributions(col("first.media_type"), *counters),
        "unique_game_sessions": lit(1),
        **{name: col(name) for name in EVENT_SUMS},
    }
    initial_totals = flagged_sessions.groupBy(*_INSTALLATION_KEY).agg(
        *sum_aggregates(
            {name: when(is_finished, expr) for name, expr in contributions.items()}
        ),
        F.max("assessment")["title"].alias("last_assessment"),
    )
    return with_initial_segment(ongoing_sessions), with_initial_segment(initial_totals)
