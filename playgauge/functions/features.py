"""History feature names and the feature expressions shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    lower,
    rint,
    try_divide,
    when,
)

COUNTED_MEDIA_TYPES = ["activity", "game", "assessment", "clip"]
TIMED_MEDIA_TYPES = ["activity", "game", "assessment"]

EVENT_COUNT_FEATURES = [
    f"{prefix}_event_count" for prefix in [*COUNTED_MEDIA_TYPES, "total"]
]
GAME_TIME_FEATURES = [f"{prefix}_game_time" for prefix in [*TIMED_MEDIA_TYPES, "total"]]
SPAN_FEATURES = ["unique_game_sessions", "num_unique_days", "elapsed_days"]
CATEGORICAL_FEATURES = ["last_world", "last_assessment"]
ACTIVITY_FEATURES = [
    *EVENT_COUNT_FEATURES,
    *GAME_TIME_FEATURES,
    *SPAN_FEATURES,
    *CATEGORICAL_FEATURES,
]
CLIP_FEATURES = ["clip_game_time", "clip_skip_rate", "clip_avg_watch_length"]
SCALAR_FEATURES = [*ACTIVITY_FEATURES, *CLIP_FEATURES]

# The hundreds of sparse count features are stored in a single map column (feature name -> positive count).
COUNTS_COL = "counts"
MODEL_INPUT_COLS = [*SCALAR_FEATURES, COUNTS_COL]

CLIP_VIEW_SUM_COLS = ["measured", "skipped", "watched_nanos", "watched_parts"]

# Fractional values are scaled and rounded to whole numbers so that sums do not depend on aggregation order.
_NANOS_PER_SECOND = 1e9
_WATCH_FRACTION_SCALE = 1e12


def is_long_tailed(name: str) -> bool:
    """Return whether a feature is a zero-inflated, log-normal count or duration that should be log-scaled."""
    return name.startswith(("event", "eid_")) or name.endswith(
        ("event_count", "game_time")
    )


def session_contributions(
    media_type: Column, event_count: Column, game_time: Column
) -> dict[str, Column]:
    """Return a session's contribution to each event count and game time feature. Times remain in milliseconds."""
    normalized_type = lower(media_type)
    return {
        **{
            f"{name}_event_count": when(normalized_type == name, event_count).otherwise(
                0
            )
            for name in COUNTED_MEDIA_TYPES
        },
        "total_event_count": event_count,
        **{
            f"{name}_game_time": when(normalized_type == name, game_time).otherwise(0)
            for name in TIMED_MEDIA_TYPES
        },
        "total_game_time": game_time,
    }


def clip_view_contributions(
    gap_seconds: Column, clip_length: Column
) -> dict[str, Column]:
    """Return a clip view's contribution to each of ``CLIP_VIEW_SUM_COLS``.

    Clips have no end event, so watch time is the gap to the next event, capped at the clip length. A view
    with a null gap or clip length is not measured and contributes zero.
    """
    is_measured = gap_seconds.isNotNull() & clip_length.isNotNull()
    watched_seconds = when(is_measured, least(gap_seconds, clip_length))
    return {
        "measured": is_measured.cast("long"),
        "skipped": (is_measured & (gap_seconds < clip_length)).cast("long"),
        "watched_nanos": coalesce(rint(watched_seconds * _NANOS_PER_SECOND), lit(0.0)),
        "watched_parts": coalesce(
            rint(watched_seconds / clip_length * _WATCH_FRACTION_SCALE), lit(0.0)
        ),
    }


def watch_seconds() -> Column:
    return col("watched_nanos") / _NANOS_PER_SECOND


def watched_share() -> Column:
    return try_divide("watched_parts", "measured") / _WATCH_FRACTION_SCALE


def scalar_features() -> list[Column]:
    """Build ``SCALAR_FEATURES`` from a history's sums, ``clips`` count, spans and latest categorical values."""
    zero_if_no_clips = when(col("clips") == 0, 0.0)
    return [
        *map(col, EVENT_COUNT_FEATURES),
        *[(col(name) / 1000).alias(name) for name in GAME_TIME_FEATURES],
        *[col(name).cast("long").alias(name) for name in SPAN_FEATURES],
        *map(col, CATEGORICAL_FEATURES),
        watch_seconds().alias("clip_game_time"),
        zero_if_no_clips.otherwise(try_divide("skipped", "clips")).alias(
            "clip_skip_rate"
        ),
        zero_if_no_clips.otherwise(watched_share()).alias("clip_avg_watch_length"),
    ]
