"""Compute scalar features at the end of each timeline segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    max_by,
    nullifzero,
    struct,
    when,
)

from playgauge.functions.events import is_assessment_title, is_clip, seconds_between
from playgauge.functions.features import (
    CLIP_VIEW_SUM_COLS,
    scalar_features,
    session_contributions,
    clip_view_contributions,
)
from playgauge.operators.rows import sum_aggregates
from playgauge.operators.segments import SEGMENT_KEY, Segments
from playgauge.operators.slicing import SLICE, RunningAggregate, SlicePartitioner
from playgauge.operators.timeline import with_clip_length

_VISIT_KEY = [*SEGMENT_KEY, SLICE, "game_session", "title", "media_type", "world"]
EVENT_SUMS = ["num_unique_days", "elapsed_days", "clips", *CLIP_VIEW_SUM_COLS]


def aggregate_segment_visits(
    segments: Segments, catalog: DataFrame | None, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each session's events within each segment, also grouping by ``extra_keys``.

    A clip view is attributed to the next event, because the time gap is unknown until then. This prevents
    future data from leaking into an anchor's features.
    """
    # Use length 0 for non-clip events, because the lookback for the previous length skips nulls.
    events = with_clip_length(segments.events, catalog).fillna({"clip_length": 0.0})
    lag_aggregates = {
        "previous_time": RunningAggregate("last", col("client_time"), before=True),
        "previous_length": RunningAggregate("last", col("clip_length"), before=True),
    }
    previous_time = col("previous_time")
    current_time = col("client_time")
    day_diff = datediff(current_time.cast("date"), previous_time.cast("date"))
    contributions = {
        "num_unique_days": (~day_diff.eqNullSafe(0)).cast("int"),
        "elapsed_days": coalesce(day_diff, lit(0)),
        "clips": is_clip().cast("int"),
        **clip_view_contributions(
            seconds_between(previous_time, current_time), nullifzero("previous_length")
        ),
    }
    return (
        segments.assign(events, lag_aggregates)
        .groupBy(*_VISIT_KEY, *extra_keys)
        .agg(
            count("*").alias("rows"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.max("event_count").alias("event_count"),
            F.max("game_time").alias("game_time"),
            *sum_aggregates(contributions),
        )
    )


def compute_running_totals(
    visits: DataFrame,
    partitioner: SlicePartitioner,
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the scalar features at the end of each segment.

    A sum of session maxima is computed as the running sum of the increases in each session's running maximum.
    ``initial_totals`` provides starting values as one extra segment per installation.
    """
    session_aggregates = {
        "session_type": RunningAggregate("first", col("media_type")),
        "earlier_rows": RunningAggregate("sum", col("rows"), before=True),
        "earlier_event_count": RunningAggregate("max", col("event_count"), before=True),
        "earlier_game_time": RunningAggregate("max", col("game_time"), before=True),
    }
    visits = (
        visits.repartition(*partitioner.parts)
        .groupBy(*_VISIT_KEY)
        .agg(
            F.min("first_place").alias("first_place"),
            *[
                F.max(name).alias(name)
                for name in ("last_place", "event_count", "game_time")
            ],
            *sum_aggregates(["rows", *EVENT_SUMS]),
        )
    )
    visits = partitioner.running(
        visits, session_aggregates, ["first_place"], within=["game_session"]
    )
    contributions = {
        **session_contributions(
            col("session_type"),
            _running_max_delta("event_count"),
            _running_max_delta("game_time"),
        ),
        "unique_game_sessions": col("earlier_rows").isNull().cast("int"),
        **{name: col(name) for name in EVENT_SUMS},
    }
    assessment_position = when(is_assessment_title(col("title")), col("last_place"))
    segment_totals = visits.groupBy(*SEGMENT_KEY, SLICE).agg(
        *sum_aggregates(contributions),
        max_by(struct("world"), "last_place").alias("latest"),
        max_by("title", assessment_position).alias("last_assessment"),
    )
    if initial_totals is not None:
        segment_totals = segment_totals.unionByName(
            initial_totals, allowMissingColumns=True
        )
    history_aggregates = {
        **{name: RunningAggregate("sum", col(name)) for name in contributions},
        **{
            name: RunningAggregate("last", col(name))
            for name in ("latest", "last_assessment")
        },
    }
    return (
        partitioner.running(segment_totals, history_aggregates, ["segment"])
        .withColumn("last_world", col("latest.world"))
        .select(*partitioner.parts, "segment", *scalar_features())
    )


def _running_max_delta(counter_col: str) -> Column:
    previous_max = col(f"earlier_{counter_col}")
    return coalesce(greatest(counter_col, previous_max), lit(0)) - coalesce(
        previous_max, lit(0)
    )
