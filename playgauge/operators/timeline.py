"""Event log operators: session rollups, event gaps, clip views, filtering and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from playgauge.functions.events import is_assessment, is_clip, seconds_between
from playgauge.functions.features import (
    clip_view_contributions,
    watch_seconds,
    watched_share,
)
from playgauge.functions.values import nan_to_null
from playgauge.operators.anchors import flag_start_markers
from playgauge.operators.rows import skew_join, sum_aggregates, with_frequency
from playgauge.operators.slicing import SLICE, RunningAggregate, SlicePartitioner
from playgauge.sources.schemas import LABEL, SESSION_KEY, TIME_ORDER


def roll_up_sessions(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events to one row per session, with its time range and maximum counters.

    Counters decrease when a session restarts, so the maximum is used rather than the last value.
    """
    first_event = F.min(struct(*TIME_ORDER, "title", "media_type"))
    return events.groupBy(*SESSION_KEY).agg(
        first_event["title"].alias("title"),
        first_event["media_type"].alias("media_type"),
        first_event["client_time"].alias("started_at"),
        F.max("client_time").alias("ended_at"),
        count("*").alias("event_rows"),
        coalesce(F.max("event_count"), lit(0)).alias("event_count"),
        (coalesce(F.max("game_time"), lit(0)) / 1000).alias("game_seconds"),
    )


def with_next_event(
    events: DataFrame,
    keys: Sequence[str] = ("installation_id",),
    slice_rows: int | None = None,
) -> DataFrame:
    """Add ``next_seq`` and ``gap_seconds`` for the next event in time per key; both are null for the last event."""
    partitioner = SlicePartitioner(events, keys, slice_rows)
    next_event_agg = {
        "_next": RunningAggregate("last", struct(*TIME_ORDER), before=True)
    }
    gap = seconds_between(col("client_time"), col("_next.client_time"))
    return (
        partitioner.running(partitioner.assign(events), next_event_agg, backwards=True)
        .withColumns({"next_seq": col("_next.seq"), "gap_seconds": gap})
        .drop("_next", SLICE)
    )


def get_clip_durations(catalog: DataFrame) -> DataFrame:
    """Return the catalog ``duration`` of each clip title."""
    return catalog.filter(is_clip()).select("title", "duration")


def with_clip_length(events: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Add ``clip_length``, the clip duration in seconds. It is null for non-clip events and unknown durations."""
    if catalog is None:
        return events.withColumn("clip_length", lit(None).cast("double"))
    durations = get_clip_durations(catalog).filter(nan_to_null(col("duration")) > 0)
    return (
        events.join(durations, "title", "left")
        .withColumn("clip_length", when(is_clip(), col("duration")))
        .drop("duration")
    )


def build_clip_report(
    events: DataFrame, catalog: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Compute view, skip and watch time metrics for each clip title in the log."""
    timeline = with_clip_length(events, catalog).select(
        "installation_id",
        *TIME_ORDER,
        "clip_length",
        when(is_clip(), col("title")).alias("title"),
    )
    return (
        with_next_event(timeline, slice_rows=slice_rows)
        .filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            count("*").alias("views"),
            *sum_aggregates(
                clip_view_contributions(col("gap_seconds"), col("clip_length"))
            ),
        )
        .join(get_clip_durations(catalog), "title", "left")
        .select(
            "title",
            "duration",
            "views",
            "measured",
            "skipped",
            (col("skipped") / col("views")).alias("skip_rate"),
            watch_seconds().alias("watch_seconds"),
            watched_share().alias("watched_share"),
        )
    )


def _get_assessed_installations(events: DataFrame) -> DataFrame:
    return events.filter(is_assessment()).select("installation_id").distinct()


def filter_assessed_installations(
    events: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Return all events for installations with at least one assessment event."""
    partitioner = SlicePartitioner(events, slice_rows=slice_rows)
    return partitioner.join(
        events, _get_assessed_installations(events), "left_semi"
    ).select(*events.columns)


def count_assessed_events(events: DataFrame) -> DataFrame:
    """Return one row of counts before and after :func:`filter_assessed_installations`, without shuffling events."""
    return (
        events.groupBy("installation_id")
        .agg(
            count("*").alias("rows"), bool_or(is_assessment()).cast("int").alias("kept")
        )
        .agg(
            F.sum("rows").alias("rows_before"),
            F.sum(col("rows") * col("kept")).alias("rows_after"),
        )
        .fillna(0)
    )


def join_labels_to_last_events(
    events: DataFrame, labels: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Join each label to its session's last event by ``seq``, for assessed installations only.

    That event's counters describe the labelled session itself, so using them as features causes target leakage.
    """
    detail_cols = ["title", "event_id", "event_count", "event_code", "game_time"]
    last_events = (
        events.groupBy(*SESSION_KEY)
        .agg(max_by(struct(*TIME_ORDER, *detail_cols), "seq").alias("last"))
        .select(*SESSION_KEY, "last.*")
    )
    assessed = SlicePartitioner(events, slice_rows=slice_rows).join(
        last_events, _get_assessed_installations(events), "left_semi"
    )
    last_event = max_by(
        struct(col("seq").alias("event_seq"), *SESSION_KEY, *detail_cols), "seq"
    )
    outcomes = labels.select(col("seq").alias("label_seq"), "game_session", LABEL)
    joined = skew_join(
        outcomes,
        assessed.groupBy("game_session").agg(last_event.alias("last")),
        ["game_session"],
        "inner",
    )
    return joined.select("label_seq", "last.*", LABEL)


def count_last_event_types(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count installations by the type of their last event.

    Logs truncated at the start of an assessment end with its start marker, so this identifies the markers.
    """
    last_event_counts = (
        events.groupBy("installation_id")
        .agg(max_by("event_id", struct(*TIME_ORDER)).alias("event_id"))
        .groupBy("event_id")
        .agg(count("*").alias("installations"))
    )
    ranked = with_frequency(last_event_counts, "installations")
    return flag_start_markers(ranked, rules).withColumnRenamed(
        "is_marker", "known_marker"
    )


def find_most_active_installation(events: DataFrame) -> str | None:
    """Return the ID of the installation with the most events, breaking ties by lowest ID."""
    top_row = (
        events.groupBy("installation_id")
        .count()
        .orderBy(desc("count"), "installation_id")
        .first()
    )
    return top_row and top_row["installation_id"]


def preview_installation(
    events: DataFrame,
    labels: DataFrame,
    installation_id: str | None = None,
    limit: int = 1000,
    newest_first: bool = False,
) -> DataFrame:
    """Return the first ``limit`` events of an installation (default: the most active) with their session labels."""
    predicate = col("installation_id") == (
        find_most_active_installation(events)
        if installation_id is None
        else installation_id
    )
    sort_cols = [desc(name) if newest_first else asc(name) for name in TIME_ORDER]
    outcomes = (
        labels.filter(predicate)
        .groupBy("game_session")
        .agg(min_by(LABEL, "seq").alias(LABEL))
    )
    return (
        events.filter(predicate)
        .orderBy(*sort_cols)
        .limit(limit)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("installation_id").orderBy(*sort_cols)
            ),
        )
        .join(outcomes, "game_session", "left")
        .select(
            "place",
            "installation_id",
            "seq",
            "client_time",
            "game_session",
            "title",
            "event_code",
            LABEL,
        )
        .orderBy("place")
    )
