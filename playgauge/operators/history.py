"""Point-in-time features: each installation's activity as of the start of each labelled assessment.

Joining events to labels would duplicate a history once per label. Instead, the anchors split each
installation's timeline into segments, every event is aggregated once in its own segment, and each anchor
takes the running totals at the end of its segment. The log is shuffled once, by installation and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from playgauge.operators.counts import compute_count_deltas
from playgauge.operators.rows import estimate_num_partitions
from playgauge.operators.running_counts import (
    collect_changed_counts,
    forward_fill_counts,
    compute_running_counts,
)
from playgauge.operators.running_totals import (
    compute_running_totals,
    aggregate_segment_visits,
)
from playgauge.operators.segments import SEGMENT_KEY, Segments
from playgauge.operators.slicing import SLICE, RunningAggregate
from playgauge.sources.folders import materialize
from playgauge.sources.schemas import EXAMPLE_KEY, OUTCOME_COLUMNS, TIME_ORDER


class AnchorHistories:
    """The history of every anchor: its installation's events up to and including it, in time order.

    ``anchors`` comes from :func:`playgauge.operators.anchors.find_anchors`.
    """

    def __init__(
        self, events: DataFrame, anchors: DataFrame, slice_rows: int | None = None
    ):
        self._events = events
        self._segments = Segments(events, anchors, slice_rows)
        self._slicing = self._segments.slicing

    def totals(self, catalog: DataFrame | None = None) -> DataFrame:
        """Return the anchors with their scalar features. Clip views are measured only if ``catalog`` is given."""
        visits = self._shared_between_slices(
            aggregate_segment_visits(self._segments, catalog)
        )
        return self._at_anchors(compute_running_totals(visits, self._slicing)).drop(
            "segment"
        )

    def counts(self, rules: DataFrame) -> DataFrame:
        """Return one ``(name, value)`` row per anchor and positive count feature."""
        num_partitions = estimate_num_partitions(self._events)
        event_counts = self._segments.assign(
            self._segments.events, tasks=num_partitions
        ).withColumn("rows", lit(1))
        deltas = compute_count_deltas(
            event_counts,
            rules,
            tasks=num_partitions if self._slicing.is_split else None,
        )
        counts = compute_running_counts(deltas, self._segments, tasks=num_partitions)
        # Counts far outnumber anchors, so use a shuffle hash join to avoid sorting the counts.
        anchors = self._segments.anchors.repartition(num_partitions, *SEGMENT_KEY).hint(
            "shuffle_hash"
        )
        return counts.join(anchors, SEGMENT_KEY).select(*EXAMPLE_KEY, "name", "value")

    def features(
        self,
        rules: DataFrame,
        catalog: DataFrame | None = None,
        sessions_only: bool = False,
    ) -> DataFrame:
        """Return the anchors with their scalar features and the ``counts`` map.

        See :func:`compute_count_deltas` for ``sessions_only``.
        """
        event_cols = [] if sessions_only else ["event_id", "event_code"]
        visits = materialize(
            aggregate_segment_visits(self._segments, catalog, event_cols)
        )
        changed_counts = collect_changed_counts(
            compute_count_deltas(visits, rules, sessions_only), self._segments
        )
        segment_totals = compute_running_totals(visits, self._slicing).join(
            changed_counts, [*self._slicing.parts, "segment"], "left"
        )
        return forward_fill_counts(self._at_anchors(segment_totals))

    def count_names(self, rules: DataFrame) -> DataFrame:
        """Return the distinct ``name`` of every count feature that occurs in at least one history."""
        sort_key = struct(*TIME_ORDER)
        last_anchors = self._segments.anchors.groupBy("installation_id").agg(
            F.max(sort_key).alias("last")
        )
        distinct_events = (
            self._slicing.join(self._events, last_anchors, "inner")
            .filter(sort_key <= col("last"))
            .select("title", "media_type", "event_id", "event_code")
            .distinct()
        )
        placeholders = {
            "installation_id": lit(""),
            "game_session": lit(""),
            "segment": lit(0),
            "rows": lit(1),
        }
        return (
            compute_count_deltas(distinct_events.withColumns(placeholders), rules)
            .select("name")
            .distinct()
        )

    def sizes(self) -> DataFrame:
        """Return the anchors with their ``history_events`` and ``later_events`` counts."""
        events = self._segments.assign(self._segments.events)
        sizes = self._shared_between_slices(events.groupBy(*SEGMENT_KEY, SLICE).count())
        history_aggs = {"history_events": RunningAggregate("sum", col("count"))}
        later_aggs = {
            "later_events": RunningAggregate("sum", col("count"), before=True)
        }
        sizes = self._slicing.running(sizes, history_aggs, ["segment"])
        sizes = self._slicing.running(sizes, later_aggs, ["segment"], backwards=True)
        return self._at_anchors(sizes.fillna({"later_events": 0}), TIME_ORDER).drop(
            "segment", "count"
        )

    def next_anchors(self) -> DataFrame:
        """Return every event with the first anchor at or after it, if any.

        Adds ``anchor_session``, ``anchor_seq`` and ``anchor_time``. An event belongs to the history of that
        anchor and of all later ones, so the result represents all histories with one row per event.
        """
        aliases = {
            "game_session": "anchor_session",
            "seq": "anchor_seq",
            "client_time": "anchor_time",
        }
        anchor = struct(*[col(name).alias(alias) for name, alias in aliases.items()])
        return self._segments.with_next_anchor(anchor).select(
            *self._events.columns, "anchor.*"
        )

    def _at_anchors(
        self, segment_totals: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        anchors = self._segments.anchors.select(
            "segment", *EXAMPLE_KEY, *OUTCOME_COLUMNS, *extra_cols
        )
        return anchors.join(segment_totals.drop(SLICE), SEGMENT_KEY)

    def _shared_between_slices(self, summary: DataFrame) -> DataFrame:
        """Materialize ``summary`` if histories are split: cross-slice totals reread it and would reshuffle the log."""
        return materialize(summary) if self._slicing.is_split else summary


def get_anchor_history(events: DataFrame, anchor: Row) -> DataFrame:
    """Return the source events of one anchor's features, for inspection. The filter is pushed down to the scan."""
    event_time = col("client_time")
    anchor_time = lit(str(anchor["client_time"])).cast("timestamp_ntz")
    is_in_history = (event_time < anchor_time) | (
        (event_time == anchor_time) & (col("seq") <= anchor["seq"])
    )
    return events.filter(
        (col("installation_id") == anchor["installation_id"]) & is_in_history
    )
