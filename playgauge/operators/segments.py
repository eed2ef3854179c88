"""Split each installation's timeline into segments that end at an anchor or a slice boundary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    row_number,
    shiftleft,
    shiftright,
)

from playgauge.operators.slicing import SLICE, RunningAggregate, SlicePartitioner
from playgauge.sources.folders import materialize
from playgauge.sources.schemas import TIME_ORDER

SEGMENT_KEY = ["installation_id", "segment"]

# A segment ID contains its slice ID shifted left by this many bits, so segments are ordered across slices.
_SLICE_SHIFT = 32
# Each anchor is unioned with the events as a boundary row whose ``opens`` column holds the next segment ID.
# That column is null for events, so a boundary row sorts immediately after its anchor event.
_BOUNDARY_ORDER = [*TIME_ORDER, "opens"]


def first_segment_id(slice_id: Column) -> Column:
    return shiftleft(slice_id.cast("long"), _SLICE_SHIFT)


def slice_id_from_segment(segment_id: Column) -> Column:
    return shiftright(segment_id, _SLICE_SHIFT).cast("int")


class Segments:
    """A segmented timeline: ``events`` tagged with their slice, and ``anchors`` with the ``segment`` they end."""

    def __init__(
        self, events: DataFrame, anchors: DataFrame, slice_rows: int | None = None
    ):
        self.slicing = SlicePartitioner(events, slice_rows=slice_rows)
        self.events = self.slicing.assign(events)
        rank = dense_rank().over(
            Window.partitionBy(*self.slicing.parts).orderBy(*TIME_ORDER)
        )
        numbered_anchors = self.slicing.assign(anchors).withColumn(
            "segment", first_segment_id(col(SLICE)) + rank - 1
        )
        self.anchors = materialize(numbered_anchors)

    def assign(
        self,
        events: DataFrame,
        aggregates: dict[str, RunningAggregate] | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Add ``segment``, the row number ``place`` and any running aggregates to sliced events in a single sort.

        ``tasks`` sets the number of partitions for the sort; by default Spark chooses.
        """
        window = Window.partitionBy(*self.slicing.parts).orderBy(*_BOUNDARY_ORDER)
        current_segment = F.max("opens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        position_cols = {
            "segment": coalesce(current_segment, first_segment_id(col(SLICE))),
            "place": row_number().over(window),
        }
        df = self._with_cuts(events)
        df = (df.repartition(tasks, *self.slicing.parts) if tasks else df).withColumns(
            position_cols
        )
        return _drop_boundary_rows(
            self.slicing.running(df, aggregates, _BOUNDARY_ORDER) if aggregates else df
        )

    def with_next_anchor(self, anchor_expr: Column) -> DataFrame:
        """Add ``anchor``, the value of ``anchor_expr`` for the first anchor at or after each event, across slices."""
        df = self._with_cuts(self.events, anchor_expr.alias("anchor"))
        next_anchor = {"anchor": RunningAggregate("last", col("anchor"))}
        return _drop_boundary_rows(
            self.slicing.running(df, next_anchor, _BOUNDARY_ORDER, backwards=True)
        ).drop(SLICE)

    def _with_cuts(self, events: DataFrame, *extra_cols: Column) -> DataFrame:
        next_segment = (col("segment") + 1).alias("opens")
        boundary_rows = self.anchors.select(
            "installation_id", SLICE, *TIME_ORDER, next_segment, *extra_cols
        )
        return events.unionByName(boundary_rows, allowMissingColumns=True)


def _drop_boundary_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("opens").isNull()).drop("opens")
