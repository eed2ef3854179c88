"""Window aggregates and joins for skewed keys that may be too large for one task.

A window partitioned by installation sends its entire history to one task, and a single ID shared by cloned
devices can account for a third of the log. :class:`SlicePartitioner` detects hot keys from a bounded sample and
splits their rows into consecutive slices of bounded size. Windows run within each slice and are combined with a
small table of totals from preceding slices. Sampling affects only the slice boundaries, not the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from playgauge.functions.values import column, is_sampled
from playgauge.operators.rows import with_opaque_columns
from playgauge.sources.folders import materialize
from playgauge.sources.schemas import TIME_ORDER

# A key that fits in one task has only slice 0. Slices of a hot key are numbered from 1.
SLICE = "slice"

MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 1_000_000
MAX_SLICE_BOUNDARIES = 200_000
_SAMPLES_PER_SLICE = 32
# Pass as ``slice_rows`` to skip scanning the table when it is known to have no hot keys.
UNSLICED = 0


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``. Nulls are ignored; ``before`` excludes the current row."""

    kind: Literal["sum", "max", "first", "last"]
    value: Column
    before: bool = False

    def in_order(self, value: Column) -> Column:
        """Return the aggregate expression for an ordered window."""
        if self.kind in ("first", "last"):
            return (first if self.kind == "first" else last)(value, ignorenulls=True)
        return (F.sum if self.kind == "sum" else F.max)(value)

    def of_slice(self, sort_key: Column, backwards: bool) -> Column:
        """Return the aggregate expression for a slice's unordered rows."""
        if self.kind in ("first", "last"):
            agg_func = max_by if (self.kind == "last") != backwards else min_by
            return agg_func(self.value, when(self.value.isNotNull(), sort_key))
        return self.in_order(self.value)

    def combine(self, prefix: Column, local: Column) -> Column:
        """Merge the aggregate of the preceding slices with that of the current slice."""
        if self.kind == "sum":
            return coalesce(prefix + local, prefix, local)
        if self.kind == "max":
            return greatest(prefix, local)
        return (
            coalesce(prefix, local) if self.kind == "first" else coalesce(local, prefix)
        )


def default_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return a slice size that keeps every core busy for a table with ``total_rows`` rows."""
    return min(
        max(total_rows // (4 * spark.sparkContext.defaultParallelism), MIN_SLICE_ROWS),
        MAX_SLICE_ROWS,
    )


class SlicePartitioner:
    """Split the hot keys of an event table into time-ordered slices.

    ``slice_rows`` defaults to a size that keeps every core busy. It is increased as needed to cap the boundary
    count at roughly ``MAX_SLICE_BOUNDARIES``, which bounds both the sample and the broadcast boundary table.
    """

    def __init__(
        self,
        events: DataFrame,
        keys: Sequence[str] = ("installation_id",),
        slice_rows: int | None = None,
    ):
        self.keys = list(keys)
        self._most_fences = 0
        if slice_rows == UNSLICED:
            return
        total_rows = events.count()
        slice_rows = max(
            slice_rows or default_slice_rows(events.sparkSession, total_rows),
            total_rows // MAX_SLICE_BOUNDARIES,
        )
        if total_rows > slice_rows:
            self._place_fences(events, slice_rows)

    def _place_fences(self, events: DataFrame, slice_rows: int) -> None:
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        boundaries = (
            events.filter(is_sampled(["seq"], stride / slice_rows, 0, "fences"))
            .withColumn(
                "_nth",
                row_number().over(Window.partitionBy(*self.keys).orderBy(*TIME_ORDER)),
            )
            .filter(col("_nth") % stride == 0)
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct(*TIME_ORDER))).alias("_fences"))
        )
        arrow_table = boundaries.toArrow()
        if arrow_table.num_rows:
            self._most_fences = max(
                len(key_boundaries) for key_boundaries in arrow_table["_fences"]
            )
            self._fences = broadcast(
                events.sparkSession.createDataFrame(arrow_table, boundaries.schema)
            )

    @property
    def is_split(self) -> bool:
        """Whether any key has more than one slice."""
        return self._most_fences > 0

    @property
    def parts(self) -> list[str]:
        """The partition columns that identify a slice."""
        return [*self.keys, SLICE] if self.is_split else self.keys

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``slice`` using a binary search over its key's slice boundaries."""
        df = df.withColumn(SLICE, lit(0))
        if not self.is_split:
            return df
        joined = df.join(self._fences, self.keys, "left")
        for bit in reversed(range(self._most_fences.bit_length())):
            probe = col(SLICE) + (1 << bit)
            reached_boundary = try_element_at("_fences", probe) <= struct(*TIME_ORDER)
            joined = joined.withColumn(
                SLICE, when(reached_boundary, probe).otherwise(col(SLICE))
            )
        slice_id = col(SLICE) + col("_fences").isNotNull().cast("int")
        # Input already partitioned by key must be reshuffled, or a key's slices would stay in one partition.
        sliced = with_opaque_columns(
            joined, {SLICE: slice_id, **{key: col(key) for key in self.keys}}
        )
        return sliced.select(*map(column, df.columns))

    def with_last_slice(self, df: DataFrame) -> DataFrame:
        """Add ``last_slice``, the highest slice ID for each key."""
        if not self.is_split:
            return df.withColumn("last_slice", lit(0))
        last_slices = self._fences.select(
            *self.keys, (size("_fences") + 1).alias("last_slice")
        )
        return df.join(last_slices, self.keys, "left").fillna({"last_slice": 0})

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join to a lookup table with one row per key, replicating that row to each slice of a hot key."""
        if not self.is_split:
            return df.join(lookup, self.keys, how)
        slice_ids = sequence(least("last_slice", lit(1)), "last_slice")
        replicated = (
            self.with_last_slice(lookup)
            .withColumn(SLICE, explode(slice_ids))
            .drop("last_slice")
        )
        return self.assign(df).join(replicated, self.parts, how).drop(SLICE)

    def running(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        order_by: Sequence[str] = tuple(TIME_ORDER),
        within: Sequence[str] = (),
        backwards: bool = False,
    ) -> DataFrame:
        """Add running aggregates across slices for each key, optionally subdivided by the ``within`` columns.

        ``df`` must have slices assigned, and ``order_by`` must be unique within a slice.
        """
        direction = desc if backwards else asc
        window = Window.partitionBy(*self.parts, *within).orderBy(
            *map(direction, order_by)
        )
        local_cols = {
            name: agg.in_order(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, -agg.before)
            )
            for name, agg in aggregates.items()
        }
        if not self.is_split:
            return df.withColumns(local_cols)

        prefix_window = (
            Window.partitionBy(*self.keys, *within)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = [
            agg.in_order(col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ]
        slice_prefixes = (
            df.filter(col(SLICE) > 0)
            .groupBy(*self.parts, *within)
            .agg(
                *[
                    agg.of_slice(struct(*order_by), backwards).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .withColumns(
                {
                    "_carry": struct(*prefix_cols),
                    "_earlier": count("*").over(prefix_window),
                }
            )
            .filter(col("_earlier") > 0)
            .select(*self.parts, *within, "_carry")
        )
        return (
            df.withColumns(local_cols)
            .join(materialize(slice_prefixes), [*self.parts, *within], "left")
            .withColumns(
                {
                    name: agg.combine(col("_carry")[name], col(name))
                    for name, agg in aggregates.items()
                }
            )
            .drop("_carry")
        )
