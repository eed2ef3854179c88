"""Compute count features at the end of each timeline segment that has an anchor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_zip_with,
    sequence,
    size,
    struct,
    zip_with,
)

from playgauge.functions.features import COUNTS_COL
from playgauge.operators.counts import collect_counts_map
from playgauge.operators.rows import repartition_by_key, sum_aggregates
from playgauge.operators.segments import (
    Segments,
    first_segment_id,
    slice_id_from_segment,
)
from playgauge.operators.slicing import SLICE, SlicePartitioner
from playgauge.sources.folders import materialize

# Count maps are built in blocks of this many segments: a full snapshot for the first, deltas for the rest.
_SEGMENTS_PER_BLOCK = 64


def compute_running_counts(
    increments: DataFrame,
    segments: Segments,
    snapshot_interval: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Return each positive count's ``value`` at anchored segments, on change and every ``snapshot_interval`` segments."""
    partition_cols = segments.slicing.parts
    increments = increments.withColumn(SLICE, slice_id_from_segment(col("segment")))
    if segments.slicing.is_split:
        increments = materialize(increments)
        increments = increments.unionByName(
            _compute_slice_offsets(increments, segments.slicing)
        )
    end_bounds = segments.anchors.groupBy(*partition_cols).agg(
        (F.max("segment") + 1).alias("end")
    )
    partitioned = (
        increments.repartition(tasks, *partition_cols)
        if tasks
        else increments.repartition(*partition_cols)
    )
    return _forward_fill_running_sum(
        partitioned.join(end_bounds, partition_cols),
        [*partition_cols, "name"],
        "segment",
        snapshot_interval,
    )


def collect_changed_counts(increments: DataFrame, segments: Segments) -> DataFrame:
    """Build a map of changed ``counts`` per segment, so that only small maps are joined and shuffled."""
    return collect_counts_map(
        compute_running_counts(increments, segments, _SEGMENTS_PER_BLOCK),
        [*segments.slicing.parts, "segment"],
    )


def forward_fill_counts(anchors: DataFrame) -> DataFrame:
    """Forward-fill each anchor's :func:`collect_changed_counts` map from earlier anchors in its segment block."""
    empty_counts = create_map().cast("map<string, bigint>")

    def append_merged_counts(acc: Column, anchor: Column) -> Column:
        changes = coalesce(anchor[COUNTS_COL], empty_counts)
        updated = map_zip_with(
            element_at(acc, -1), changes, lambda _, old, new: coalesce(new, old)
        )
        return concat(acc, array(updated))

    block = collect_list(struct(*anchors.columns))
    sorted_block = array_sort(
        block, lambda left, right: (left["segment"] - right["segment"]).cast("int")
    )
    filled_maps = F.slice(
        aggregate("run", array(empty_counts), append_merged_counts), 2, size("run")
    )
    block_key = ["installation_id", "run_start"]
    return (
        repartition_by_key(
            anchors.withColumn(
                "run_start", col("segment") - col("segment") % _SEGMENTS_PER_BLOCK
            ),
            block_key,
        )
        .groupBy(*block_key)
        .agg(sorted_block.alias("run"))
        .select(
            inline(
                zip_with(
                    "run",
                    filled_maps,
                    lambda anchor, counts: anchor.withField(COUNTS_COL, counts),
                )
            )
        )
        .drop("segment")
    )


def _compute_slice_offsets(
    increments: DataFrame, partitioner: SlicePartitioner
) -> DataFrame:
    """Return each count's total over all preceding slices, as one increment per slice of a split installation."""
    slice_totals = (
        increments.filter(col(SLICE) > 0)
        .groupBy("installation_id", "name", SLICE)
        .agg(*sum_aggregates(["step"]))
    )
    bounded_totals = partitioner.with_last_slice(slice_totals).withColumnRenamed(
        "last_slice", "end"
    )
    next_slice = col(SLICE) + 1
    return _forward_fill_running_sum(
        bounded_totals, ["installation_id", "name"], SLICE
    ).select(
        "installation_id",
        "name",
        next_slice.alias(SLICE),
        first_segment_id(next_slice).alias("segment"),
        col("value").alias("step"),
    )


def _forward_fill_running_sum(
    increments: DataFrame, keys: Sequence[str], position_col: str, interval: int = 1
) -> DataFrame:
    """Emit the running sum of ``step`` as ``value`` at each increment and each multiple of ``interval`` before ``end``."""
    window = Window.partitionBy(*keys).orderBy(position_col)
    position = col(position_col)
    valid_until = col("until")
    running_sums = increments.withColumns(
        {
            "value": F.sum("step").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "until": least(lead(position_col).over(window), "end"),
        }
    )
    return (
        running_sums.filter(position < valid_until)
        .withColumn(
            "repeat",
            explode(
                sequence(position - position % interval, valid_until - 1, lit(interval))
            ),
        )
        .select(*keys, greatest(position, "repeat").alias(position_col), "value")
    )
