"""Shard data along a Hilbert curve so that a filter on any clustering column can skip most files.

Each dimension is quantized into equi-depth cells. The curve preserves locality, so a contiguous range of it
covers a narrow range of every dimension, which Parquet's min/max statistics record. Cell and shard boundaries
are computed from metadata alone; the text is shuffled once, directly into its output partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    from_json,
    getbit,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from playgauge.functions.values import column, constant
from playgauge.llm.expressions import binary_search_floor, let
from playgauge.operators.rows import with_prefix_sum
from playgauge.session import run_concurrently
from playgauge.sources.folders import scratch_tables

MAX_DIMENSIONS = 6


@dataclass(frozen=True)
class _EquiDepthRanges:
    """Key ranges with nearly equal row counts. Rows with the same key fall in the same range."""

    first_keys: Column
    rows_before: list[int]
    total: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, num_ranges: int) -> _EquiDepthRanges:
        """Compute range boundaries from exact ranks over all rows. Only each range's first key is collected."""
        with scratch_tables(df.sparkSession) as store_temp:
            ranked, total_rows = with_prefix_sum(
                df.groupBy(key.alias("key")).count(), ["key"], "count", store_temp
            )
            by_range = ranked.groupBy(
                expr(f"before * {num_ranges} div {max(total_rows, 1)}").alias("range")
            )
            boundaries = sorted(
                by_range.agg(F.min("before"), to_json(F.min("key"))).collect()
            )
        keys_json = lit(f"[{','.join(first_key for _, _, first_key in boundaries)}]")
        first_keys = from_json(keys_json, ArrayType(ranked.schema["key"].dataType))
        return cls(
            first_keys, [offset for _, offset, _ in boundaries] or [0], total_rows
        )

    def index(self, key: Column) -> Column:
        return binary_search_floor(self.first_keys, len(self.rows_before), key)


def quantize_by_rank(df: DataFrame, dimension: str, bits: int) -> Column:
    """Map a column to a cell index from 0 to ``2**bits - 1`` by its global rank. Nulls sort first."""
    key = struct(column(dimension).alias("value"))
    ranges = _EquiDepthRanges.of(df, key, 1 << bits)
    bounds = zip(
        ranges.rows_before, [*ranges.rows_before[1:], ranges.total], strict=True
    )
    midpoints = [
        ((start + end) << bits) // max(2 * ranges.total, 1) for start, end in bounds
    ]
    return constant(midpoints, "array<int>")[ranges.index(key)]


def _hilbert_state_table(num_dims: int) -> list[dict[str, int]]:
    """Build the Hilbert curve's state transition table (Hamilton, Compact Hilbert Indices, 2006).

    A state encodes the corner where the curve enters a cube and the axis along which it exits. Entry
    ``state + corner`` holds that sub-cube's position along the curve and the next state.
    """
    num_corners = 1 << num_dims
    gray_codes = [position ^ (position >> 1) for position in range(num_corners)]

    def rotate_left(bits: int, shift: int) -> int:
        shift %= num_dims
        return (bits << shift | bits >> (num_dims - shift)) % num_corners

    def compute_transition(axis: int, entry: int, corner: int) -> dict[str, int]:
        position = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        subcube_entry = gray_codes[(position - 1) & ~1] if position else 0
        odd_position = (position - 1) | 1
        subcube_axis = (
            (odd_position ^ (odd_position + 1)).bit_length() - 1 if position else 0
        )
        next_axis = (axis + subcube_axis + 1) % num_dims
        next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
        return {
            "place": position,
            "state": (next_axis * num_corners + next_entry) * num_corners,
        }

    return [
        compute_transition(*state)
        for state in product(range(num_dims), range(num_corners), range(num_corners))
    ]


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each."""
    if not 1 <= len(cells) <= MAX_DIMENSIONS or not 1 <= bits * len(cells) <= 62:
        raise ValueError(
            f"The curve takes 1 to {MAX_DIMENSIONS} dimensions and at most 62 bits in all."
        )
    transitions = constant(
        _hilbert_state_table(len(cells)), "array<struct<place: bigint, state: int>>"
    )
    initial_state = struct(lit(0).cast("long").alias("place"), lit(0).alias("state"))

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, bit: Column) -> Column:
            corner = sum(
                getbit(point[axis], bit) * (1 << axis) for axis in range(len(cells))
            )
            transition = transitions[acc["state"] + corner]
            position = acc["place"] * (1 << len(cells)) + transition["place"]
            return struct(position.alias("place"), transition["state"].alias("state"))

        return aggregate(
            sequence(lit(bits - 1), lit(0)), initial_state, apply_transition
        )["place"]

    return let(array(*cells), encode_point)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. With fewer rows than
    shards, some shards are empty; empty input gives empty output. Nulls sort first. Ties on the curve are
    broken by ``doc_id``, so a skewed cell is spread across tasks and shards. Duplicate rows each get a slot.
    Document text does not affect the assignment. Existing columns with the three added names are replaced.

    Targets at least ``spark.sql.shuffle.partitions`` range partitions of at most ``rows_per_task`` rows each.
    """
    cells = run_concurrently(
        docs.sparkSession, lambda name: quantize_by_rank(docs, name, bits), dimensions
    )
    sort_key = struct(hilbert_index(cells, bits).alias("curve_index"), "doc_id")
    payload_cols = [
        column(name) for name in docs.drop("curve_index", "shard", "slot").columns
    ]
    keyed = docs.select(sort_key.alias("key"), struct(*payload_cols).alias("row"))

    total_rows = max(docs.count(), 1)
    min_tasks = max(
        total_rows / rows_per_task,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ranges = _EquiDepthRanges.of(
        keyed, col("key"), shards * math.ceil(min_tasks / shards)
    )
    partitioned = keyed.withColumn("run", ranges.index(col("key"))).repartitionById(
        len(ranges.rows_before), "run"
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("run").orderBy("key.curve_index", "key.doc_id")
        )
        - 1
    )
    ranked = partitioned.withColumn(
        "rank", constant(ranges.rows_before, "array<bigint>")[col("run")] + local_rank
    )
    sharded = ranked.withColumn("shard", expr(f"rank * {shards} div {total_rows}"))
    slot = expr(f"rank - (shard * {total_rows} + {shards - 1}) div {shards}")
    return sharded.select(
        "row.*",
        "key.curve_index",
        col("shard").cast("int").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(
    docs: DataFrame, folder: str, dimensions: Sequence[str], shards: int, **options: int
) -> DataFrame:
    """Write :func:`assign_shards` output to a new ``folder``, partitioned by shard in slot order, and read it back."""
    sharded = assign_shards(docs, dimensions, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each shard's min (``low``) and max (``high``) per dimension, for data skipping."""
    bounds = [
        struct(F.min(column(name)).alias("low"), F.max(column(name)).alias("high"))
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(
        *[min_max.alias(name) for min_max, name in zip(bounds, dimensions, strict=True)]
    )
