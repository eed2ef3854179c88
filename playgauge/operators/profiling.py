"""Data profiling for exploratory charts: sizes, frequencies and distributions of the input tables."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    lag,
    lead,
    lit,
    octet_length,
    sequence,
    sha2,
    spark_partition_id,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from playgauge.functions.events import is_assessment
from playgauge.functions.values import column
from playgauge.operators.rows import (
    create_literal_df,
    union_with_source,
    estimate_num_partitions,
    with_frequency,
)

# Sketches retain 2^14 hashes: exact up to that cardinality, with about 0.8% standard error beyond it.
_SKETCH_BITS = 14
_SKETCH_MERGE_TASKS = 32
_DIGEST_BYTES = 32


def _explode_named_values(values: Mapping[str, Column], key_col: str) -> Column:
    """Build a generator expression that emits one ``(key_col, value)`` row per entry, with values cast to string."""
    pairs = [
        struct(lit(key).alias(key_col), value.cast("string").alias("value"))
        for key, value in values.items()
    ]
    return inline(F.array(*pairs))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every table."""

    def encode_column(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so they count as one value.
        text = (column(name) + 0 if dtype == "double" else column(name)).cast("string")
        # Replace long values with their SHA-256 digest to avoid shuffling payloads.
        digest = unhex(sha2(text, 256))
        return when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
            digest
        )

    def count_batch_values(
        column_names: Sequence[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, array in zip(column_names, batch.columns, strict=True):
                values, counts = array.value_counts().flatten()
                yield pa.record_batch(
                    [pa.repeat(name, len(values)), values, counts],
                    ["column_name", "value", "count"],
                )

    def compute_partial_counts(table: DataFrame) -> DataFrame:
        # Pre-aggregating per batch collapses frequent values without holding all of a split's distinct values.
        encoded = table.select(
            *[
                encode_column(*field).alias(f"_{index}")
                for index, field in enumerate(table.dtypes)
            ]
        )
        return encoded.mapInArrow(
            partial(count_batch_values, table.columns),
            "column_name string, value binary, count bigint",
        )

    key_cols = ["table_name", "column_name"]
    counts = (
        union_with_source(
            {name: compute_partial_counts(table) for name, table in tables.items()},
            "table_name",
        )
        .repartition(estimate_num_partitions(*tables.values()), *key_cols, "value")
        .groupBy(*key_cols, "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    table_column_pairs = [
        (name, column_name)
        for name, table in tables.items()
        for column_name in table.columns
    ]
    all_columns = create_literal_df(
        counts.sparkSession, table_column_pairs, "table_name string, column_name string"
    )
    return all_columns.join(counts, key_cols, "left").fillna(0)


def compare_log_distributions(
    logs: Mapping[str, DataFrame], dimensions: Sequence[str]
) -> DataFrame:
    """Compare two logs' event distributions over each dimension, for installations with an assessment."""
    # Aggregate first, so each installation has one row per combination of values instead of one per event.
    assessed_counts = (
        union_with_source(logs, "dataset")
        .groupBy("dataset", "installation_id", *dimensions)
        .agg(count("*").alias("events"), bool_or(is_assessment()).alias("assessed"))
        .withColumn(
            "assessed",
            bool_or("assessed").over(Window.partitionBy("dataset", "installation_id")),
        )
        .filter("assessed")
    )
    counts = (
        assessed_counts.select(
            "dataset",
            "events",
            _explode_named_values(
                {name: col(name) for name in dimensions}, "dimension"
            ),
        )
        .dropna(subset=["value"])
        .groupBy("dataset", "dimension", "value")
        .agg(F.sum("events").alias("events"))
    )
    value_window = Window.partitionBy("dimension", "value").orderBy("dataset")
    other_share = coalesce(
        lag("share").over(value_window), lead("share").over(value_window), lit(0.0)
    )
    return with_frequency(counts, "events", ["dataset", "dimension"]).withColumn(
        "other_share", other_share
    )


def estimate_audience(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count events and estimate distinct installations and sessions, per dimension value and overall.

    The log is sketched once per combination of values, and those sketches are merged for each dimension.
    A merged theta sketch depends only on the set of values, so duplicates and row order do not affect it.
    """
    id_cols = {"installations": "installation_id", "sessions": "game_session"}
    dimension_values = _explode_named_values(
        {"all": lit(""), **{name: col(name) for name in dimensions}}, "dimension"
    )
    return (
        events.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy(*dimensions, "merger")
        .agg(
            count("*").alias("events"),
            *[
                theta_sketch_agg(xxhash64(id_col), _SKETCH_BITS).alias(name)
                for name, id_col in id_cols.items()
            ],
        )
        .select("events", *id_cols, dimension_values)
        .dropna(subset=["value"])
        .groupBy("dimension", "value")
        .agg(
            F.sum("events").alias("events"),
            *[
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in id_cols
            ],
        )
    )


def estimate_kernel_density(
    series: Mapping[str, DataFrame], num_points: int = 100, margin: float = 3.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each table's ``value``, using Scott's rule for the bandwidth.

    The grid extends ``margin`` bandwidths beyond the value range. Constant series are omitted. Values are
    pre-aggregated into counts, so the cost scales only with the number of distinct values.
    """
    value = col("value")
    weight = col("count")
    bandwidth = col("bandwidth")
    value_counts = (
        union_with_source(series, "series").groupBy("series", "value").count()
    )
    n = F.sum(weight)
    means = value_counts.groupBy("series").agg(
        (F.sum(weight * value) / n).alias("mean")
    )
    stddev = sqrt(try_divide(F.sum(weight * F.pow(value - col("mean"), 2)), n - 1))
    series_stats = (
        value_counts.join(broadcast(means), "series")
        .groupBy("series")
        .agg(
            n.alias("n"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (stddev * F.pow(n, -0.2)).alias("bandwidth"),
        )
        .filter(col("least") < col("greatest"))
    )
    start = col("least") - margin * bandwidth
    end = col("greatest") + margin * bandwidth
    kernel = exp(-F.pow((col("x") - value) / bandwidth, 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        value_counts.join(broadcast(series_stats), "series")
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", start + (end - start) * col("point") / (num_points - 1))
        .groupBy("series", "point", "x", "bandwidth")
        .agg(F.sum(kernel * weight / col("n")).alias("density"))
    )
