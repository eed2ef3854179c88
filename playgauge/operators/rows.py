"""General-purpose DataFrame operators that stay distributed regardless of key skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    rank,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playgauge.functions.values import column, constant
from playgauge.sources.folders import Materializer, materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33
_TASK_ROWS = 100_000


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising an error instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return collected


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, embedded in the query plan so that Spark knows its size."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def union_with_source(
    tables: Mapping[str | int, DataFrame], source_col: str
) -> DataFrame:
    """Union the tables, tagging each row with its table's key in a leading ``source_col`` column."""
    return union_all(
        df.select(lit(key).alias(source_col), "*") for key, df in tables.items()
    )


def sum_aggregates(columns: Mapping[str, Column] | Iterable[str]) -> list[Column]:
    """Return a ``sum`` aggregate for each named expression or column, aliased to that name."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: col(name) for name in columns}
    )
    return [F.sum(expr).alias(name) for name, expr in exprs.items()]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so few rows are shuffled even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def with_opaque_columns(rows: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, using a generator as a Catalyst optimization barrier.

    Each expression is evaluated once instead of being inlined into every filter that references it, and
    Spark no longer treats the output as partitioned by a replaced key.
    """
    record = struct(*[expr.alias(f"_{name}") for name, expr in exprs.items()])
    column_order = dict.fromkeys([*rows.columns, *exprs])
    output_cols = [
        col(f"_{name}").alias(name) if name in exprs else column(name)
        for name in column_order
    ]
    return rows.select("*", inline(array(record))).select(*output_cols)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows in a way that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Such an operator would also process the entire hot key in one task.
    """
    key_cols = {key: col(key) for key in keys}
    joined = rows.join(with_opaque_columns(lookup, key_cols), list(keys), how)
    return with_opaque_columns(joined, key_cols)


def broadcast_if_small(rows: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def with_prefix_sum(
    rows: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    materializer: Materializer = materialize,
) -> tuple[DataFrame, int]:
    """Add ``before``, the exclusive prefix sum of ``weight_col`` in a total order. Also return the total weight.

    Range partitions are summed independently, and only one sum per partition is collected to the driver.
    """
    partitioned = materializer(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = dict(
        partitioned.groupBy("_range").agg(F.sum(weight_col)).collect()
    )
    offsets = [
        0,
        *accumulate(
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0) + 1)
        ),
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        constant(offsets, "array<bigint>")[col("_range")]
        + F.sum(weight_col).over(window)
        - col(weight_col)
    )
    return partitioned.withColumn("before", prefix_sum).drop("_range"), offsets[-1]


def assign_row_numbers(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Assign 0-based row numbers in a total order using a distributed sort. Also return the row count."""
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    row_number = constant(offsets, "array<bigint>")[partition_id] + col(output_col) % (
        1 << _ROW_BITS
    )
    return sorted_df.withColumn(output_col, row_number), offsets[-1]


def with_frequency(
    counts: DataFrame, count_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``share`` and ``frequency_rank`` to a DataFrame with one row per category."""
    window = Window.partitionBy(*partition_by)
    return counts.withColumns(
        {
            "share": col(count_col) / F.sum(count_col).over(window),
            "frequency_rank": rank().over(window.orderBy(desc(count_col))),
        }
    )


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key with an explicit partition count, so expensive work on a small input gets enough tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Return a partition count that uses every core and bounds the number of rows per task."""
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, sum(table.count() for table in tables) // _TASK_ROWS + 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
