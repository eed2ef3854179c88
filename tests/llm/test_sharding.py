import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from playgauge.llm.queries import hilbert_shards
from playgauge.llm.sharding import (
    assign_shards,
    hilbert_index,
    quantize_by_rank,
    compute_shard_bounds,
    write_shards,
)
from playgauge.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = create_literal_df(
        spark,
        [(cell,) for cell in product(range(1 << bits), repeat=dimensions)],
        "cell array<int>",
    )
    index_col = hilbert_index([col("cell")[axis] for axis in range(dimensions)], bits)
    indices, path = zip(*sorted(cells.select(index_col, "cell").collect()), strict=True)
    assert indices == tuple(range(1 << bits * dimensions))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_quantize_by_rank_orders_nulls_first(spark):
    df = create_literal_df(
        spark,
        [(None,), (None,), ("a",), ("a",), ("b",), ("b",), ("é",), ("é",)],
        "name string",
    )
    assert dict(df.select("name", quantize_by_rank(df, "name", 2)).collect()) == {
        None: 0,
        "a": 1,
        "b": 2,
        "é": 3,
    }


def test_shard_bounds_allow_data_skipping_on_either_dimension(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64 / 4) AS size", "id div 64 AS day"
    )
    bounds = compute_shard_bounds(
        write_shards(df, f"{tmp_path}/out", ["size", "day"], 16), ["size", "day"]
    )
    assert bounds.where("10 BETWEEN day.low AND day.high").count() == 4
    assert bounds.where("10 BETWEEN size.low AND size.high").count() == 4


def test_shards_are_balanced_and_contiguous_despite_skew_nulls_duplicates_and_column_conflicts(
    spark,
):
    df = spark.range(1003).selectExpr(
        "nullif(id div 2, 7) AS doc_id",
        "IF(id % 5 = 0, NULL, 'hot') AS source",
        *["'x' AS shard", "id AS rank", "1 AS key"],
    )
    actual = (
        assign_shards(df, ["source"], 7, rows_per_task=50)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(actual["rank"]) == list(range(1003))
        and actual.groupby("task").size().max() <= 52
    )
    assert set(actual.groupby("shard").size()) == {143, 144}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard")["slot"]
    )
    assert actual.sort_values(["shard", "slot"])["curve_index"].is_monotonic_increasing


@pytest.mark.parametrize("texts", [[*EDGE_CASE_TEXTS, "long " * 200_000], []])
def test_report_round_trips_all_texts_through_shard_files(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(hilbert_shards(spark, str(tmp_path)).collect())
    payloads = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in actual] == [
        (len(payload) + 8, zlib.crc32(payload), "rows") for payload in payloads
    ]
    assert len({row["shard"] for row in actual}) == len(texts) and not any(
        row["slot"] for row in actual
    )
