"""Shared test helpers for building inputs, running reference SQL and comparing tables."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector

from playgauge.operators.rows import create_literal_df
from playgauge.plans import all_queries
from playgauge.sources.schemas import TABLE_SCHEMAS


def get_queries_with_reference_sql():
    """Return ``{name: (query, sql)}`` for every query whose module defines reference SQL for it."""
    statements = {
        name: (query, query.__globals__.get(f"{name.upper()}_SQL"))
        for name, query in all_queries().items()
    }
    return {name: pair for name, pair in statements.items() if pair[1]}


def write_table(data_dir, table_name, rows):
    """Write dict records to Parquet using the schema of the named input table."""
    arrow_types = {
        "string": pa.string(),
        "int": pa.int32(),
        "bigint": pa.int64(),
        "double": pa.float64(),
        "binary": pa.binary(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    schema = pa.schema(
        {
            column: arrow_types[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        Path(data_dir, f"{table_name}.parquet"),
    )


def make_examples_df(spark, features, labels):
    """Build a keyed training DataFrame from a feature matrix and labels. ``row`` records the input order."""
    pairs = enumerate(zip(labels, features, strict=True))
    records = [
        (i, f"user-{i // 3}", str(i), "quiz", int(label), list(point))
        for i, (label, point) in pairs
    ]
    key_schema = "installation_id string, game_session string, title string"
    schema = f"row int, {key_schema}, accuracy_group int, point array<double>"
    return (
        create_literal_df(spark, records, schema)
        .coalesce(2)
        .withColumn("features", array_to_vector("point"))
    )


def in_order(df, column):
    """Collect one column of a :func:`make_examples_df` DataFrame into an array, in input order."""
    return np.array([value for _, value in sorted(df.select("row", column).collect())])


@contextmanager
def stages_of(spark):
    """Yield a list that is filled on exit with the IDs of the stages this thread ran, excluding skipped stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    executed_stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield executed_stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    all_stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    executed_stages += [
        stage for stage in all_stages if tracker.getStageInfo(stage).numCompletedTasks
    ]


def reference_kappa(labels, predicted):
    """Compute quadratic weighted kappa from its definition, over classes 0 to 3."""
    observed = np.histogram2d(labels, predicted, [np.arange(5) - 0.5] * 2)[0]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    weights = np.subtract.outer(range(4), range(4)) ** 2
    return 1 - (weights * observed).sum() / (weights * expected).sum()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            assert actual_row == expected_row
