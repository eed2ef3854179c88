import numpy as np

from playgauge.ml.preprocess import Preprocessor
from playgauge.operators.rows import create_literal_df

SCHEMA = "size double, counts map<string, bigint>, colour string"


def test_vectors_are_built_from_map_entries_without_per_slot_lookups(spark):
    train_df = create_literal_df(
        spark, [(1.0, {"a": 3}, "red"), (5.0, {"b": 2}, None)], SCHEMA
    )
    params = {
        "input_cols": train_df.columns,
        "categorical_cols": ["colour"],
        "log_cols": ["a"],
    }
    records = [
        (None, {"b": 4, "new": 9, "a": 3}, "red"),
        (float("nan"), {"colour=red": 1}, "blue"),
        (7.0, {}, None),
    ]
    input_df = create_literal_df(
        spark, [*records, (1.0, None, "red")], SCHEMA
    ).coalesce(1)
    vectors_df = input_df.select(
        Preprocessor(**params).fit(train_df).values(input_df).alias("vector")
    )
    *actual, null_counts_vector = [vector for (vector,) in vectors_df.collect()]
    np.testing.assert_allclose(
        actual, [[3, -1.5, 1, 0, 1], [-1, -1.5, -1, 0, 0], [-1, 2, -1, 1, 0]]
    )
    assert (
        null_counts_vector is None
        and "map_zip_with"
        not in vectors_df._jdf.queryExecution().executedPlan().toString()
    )
