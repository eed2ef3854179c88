import math

import numpy as np
import pytest

from playgauge.ml.preprocess import Preprocessor, PreprocessorModel
from playgauge.operators.rows import create_literal_df

SCHEMA = "row int, plain double, constant int, kind string, counts map<string, bigint>"
TRAIN_ROWS = [
    (0, 1.0, 5, "b", [("eid_1.5_ct", 3)]),
    (1, 5.0, 5, "a", []),
    (2, math.nan, 5, None, [("x`y", 2)]),
]
PREPROCESSOR_PARAMS = {
    "input_cols": ["plain", "constant", "kind", "counts"],
    "categorical_cols": ["kind"],
}


def collect_feature_vectors(model, df):
    return np.array(
        [row["features"] for row in model.transform(df).orderBy("row").collect()]
    )


def test_feature_slots_are_fitted_on_training_data_and_preserved_after_save_and_load(
    spark, tmp_path
):
    train_df = create_literal_df(spark, TRAIN_ROWS, SCHEMA)
    Preprocessor(**PREPROCESSOR_PARAMS).fit(train_df).save(f"{tmp_path}/model")
    model = PreprocessorModel.load(f"{tmp_path}/model")
    expected_names = [
        "constant",
        "plain",
        "x`y",
        "eid_1.5_ct",
        "kind=a",
        "kind=b",
        "kind=missing",
    ]
    assert [slot.name for slot in model.slots()] == expected_names

    raw = np.array([[1, 0, math.log(4)], [5, 0, 0], [0, 2, 0]])
    expected = np.column_stack(
        [np.zeros(3), (raw - raw.mean(axis=0)) / raw.std(axis=0), np.eye(3)[[1, 0, 2]]]
    )
    np.testing.assert_allclose(
        collect_feature_vectors(model, train_df), expected, atol=1e-12
    )
    unseen_df = create_literal_df(spark, [(0, 2.0, 7, "z", [("new_ct", 9)])], SCHEMA)
    np.testing.assert_allclose(
        collect_feature_vectors(model, unseen_df),
        [[2, 0, *expected[1, 2:4], 0, 0, 0]],
        atol=1e-12,
    )
