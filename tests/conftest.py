import os

import numpy as np
import pytest

from playgauge.session import build_session
from playgauge.sources.tables import Tables
from tests.awkward import write_edge_case_tables
from tests.support import make_examples_df


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Return a reader for the smallest sample dataset."""
    return Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def larger_sample(spark):
    return Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return Tables(spark, str(folder))


@pytest.fixture(scope="session")
def planted(spark):
    """Return zero-inflated count features, labels (0-3) driven by the first three, and a training DataFrame of both."""
    rng = np.random.default_rng(7)
    features = (rng.poisson(3, (600, 9)) * (rng.random((600, 9)) < 0.7)).astype(float)
    signal = (
        features[:, 0]
        - features[:, 1]
        + 3 * (features[:, 2] > 2)
        + rng.normal(0, 1, 600)
    )
    labels = np.digitize(signal, np.quantile(signal, [0.25, 0.4, 0.6]))
    return features, labels, make_examples_df(spark, features, labels)
