"""Build a scoring event log with known outcomes, to test scoring end to end before running it on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from playgauge.functions.values import seeded_hash
from playgauge.jobs.features import find_training_anchors
from playgauge.operators.rows import broadcast_if_small, first_row_per_key, skew_join
from playgauge.sources.ledger import Ledger
from playgauge.sources.schemas import EXAMPLE_KEY, LABEL, TABLE_SCHEMAS, TIME_ORDER
from playgauge.sources.tables import Tables

_INSTALLATION_KEY = ["installation_id"]


def build_backtest(tables: Tables, output_dir: str, seed: int = 0) -> DataFrame:
    """Truncate each training history at the start of one of its labelled assessments, sampled uniformly.

    Writes the truncated log as ``test_events.parquet``, so the commit directory can supply that input table,
    and one row per installation to ``outcomes``. Returns the events joined to their installation's outcome.
    """
    sample_hash = seeded_hash(EXAMPLE_KEY, seed, "backtest")
    sampled_anchors = first_row_per_key(
        find_training_anchors(tables), _INSTALLATION_KEY, [sample_hash, *EXAMPLE_KEY]
    )
    target_cols = [
        col("game_session").alias("target_session"),
        col("title").alias("target_title"),
        LABEL,
    ]
    with Ledger(tables.spark, output_dir).commit() as commit:
        saved_outcomes = commit.write(
            "outcomes",
            sampled_anchors.select(
                *_INSTALLATION_KEY, *target_cols, struct(*TIME_ORDER).alias("anchor")
            ),
        )
        outcomes = broadcast_if_small(saved_outcomes)
        anchored_events = skew_join(
            tables["train_events"],
            outcomes.select(*_INSTALLATION_KEY, "anchor"),
            _INSTALLATION_KEY,
            "inner",
        )
        truncated_events = anchored_events.filter(struct(*TIME_ORDER) <= col("anchor"))
        test_events = commit.write(
            "test_events.parquet",
            truncated_events.select(*TABLE_SCHEMAS["test_events"]),
        )
    labelled_events = skew_join(test_events, outcomes, _INSTALLATION_KEY, "inner")
    return labelled_events.select(
        *test_events.columns, "target_session", "target_title", LABEL
    )
