"""Feature job: build and save the training, label and scoring tables from event logs and labels."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_keys

from playgauge.functions.features import COUNTS_COL, MODEL_INPUT_COLS
from playgauge.jobs.reports import write_report
from playgauge.operators.anchors import find_anchors, join_labels_to_anchors
from playgauge.operators.counts import MAX_FEATURES, build_vocabulary
from playgauge.operators.feature_reports import feature_cells
from playgauge.operators.history import AnchorHistories
from playgauge.operators.labels import select_worst_labels
from playgauge.operators.outline import Outline
from playgauge.operators.rows import union_with_source, union_all
from playgauge.operators.summaries import installation_features
from playgauge.session import run_concurrently
from playgauge.sources.feature_tables import FeatureTable, write_feature_table
from playgauge.sources.folders import list_names, materialize, read_bytes, write_bytes
from playgauge.sources.ledger import CommitEntry, Ledger
from playgauge.sources.schemas import (
    EXAMPLE_KEY,
    OUTCOME_COLUMNS,
    TABLE_SCHEMAS,
    TIME_ORDER,
)
from playgauge.sources.tables import Tables

_MAX_REPORTED_TITLES = 100


def find_training_anchors(tables: Tables) -> DataFrame:
    """Return one row per labelled assessment that has a start event in the training log."""
    return find_anchors(
        tables["train_events"], tables["train_labels"], tables["assessment_rules"]
    )


def build_training_histories(tables: Tables) -> AnchorHistories:
    return AnchorHistories(tables["train_events"], find_training_anchors(tables))


def build_training_examples(tables: Tables) -> DataFrame:
    """Build the key, outcome and features of every training example, materialized for reuse."""
    return materialize(
        build_training_histories(tables).features(
            tables["assessment_rules"], tables["media_catalog"]
        )
    )


def build_scoring_features(tables: Tables) -> DataFrame:
    """Build the features of every installation to be scored."""
    return installation_features(
        tables["test_events"], tables["assessment_rules"], tables["media_catalog"]
    )


def save_vocabulary(tables: Tables, output: str) -> None:
    """Save the sorted names of the training count features, so that scoring needs no training data."""
    vocabulary = build_vocabulary(
        build_training_histories(tables).count_names(tables["assessment_rules"])
    )
    with Ledger(tables.spark, output).commit() as commit:
        write_bytes(
            tables.spark,
            f"{commit.folder}/vocabulary.json",
            json.dumps(vocabulary).encode(),
        )


def load_vocabulary(spark: SparkSession, output: str) -> list[str]:
    return json.loads(
        read_bytes(spark, f"{Ledger(spark, output).require_latest()}/vocabulary.json")
    )


@dataclass(frozen=True)
class SavedFeatures:
    """The committed output of one feature job run: the tables ``train``, ``labels`` and optionally ``test``."""

    spark: SparkSession
    folder: str

    @classmethod
    def latest(cls, spark: SparkSession, output: str) -> SavedFeatures | None:
        commit_dir = Ledger(spark, output).latest()
        return cls(spark, commit_dir) if commit_dir else None

    def has(self, dataset: str) -> bool:
        return dataset in list_names(self.spark, self.folder)

    def table(self, dataset: str) -> FeatureTable:
        return FeatureTable(self.spark, f"{self.folder}/{dataset}")

    def examples(self) -> DataFrame:
        """Join the training features to their labels by key, and materialize the result to avoid re-parsing."""
        labels = self.table("labels").compact()
        features = self.table("train").compact()
        return materialize(
            labels.join(
                features, [name for name in labels.columns if name in features.columns]
            )
        )

    def cells(self, datasets: Sequence[str]) -> DataFrame:
        """Unpivot the tables to long format, omitting zero counts. Missing key columns become empty strings."""

        def unpivot_dataset(dataset: str) -> DataFrame:
            df = self.table(dataset).compact()
            keyed_df = df.withColumns(
                {key: lit("") for key in EXAMPLE_KEY if key not in df.columns}
            )
            return feature_cells(keyed_df, EXAMPLE_KEY).drop("is_count")

        return union_with_source(
            {dataset: unpivot_dataset(dataset) for dataset in datasets}, "dataset"
        )


def build_features(
    tables: Tables, output: str, max_features: int = MAX_FEATURES
) -> SavedFeatures:
    """Write ``train``, ``labels`` and ``test``. ``test`` has exactly the same feature columns as ``train``."""
    input_names = ["train_events", "test_events", "train_labels", "event_specs"]
    return _build_feature_tables(
        tables, output, input_names, tables["train_labels"], max_features
    )


def build_training_features(
    tables: Tables, output: str, max_features: int = MAX_FEATURES
) -> SavedFeatures:
    """Write only ``train`` and ``labels``."""
    return _build_feature_tables(
        tables,
        output,
        ["train_events", "train_labels"],
        tables["train_labels"],
        max_features,
    )


def build_worst_score_features(
    tables: Tables, output: str, max_features: int = MAX_FEATURES
) -> SavedFeatures:
    """Write ``train`` and ``labels`` for each installation's worst result on each assessment."""
    return _build_feature_tables(
        tables,
        output,
        ["train_events", "train_labels"],
        select_worst_labels(tables["train_labels"]),
        max_features,
    )


def _build_feature_tables(
    tables: Tables,
    output: str,
    input_names: Sequence[str],
    labels: DataFrame,
    max_features: int,
) -> SavedFeatures:
    spark = tables.spark
    rules = tables["assessment_rules"]
    catalog = tables["media_catalog"]
    tables.check_schemas(*input_names, "assessment_rules", "media_catalog")
    event_tables = [name for name in input_names if name.endswith("_events")]
    outlines = dict(
        zip(
            event_tables,
            run_concurrently(
                spark, lambda name: Outline(tables[name], rules, catalog), event_tables
            ),
            strict=True,
        )
    )
    joined_labels = materialize(
        join_labels_to_anchors(outlines["train_events"].markers(), labels, rules)
    )
    has_anchor = col("seq").isNotNull()
    histories = AnchorHistories(
        tables["train_events"],
        joined_labels.filter(has_anchor),
        outlines["train_events"].slice_rows,
    )
    examples = materialize(histories.features(rules, catalog))
    vocabulary = build_vocabulary(
        examples.select(explode(map_keys(COUNTS_COL)).alias("name")), max_features
    )
    datasets = {
        "train": examples.select(*EXAMPLE_KEY, *MODEL_INPUT_COLS),
        "labels": examples.select(*EXAMPLE_KEY, *OUTCOME_COLUMNS),
    }
    if test_outline := outlines.get("test_events"):
        test_features = installation_features(
            tables["test_events"], rules, catalog, slice_rows=test_outline.slice_rows
        )
        datasets["test"] = materialize(test_features)
    with Ledger(spark, output).commit() as commit:

        def write_dataset(dataset: str) -> None:
            write_feature_table(
                datasets[dataset], f"{commit.folder}/{dataset}", vocabulary
            )

        run_concurrently(spark, write_dataset, datasets)
        unmatched_labels = commit.write(
            "labels_without_anchor", joined_labels.filter(~has_anchor).drop(*TIME_ORDER)
        )
        summary = {
            "labels_without_anchor": unmatched_labels.count(),
            "count_features": len(vocabulary),
        }
        write_report(
            spark,
            commit.folder,
            {**_describe_inputs(tables, input_names, outlines, commit), **summary},
        )
    return SavedFeatures(spark, commit.folder)


def _describe_inputs(
    tables: Tables,
    input_names: Sequence[str],
    outlines: dict[str, Outline],
    commit: CommitEntry,
) -> dict:
    """Return the input sizes and the first clip titles with no known length. Writes the full list to the commit."""
    row_counts = {
        name: outlines[name].rows if name in outlines else tables[name].count()
        for name in input_names
    }
    titles = union_all(
        outline.unlisted_titles() for outline in outlines.values()
    ).distinct()
    clips_without_length = commit.write("clips_without_length", titles)
    return {
        "inputs": {
            name: {"rows": row_counts[name], "columns": len(TABLE_SCHEMAS[name])}
            for name in input_names
        },
        "clips_without_length": [
            title
            for (title,) in clips_without_length.orderBy("title").take(
                _MAX_REPORTED_TITLES
            )
        ],
        "clips_without_length_in_all": clips_without_length.count(),
    }
