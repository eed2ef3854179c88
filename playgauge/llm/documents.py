"""Helpers to key, filter and sample documents while avoiding shuffles of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, struct

from playgauge.functions.values import is_sampled, seeded_hash
from playgauge.operators.rows import broadcast_if_small, collect_bounded, top_n_per_key

MAX_CLASSES = 4096


def document_key() -> Column:
    """Return the join key for per-document results: a struct of the id and a checksum of the text.

    Structs match even when a field is null, and the checksum distinguishes texts with duplicate or null ids.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("checksum")
    )


def filter_by_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents matching the materialized keys in ``keys.doc``."""
    # Pack each row into a struct to avoid column name collisions in the join.
    packed = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return packed.join(broadcast_if_small(keys.select("doc")), "doc", how).select(
        "row.*"
    )


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` distinct rows per non-null label, keyed on ``doc_id``."""
    labelled = df.filter(col(label_col).isNotNull())
    counts = collect_bounded(
        labelled.groupBy(label_col).count(), MAX_CLASSES, f"values of {label_col}"
    )
    if not counts:
        return labelled
    # Downsample first, with a safety margin, so that a large class is not shuffled to a single task.
    fractions = create_map(
        *[
            lit(item)
            for label, count in counts
            for item in (label, (1.2 * size + 20) / count)
        ]
    )
    downsampled = labelled.filter(
        is_sampled(["doc_id"], fractions[col(label_col)], 0, "thinning")
    ).distinct()
    return top_n_per_key(
        downsampled, [label_col], [seeded_hash(df.columns, 0, "draw")], size
    ).drop("place")
