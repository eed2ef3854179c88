"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from playgauge.llm.documents import filter_by_document_keys
from playgauge.llm.positional_index import PositionalIndex, term_of, extract_words
from playgauge.operators.rows import broadcast_if_small, skew_join
from playgauge.sources.folders import materialize, scratch_tables


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams of each item. Identical n-grams share a ``phrase_id`` across items."""
    items = benchmark.select(
        "item_id", transform(extract_words("text"), term_of).alias("terms")
    )
    start_positions = explode(
        sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    )
    exploded = items.filter(size("terms") > 0).withColumn("first", start_positions)
    ngram = F.slice("terms", col("first"), ngram_size)
    return exploded.select(
        "item_id", xxhash64(ngram).alias("phrase_id"), ngram.alias("terms")
    ).distinct()


def find_overlap_in_index(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Find n-gram overlap between an indexed corpus and the ``(item_id, text)`` rows of a benchmark.

    An n-gram is ``ngram_size`` consecutive words of an item; a shorter item is a single n-gram, and an item
    without words has none. A match may contain up to ``slop`` intervening words.

    Returns one row per indexed row, including duplicates, with its key ``doc``, ``n_words``, ``hit_words``
    (zero-based positions of all matched words) and ``item_ids``. Both arrays are sorted and may be empty.
    Rows with the same ``item_id`` count as one item. Items with a null ID add to ``hit_words`` but not ``item_ids``.
    """
    with scratch_tables(benchmark.sparkSession) as materializer:
        ngrams = materializer(_build_benchmark_ngrams(benchmark, ngram_size))
        matches = index.search(
            ngrams.select("phrase_id", "terms").distinct(), slop, materializer
        )
        item_matches = matches.join(
            broadcast_if_small(ngrams.select("phrase_id", "item_id")), "phrase_id"
        )
        hits_by_doc = item_matches.select(
            "doc", "item_id", explode("positions").alias("position")
        ).groupBy("doc")
        overlap = hits_by_doc.agg(
            collect_set("position").alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
        sorted_arrays = {
            name: sort_array(coalesce(name, array()))
            for name in ("hit_words", "item_ids")
        }
        return materialize(
            skew_join(index.lengths(), overlap, ["doc"], "left").withColumns(
                sorted_arrays
            )
        )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`find_overlap_in_index` on it."""
    with scratch_tables(docs.sparkSession) as materializer:
        return find_overlap_in_index(
            PositionalIndex.build(docs, materializer), benchmark, ngram_size, slop
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents containing any benchmark n-gram, preserving all columns. An empty benchmark drops nothing."""
    overlap = find_benchmark_overlap(docs, benchmark, ngram_size, slop)
    return filter_by_document_keys(docs, overlap.filter(size("hit_words") > 0), "anti")
