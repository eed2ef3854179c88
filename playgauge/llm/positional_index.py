"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table of postings ``(term, doc_id, checksum, position)``. Each task indexes one
partition of the documents into a file sorted by term, so postings are never shuffled and a frequent term's
posting list is spread across all files. A search starts from the rarest terms of each phrase; long posting
lists are read only for the candidate documents matched by the short ones.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term is a word's
64-bit hash. Null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_first,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from playgauge.llm.documents import document_key
from playgauge.llm.expressions import lower_ascii, null_to_empty
from playgauge.operators.rows import broadcast_if_small
from playgauge.sources.folders import Materializer, materialize, scratch_tables

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Sentinel indexed after a document's last word. Real words are never empty, so it is unambiguous.
_END_TOKEN = ""
_DOC_KEY_COLS = ["doc_id", "checksum"]
_NUM_LEADING_TERMS = 2
# Sorting postings takes over ten times the memory of the source text, so use smaller partitions than usual.
_TASKS_PER_PARTITION = 3


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    return xxhash64(lower_ascii(word))


def _doc_key_struct() -> Column:
    return struct(*_DOC_KEY_COLS).alias("doc")


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index. Load an existing one with ``PositionalIndex(spark.read.parquet(folder))``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, store: Materializer = materialize
    ) -> PositionalIndex:
        """Index every word of every document. ``store`` materializes the postings."""
        num_partitions = _TASKS_PER_PARTITION * int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keyed = (
            docs.select(document_key().alias("doc"), "text")
            .select("doc.*", "text")
            .repartition(num_partitions, *_DOC_KEY_COLS)
        )
        words = posexplode(array_append(extract_words("text"), _END_TOKEN)).alias(
            "position", "word"
        )
        postings = keyed.select(*_DOC_KEY_COLS, words).select(
            term_of(col("word")).alias("term"), *_DOC_KEY_COLS, "position"
        )
        return cls(store(postings.sortWithinPartitions("term")))

    def lengths(self) -> DataFrame:
        """Return the document key ``doc`` and word count ``n_words`` for every indexed row."""
        end_postings = self.postings.filter(col("term") == term_of(lit(_END_TOKEN)))
        return end_postings.select(
            _doc_key_struct(), col("position").cast("long").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, store: Materializer = materialize
    ) -> DataFrame:
        """Find all matches of the phrases, each given as a unique ``phrase_id`` and an array of ``terms``.

        A match contains the terms in order, with at most ``slop`` intervening words in total; 0 requires the
        exact phrase. Returns ``phrase_id``, the document key ``doc`` and the matched ``positions``: one row
        per start position, with each subsequent term matched as early as possible.
        """
        with scratch_tables(phrases.sparkSession) as store_temp:
            query_terms = store_temp(self._by_rarity(phrases, store_temp))
            candidates = store_temp(self._candidates(query_terms, slop, store_temp))
            return store(self._verify(candidates, query_terms, slop))

    def _lists_of(self, query_terms: DataFrame) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(query_terms.select("term")), "term", "semi"
        )

    def _by_rarity(self, phrases: DataFrame, store_temp: Materializer) -> DataFrame:
        """Return one row per phrase term, ranked by ``rarity``, where 1 has the shortest posting list."""
        terms = posexplode("terms").alias("offset", "term")
        query_terms = store_temp(
            phrases.select("phrase_id", size("terms").alias("length"), terms)
        )
        term_counts = query_terms.join(
            self._lists_of(query_terms).groupBy("term").count(), "term", "left"
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return term_counts.withColumn("rarity", row_number().over(rarity_window)).drop(
            "count"
        )

    def _candidates(
        self, query_terms: DataFrame, slop: int, store_temp: Materializer
    ) -> DataFrame:
        """Find candidate starts by intersecting the offset-adjusted posting lists of each phrase's rarest terms."""
        rare_postings = store_temp(
            self._lists_of(query_terms.filter(col("rarity") <= _NUM_LEADING_TERMS))
        )

        def get_start_positions(rarity: int) -> DataFrame:
            selected_terms = broadcast_if_small(
                query_terms.filter(col("rarity") == least(lit(rarity), "length"))
            )
            max_start = col("position") - col("offset")
            start = explode(sequence(max_start - slop, max_start)).alias("start")
            return (
                rare_postings.join(selected_terms, "term")
                .select("phrase_id", _doc_key_struct(), start)
                .distinct()
            )

        candidates = get_start_positions(1)
        for rarity in range(2, _NUM_LEADING_TERMS + 1):
            candidates = candidates.join(
                get_start_positions(rarity), candidates.columns, "semi"
            )
        return candidates

    def _verify(
        self, candidates: DataFrame, query_terms: DataFrame, slop: int
    ) -> DataFrame:
        """Probe the index at each term's allowed positions and keep candidates that match all terms in order."""
        min_position = col("start") + col("offset")
        probe_position = explode(
            sequence(
                min_position, min_position + when(col("offset") > 0, slop).otherwise(0)
            )
        )
        probes = candidates.join(
            broadcast_if_small(query_terms), "phrase_id"
        ).withColumn("position", probe_position)
        candidate_postings = self._lists_of(query_terms).join(
            broadcast_if_small(candidates.select("doc.checksum")), "checksum", "semi"
        )
        distinct_postings = candidate_postings.select(
            _doc_key_struct(), "position", "term"
        ).distinct()
        matched_probes = probes.join(
            distinct_postings, distinct_postings.columns, "semi"
        )
        hits = sort_array(collect_list(struct("offset", "position"))).alias("hits")

        def extend_match(positions: Column, hit: Column) -> Column:
            is_in_order = (size(positions) == 0) | (
                hit["position"] > try_element_at(positions, lit(-1))
            )
            is_next = (hit["offset"] == size(positions)) & is_in_order
            return when(is_next, array_append(positions, hit["position"])).otherwise(
                positions
            )

        grouped_hits = matched_probes.groupBy(
            "phrase_id", "doc", "start", "length"
        ).agg(hits)
        matches = grouped_hits.withColumn(
            "positions", aggregate("hits", array().cast("array<int>"), extend_match)
        )
        return matches.filter(size("positions") == col("length")).select(
            "phrase_id", "doc", "positions"
        )
