"""Exact Jaccard self-join on word shingles, with matches clustered into near-duplicate groups.

1. Deduplicate identical shingle sets so that each is searched only once.
2. Prune sets that cannot match because too many of their shingles appear in no other set.
3. Partition the remaining sets into bounded blocks, co-locating similar sets. Each block is an inverted index.
4. Query each set against its own block and every earlier block where its prefix (its rarest shingles)
   overlaps the prefix of some set. Prefix filtering guarantees that these blocks contain all its matches.
5. Run the T-occurrence searches. Tasks emit link counts and a spanning forest, never the matching pairs.

Shingles are compared by 64-bit hashes and sets by 128-bit digests. Nothing is capped or approximated, so
a group of distinct but mutually similar texts has quadratic cost, spread over tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from playgauge.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    build_list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    splitmix64_mix,
    iter_text_chunks,
)
from playgauge.llm.components import connected_components
from playgauge.llm.divide_skip import InvertedLists
from playgauge.llm.documents import document_key, filter_by_document_keys
from playgauge.operators.rows import (
    broadcast_if_small,
    repartition_by_key,
    skew_join,
    with_prefix_sum,
)
from playgauge.sources.folders import Materializer, materialize, scratch_tables

_DIGEST_COLS = ["digest_high", "digest_low"]
# Fixed per-set cost added to the shingle count when sizing blocks. Bounds the number of tiny sets per block.
_SET_OVERHEAD = 32


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Fewer than ``width`` words form a single shingle."""
    words = TokenizedTexts(texts)
    padded = np.insert(words.hashes(), np.repeat(np.cumsum(words.counts), width), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        windows = windows * GOLDEN_RATIO_64 + padded[offset : offset + len(windows)]
    hashes = splitmix64_mix(windows).view(np.int64)
    sets = []
    for start, count in zip(
        sizes_to_offsets(words.counts + width)[:-1].tolist(),
        words.counts.tolist(),
        strict=True,
    ):
        shingles = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return a ``(2, len(sets))`` array with the two 64-bit halves of each set's digest."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in sets], np.int64)


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace, with A-Z lowercased. The
    threshold is inclusive. Null texts and texts without words never match. Repeated rows count as ordinary
    duplicates, and rows with duplicate or null ids are each compared by their own text.

    ``block_shingles`` and ``screen_margin`` affect only performance. A search task holds about two blocks. The
    prefilter samples the fraction of shingles by which two matching sets may differ, plus ``screen_margin``.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 50_000
    screen_margin: float = 0.15

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is from 1 to 100 percent."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the minimum id in the row's connected component, including its own, or null if all
        those ids are null. ``n_links`` is the number of other rows that this row matches directly.
        """
        component_id = col("leader.doc.doc_id").alias("component_id")
        return self._verdicts(docs).select(
            "doc.doc_id", col("size").alias("n_shingles"), component_id, "n_links"
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by keeping the full row with the lowest id per group. Rows without words are all kept."""
        matched = self._verdicts(docs).filter(col("n_links") > 0)
        key_counts = matched.groupBy(
            "doc", (col("doc") == col("leader.doc")).alias("leads")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter(~col("leads") | (col("count") > 1))
        )
        deduped = filter_by_document_keys(docs, duplicate_keys, "anti")
        repeated_leaders = duplicate_keys.filter("leads")
        if repeated_leaders.isEmpty():
            return deduped
        return deduped.union(
            filter_by_document_keys(docs, repeated_leaders, "semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(document_key().alias("doc"), "text")
        leader_key = struct(col("doc.doc_id").isNull().alias("lacks_id"), "doc")
        with scratch_tables(docs.sparkSession) as store:
            summaries = store(self._summaries(texts))
            by_digest = summaries.filter(col("size") > 0).groupBy(*_DIGEST_COLS, "size")
            distinct_sets = by_digest.agg(
                F.count("*").alias("copies"), F.min(leader_key).alias("leader")
            )
            classes = store(
                self._screen(texts, distinct_sets).withColumn(
                    "set_id", monotonically_increasing_id()
                )
            )
            candidates = classes.filter("may_link")

            sets = store(self._sets(texts, candidates))
            partitioned = repartition_by_key(
                self._placements(sets, store).join(sets, "set_id"), ["block", "part"]
            )
            schema = "set_id long, root long, links long"
            matches = store(
                partitioned.groupBy("block", "part").applyInArrow(
                    lambda tile: self._search(tile), schema
                )
            )

            clusters = _cluster_linked_sets(candidates, matches, store)
            class_results = classes.join(clusters, "set_id", "left").select(
                *_DIGEST_COLS,
                coalesce("group_leader", "leader").alias("leader"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            )
            rows = skew_join(summaries, class_results, _DIGEST_COLS, "left").fillna(
                {"n_links": 0}
            )
            return materialize(
                rows.select(
                    "doc",
                    "size",
                    coalesce("leader", leader_key).alias("leader"),
                    "n_links",
                )
            )

    def _needed(self, size_col: str) -> Column:
        """Return the minimum shingle overlap that a set of this size needs for any match."""
        return expr(f"({size_col} * {self.percent} + 99) div 100")

    def _summaries(self, texts: DataFrame) -> DataFrame:
        def summarise(chunk: pa.Array) -> Iterator[pa.Array]:
            sets = build_shingle_sets(chunk, self.shingle_words)
            yield pa.StructArray.from_arrays(
                [*_compute_set_digests(sets), _set_sizes(sets)], [*_DIGEST_COLS, "size"]
            )

        summary = map_texts(
            "text", summarise, "struct<digest_high: long, digest_low: long, size: long>"
        )
        return texts.select("doc", summary.alias("summary")).select("doc", "summary.*")

    def _screen(self, texts: DataFrame, classes: DataFrame) -> DataFrame:
        """Add the prefilter flag ``may_link``, which is false only for sets that provably match no other set.

        A shingle unique to one set cannot contribute to any overlap. Unique shingles are counted in just one
        hash range, which is enough to prune most sets and avoids shuffling the remaining shingles.
        """
        sample_fraction = min(1 - self.percent / 100 + self.screen_margin, 1.0)
        max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

        def emit_postings(batch: pa.RecordBatch) -> Iterator[dict]:
            for chunk in iter_text_chunks(batch["text"]):
                sets = build_shingle_sets(chunk, self.shingle_words)
                shingles = np.concatenate(sets)
                owners = np.repeat(_compute_set_digests(sets)[0], _set_sizes(sets))
                yield {
                    "shingle": shingles[shingles <= max_hash],
                    "owner": owners[shingles <= max_hash],
                }

        by_shingle = map_batches(
            texts.select("text"), emit_postings, "shingle long, owner long"
        ).groupBy("shingle")
        owner_bounds = by_shingle.agg(
            F.min("owner").alias("digest_high"), F.max("owner").alias("last")
        )
        unique_counts = (
            owner_bounds.filter(col("digest_high") == col("last"))
            .groupBy("digest_high")
            .count()
        )
        # Postings identify a set by only half of its digest, so sets that collide on that half are never pruned.
        has_collision = F.count("*").over(Window.partitionBy("digest_high")) > 1
        can_match = col("size") - coalesce("count", lit(0)) >= self._needed("size")
        return classes.join(unique_counts, "digest_high", "left").withColumn(
            "may_link", can_match | has_collision
        )

    def _sets(self, texts: DataFrame, classes: DataFrame) -> DataFrame:
        def to_shingles(chunk: pa.Array) -> Iterator[pa.Array]:
            sets = build_shingle_sets(chunk, self.shingle_words)
            yield build_list_array(np.concatenate(sets), _set_sizes(sets))

        leader_keys = broadcast_if_small(
            classes.select("leader.doc", "set_id", "copies")
        )
        leader_texts = texts.join(leader_keys, "doc").dropDuplicates(["set_id"])
        return leader_texts.select(
            "set_id",
            "copies",
            map_texts("text", to_shingles, "array<long>").alias("shingles"),
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's prefix, ``rarest``: its shared shingles minus the ``_needed(size) - 1`` most frequent.

        Also returns the ``lowest`` and ``highest`` shared hashes, which tend to be equal for similar sets.
        """
        postings = sets.select(
            "set_id", F.size("shingles").cast("long").alias("size"), "shingles"
        )
        postings = postings.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        shingle_counts = postings.groupBy("shingle").count().filter(col("count") > 1)
        shared_postings = skew_join(postings, shingle_counts, ["shingle"], "inner")
        frequency_window = Window.partitionBy("set_id").orderBy(
            desc("count"), "shingle"
        )
        unbounded_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = shared_postings.withColumns(
            {
                "place": row_number().over(frequency_window),
                "lowest": F.min("shingle").over(unbounded_window),
                "highest": F.max("shingle").over(unbounded_window),
            }
        )
        prefixes = ranked.filter(col("place") >= self._needed("size"))
        return prefixes.groupBy("set_id", "size", "lowest", "highest").agg(
            collect_list("shingle").alias("rarest")
        )

    def _placements(self, sets: DataFrame, store: Materializer) -> DataFrame:
        """Assign sets to ``(block, part)`` tasks, with ``indexed`` marking the build side of each search.

        Part 0 is the block's self-join. Probe sets from other blocks are hash-partitioned into as many
        additional parts as their total size requires.
        """
        prefixes = store(
            self._prefixes(sets).withColumn("room", col("size") + _SET_OVERHEAD)
        )
        ordered, _ = with_prefix_sum(
            prefixes, ["lowest", "highest", "set_id"], "room", store
        )
        assigned = store(
            ordered.withColumn("home", expr(f"before div {self.block_shingles}"))
        )

        postings = assigned.select(
            "set_id", "size", "room", "home", explode("rarest").alias("shingle")
        )
        block_index = postings.groupBy("shingle", col("home").alias("block"))
        block_index = block_index.agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
        size_filter = (col("largest") >= self._needed("size")) & (
            col("size") >= self._needed("smallest")
        )
        candidates = postings.join(block_index, "shingle").filter(
            (col("block") < col("home")) & size_filter
        )
        probes = store(candidates.select("set_id", "room", "block").distinct())

        parts = probes.groupBy("block").agg(
            ceil(F.sum("room") / self.block_shingles).alias("parts")
        )
        probe_side = skew_join(probes, parts, ["block"], "inner").select(
            "set_id",
            "block",
            (pmod(xxhash64("set_id"), "parts") + 1).alias("part"),
            lit(False).alias("indexed"),
        )
        build_side = (
            assigned.select("set_id", col("home").alias("block"))
            .join(parts, "block", "left")
            .fillna(0)
        )
        all_parts = explode(sequence(lit(0), "parts")).alias("part")
        return probe_side.union(
            build_side.select("set_id", "block", all_parts, lit(True))
        )

    def _search(self, tile: pa.Table) -> pa.Table:
        """Return the local component root and number of linked rows for each set with a match in this task."""
        tile = tile.sort_by([("indexed", "descending"), ("set_id", "ascending")])
        sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        num_indexed = int(tile["indexed"].to_numpy().sum())
        index = InvertedLists(sets[:num_indexed])
        roots = ids.copy()
        link_counts = np.zeros(len(sets), np.int64)
        for query in range(num_indexed if tile["part"][0].as_py() else 0, len(sets)):
            size = len(sets[query])
            candidates, overlaps = index.search(
                sets[query], (size * self.percent + 99) // 100, min(query, num_indexed)
            )
            matches = candidates[
                100 * overlaps
                >= self.percent * (size + index.sizes[candidates] - overlaps)
            ]
            if len(matches):
                link_counts[query] += copies[matches].sum()
                link_counts[matches] += copies[query]
                roots_to_merge = np.unique(roots[np.append(matches, query)])
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
        return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def _cluster_linked_sets(
    classes: DataFrame, matches: DataFrame, store: Materializer
) -> DataFrame:
    """Return the component's ``group_leader`` and the total ``links`` for each set that matches another set."""
    roots = connected_components(
        matches.select(col("set_id").alias("node"), col("root").alias("other")), store
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = link_counts.join(classes.select("set_id", "leader"), "set_id")
    with_roots = linked_sets.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    with_roots = store(with_roots.withColumn("root", coalesce("root", "set_id")))
    leaders = with_roots.groupBy("root").agg(F.min("leader").alias("group_leader"))
    return skew_join(with_roots, leaders, ["root"], "inner").select(
        "set_id", "group_leader", "links"
    )
