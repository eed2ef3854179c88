"""Text scoring with a log-bilinear language model trained on a full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are compared by
64-bit hashes. The model is class-factored: the most frequent tokens get singleton classes, and the rest are
bucketed by their last two bytes. The network predicts each class from the previous two. Within a class,
probabilities follow the training counts with add-one smoothing, plus one pseudocount for unseen tokens.
This keeps the network's size fixed while the vocabulary remains a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
)

from playgauge.functions.values import seeded_hash
from playgauge.llm.batches import (
    TokenizedTexts,
    build_list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    iter_text_chunks,
)
from playgauge.llm.log_bilinear import LogBilinear
from playgauge.operators.rows import skew_join
from playgauge.sources.folders import materialize, scratch_tables

# A token's lowest byte is a hash of its suffix.
_NUM_SUFFIX_CLASSES = 256
_END_TOKEN = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the start offset of each text."""
    words = TokenizedTexts(texts)
    hashes = (words.hashes() & ~np.uint64(_NUM_SUFFIX_CLASSES - 1)) | (
        words.endings() >> np.uint64(56)
    )
    return (
        np.insert(hashes.view(np.int64), np.cumsum(words.counts), _END_TOKEN),
        sizes_to_offsets(words.counts + 1)[:-1],
    )


@dataclass(frozen=True)
class _TokenCounts:
    """A subset of the vocabulary with training counts, small enough to broadcast."""

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> _TokenCounts:
        table = df.toArrow()
        return cls(table["token"].to_numpy(), table["count"].to_numpy())

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each token, or -1 if it is missing."""
        return self._index.get_indexer(tokens)

    def class_triples(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the class trigram ending at each token, treating ``self.tokens`` as singleton classes."""
        indices = self.find(tokens)
        classes = np.where(
            indices < 0,
            tokens & (_NUM_SUFFIX_CLASSES - 1),
            indices + _NUM_SUFFIX_CLASSES,
        )
        # Every text ends with the end token, so it also serves as start-of-text padding.
        trigrams = np.column_stack([np.roll(classes, 2), np.roll(classes, 1), classes])
        trigrams[starts, 0] = classes[-1]
        return trigrams


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = np.concatenate(
            [_tokenize(chunk)[0] for chunk in iter_text_chunks(batch["text"])]
        )
        yield dict(
            zip(("token", "count"), np.unique(tokens, return_counts=True), strict=True)
        )

    partial_counts = map_batches(
        docs.select("text"), count_batch, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _train_round(
    docs: DataFrame, network: LogBilinear, own_classes: _TokenCounts, seed: list[int]
) -> LogBilinear:
    """Train one model replica per partition and average the replicas, weighted by token count."""
    state_cols = [f"place_{i}" for i in range(2 * network.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        num_tokens = 0
        replica = replace(
            network, weights=network.weights.copy(), squares=network.squares.copy()
        )
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            trigrams = own_classes.class_triples(*_tokenize(chunk))
            replica.train(trigrams, rng)
            num_tokens += len(trigrams)
        if num_tokens:
            state = (
                np.hstack([replica.weights, replica.squares]).astype(float) * num_tokens
            )
            yield pa.record_batch(
                [np.arange(len(state)), np.full(len(state), num_tokens), *state.T],
                ["row", "seen", *state_cols],
            )

    schema = ", ".join(
        ["row long, seen long", *[f"{name} double" for name in state_cols]]
    )
    replicas = docs.select("text").mapInArrow(train_partition, schema)
    means = (
        replicas.groupBy("row")
        .agg(*[(F.sum(name) / F.sum("seen")).alias(name) for name in state_cols])
        .toArrow()
    )
    if not means.num_rows:
        return network
    state = np.column_stack(means.sort_by("row").select(state_cols).columns).astype(
        np.float32
    )
    return LogBilinear(
        network.frequencies, *map(np.ascontiguousarray, np.hsplit(state, 2))
    )


@dataclass(frozen=True)
class _Scorer:
    """The broadcast part of the model. ``class_shares`` holds the total smoothed token count of each class."""

    network: LogBilinear
    own_classes: _TokenCounts
    class_shares: np.ndarray
    frequent: _TokenCounts

    @cached_property
    def _log_shares(self) -> np.ndarray:
        return np.log10(np.append(self.frequent.counts, 0) + 1.0)

    def partial_scores(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's score components, treating ``rare`` tokens as unseen until their counts are joined."""
        tokens, starts = _tokenize(texts)
        trigrams = self.own_classes.class_triples(tokens, starts)
        indices = self.frequent.find(tokens)
        log_unit_probs = (
            self.network.log_chances(trigrams) / np.log(10)
            - np.log10(self.class_shares)[trigrams[:, 2]]
        )
        fields = {
            "n_tokens": np.diff(starts, append=len(tokens)),
            "log_per_share": np.add.reduceat(log_unit_probs, starts),
            "log_shares": np.add.reduceat(self._log_shares[indices], starts),
            "rare": build_list_array(
                tokens[indices < 0],
                np.add.reduceat(indices < 0, starts, dtype=np.int64),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``rare`` is the part of the vocabulary that is not broadcast."""

    scorer: _Scorer
    rare: DataFrame
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        own_classes: int = 1792,
        embedding_dim: int = 16,
        rounds: int = 3,
        max_broadcast_tokens: int = 1_000_000,
        seed: int = 0,
    ) -> LanguageModel:
        """Count all tokens in ``docs``, then train for one epoch, using a disjoint subset of documents per round.

        A null text yields only the end token, and duplicate rows are all counted. Empty input gives a uniform class
        distribution. ``max_broadcast_tokens`` affects only performance: the remaining counts are looked up by a join.
        """
        vocabulary = materialize(_count_tokens(docs))
        suffix_class = col("token").bitwiseAND(_NUM_SUFFIX_CLASSES - 1)
        count_bits = length(F.bin("count"))
        buckets = vocabulary.groupBy(
            suffix_class.alias("ending"), count_bits.alias("bits")
        )
        buckets = (
            buckets.agg(F.sum("count").alias("tokens"), count("*").alias("distinct"))
            .toArrow()
            .to_pandas()
        )
        cumulative_sizes = (
            buckets.groupby("bits")["distinct"]
            .sum()
            .sort_index(ascending=False)
            .cumsum()
        )
        is_frequent = count_bits > max(
            cumulative_sizes.index[cumulative_sizes > max_broadcast_tokens], default=0
        )

        top_k = _TokenCounts.of(
            vocabulary.orderBy(desc("count"), "token").limit(own_classes)
        )
        suffix_totals = np.bincount(
            buckets["ending"],
            buckets["tokens"] + buckets["distinct"],
            _NUM_SUFFIX_CLASSES,
        )
        top_k_totals = np.bincount(
            top_k.tokens & (_NUM_SUFFIX_CLASSES - 1),
            top_k.counts + 1,
            _NUM_SUFFIX_CLASSES,
        )
        class_totals = np.concatenate(
            [suffix_totals - top_k_totals + 1, top_k.counts + 1]
        )

        network = LogBilinear.initial(
            class_totals / class_totals.sum(), embedding_dim, seed
        )
        assigned_round = pmod(
            seeded_hash(["doc_id"], seed, "training round"), lit(rounds)
        )
        for round_idx in range(rounds):
            network = _train_round(
                docs.where(assigned_round == round_idx),
                network,
                top_k,
                [seed, round_idx],
            )
        scorer = _Scorer(
            network, top_k, class_totals, _TokenCounts.of(vocabulary.where(is_frequent))
        )
        return cls(
            scorer,
            vocabulary.where(~is_frequent),
            int(buckets["tokens"].sum()),
            int(buckets["distinct"].sum()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each full text's log10 probability as ``score``, with one row per input row regardless of id.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, the
        log10 probability under an add-one unigram model. A null or empty text yields only the end token.
        """
        spark = docs.sparkSession
        scorer_bc = spark.sparkContext.broadcast(self.scorer)
        return_type = "struct<n_tokens: long, log_per_share: double, log_shares: double, rare: array<long>>"
        partial_scores = map_texts(
            "text", lambda chunk: [scorer_bc.value.partial_scores(chunk)], return_type
        )
        with scratch_tables(spark) as store:
            scored = docs.select("doc_id", partial_scores.alias("parts")).select(
                "doc_id", "parts.*"
            )
            scored = store(scored.withColumn("row", monotonically_increasing_id()))
            matched = skew_join(
                scored.select("row", explode("rare").alias("token")),
                self.rare,
                ["token"],
                "inner",
            )
            rare_log_counts = F.sum(log10(col("count") + 1)).alias("more")
            rare_stats = matched.groupBy("row").agg(
                count("*").alias("seen"), rare_log_counts
            )
            log_counts = col("log_shares") + coalesce("more", lit(0.0))
            log_total_count = float(
                np.log10(self.train_tokens + self.distinct_tokens + 1)
            )
            result = scored.withColumn(
                "n_frequent", col("n_tokens") - size("rare")
            ).join(rare_stats, "row", "left")
            return materialize(
                result.select(
                    "doc_id",
                    "n_tokens",
                    (col("n_frequent") + coalesce("seen", lit(0))).alias("n_known"),
                    (log_counts - col("n_tokens") * log_total_count).alias(
                        "unigram_score"
                    ),
                    (log_counts + col("log_per_share")).alias("score"),
                )
            )
