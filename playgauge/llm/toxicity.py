"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic and one for non-toxic text.

A text's margin is its per-token log-likelihood ratio, which Platt scaling converts to a score. If estimated
independently, the models would differ by chance on every rare n-gram, and that noise would outweigh the few
informative words. Both models therefore use the same *pooled* counts, at the bigram and back-off levels,
for every n-gram that is not significantly more frequent in one class.

Text is split on ASCII punctuation and whitespace, and A-Z is lowercased. A long word produces two tokens,
its stem followed by the full word, so that inflected forms share statistics. Bigrams are deduplicated per
text in training and per passage in scoring, so that repeating a word does not inflate the evidence.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from playgauge.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    map_batches,
    map_texts,
    sizes_to_offsets,
    positions_within_groups,
    iter_text_chunks,
)
from playgauge.llm.documents import sample_per_class
from playgauge.operators.rows import (
    repartition_by_key,
    first_row_per_key,
    skew_join,
    sum_aggregates,
)
from playgauge.sources.folders import Materializer, scratch_tables

TOXICITY_THRESHOLD = 0.7

_CLASSES = ("ordinary", "toxic")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_STEM_BYTES = 5
_PASSAGE_TOKENS = 512
_START_TOKEN = 0
_DISCOUNT = 0.75
_MIN_ODDS_RATIO = 4
# Added to every text's length to shrink the noisy margins of very short texts toward zero.
_EXTRA_TOKENS = 20


def _extract_bigrams(
    texts: pa.Array, passage_tokens: int = sys.maxsize
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, previous token and current token of each passage's distinct bigrams."""
    words = TokenizedTexts(texts, _SEPARATORS)
    token_mask = np.column_stack(
        [np.ones(len(words.lengths), bool), words.lengths > _STEM_BYTES]
    )
    tokens = np.column_stack([words.beginnings(_STEM_BYTES), words.hashes()])[
        token_mask
    ].view(np.int64)
    offsets = sizes_to_offsets(1 + token_mask[:, 1])[sizes_to_offsets(words.counts)]
    previous = np.append(_START_TOKEN, tokens)
    previous[offsets] = _START_TOKEN
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    previous = previous[:-1]
    passage_ids = (
        offsets[text_indices]
        + positions_within_groups(np.diff(offsets)) // passage_tokens
    )
    is_first = _first_occurrence_mask(passage_ids, _hash_bigrams(previous, tokens))
    return text_indices[is_first], previous[is_first], tokens[is_first]


def _first_occurrence_mask(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return ~pd.Index(hashes.view(np.int64) + groups).duplicated()


def _hash_bigrams(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return previous.view(np.uint64) * GOLDEN_RATIO_64 + tokens.view(np.uint64)


@dataclass(frozen=True)
class _ClassLookupTable:
    """Maps each key to one value per class. The last row of ``values`` is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self._index.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class KneserNey:
    """Per-class bigram models: P(token | previous) = seen[previous, token] + back_off[previous] * continuation[token].

    All out-of-vocabulary tokens map to a single unknown token.
    """

    seen: _ClassLookupTable
    back_off: _ClassLookupTable
    continuation: _ClassLookupTable

    def chances(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return one row per token with its conditional probability under the non-toxic and toxic models."""
        return (
            self.seen[_hash_bigrams(previous, tokens)]
            + self.back_off[previous] * self.continuation[tokens]
        )

    def margin(self, text: Column | str = "text") -> Column:
        """Return toxic minus non-toxic log-likelihood in nats per token, or null for a text without words."""
        model_bc = SparkSession.active().sparkContext.broadcast(self)

        def compute_margins(chunk: pa.Array) -> Iterator[pa.Array]:
            text_indices, previous, tokens = _extract_bigrams(chunk, _PASSAGE_TOKENS)
            probs = model_bc.value.chances(previous, tokens)
            log_ratios = np.bincount(
                text_indices, np.log(probs[:, 1] / probs[:, 0]), len(chunk)
            )
            lengths = np.bincount(text_indices, minlength=len(chunk))
            yield pa.array(log_ratios / (lengths + _EXTRA_TOKENS), mask=lengths == 0)

        return map_texts(text, compute_margins, "double")


def _count_document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count the per-class document frequency of each bigram and unigram. Unigram rows have a null ``previous``."""

    def emit_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
        for is_toxic in (False, True):
            for chunk in iter_text_chunks(
                batch["text"].filter(np.asarray(batch["is_toxic"]) == is_toxic)
            ):
                text_indices, previous, tokens = _extract_bigrams(chunk)
                unigrams = tokens[_first_occurrence_mask(text_indices, tokens)]
                for context, current in (
                    (previous, tokens),
                    (pa.nulls(len(unigrams), pa.int64()), unigrams),
                ):
                    yield {
                        "previous": context,
                        "token": current,
                        "is_toxic": np.full(len(current), is_toxic),
                    }

    ngrams_df = map_batches(
        examples_df, emit_ngrams, "previous long, token long, is_toxic boolean"
    )
    class_counts = [
        count_if(~col("is_toxic")).alias("ordinary"),
        count_if("is_toxic").alias("toxic"),
    ]
    return ngrams_df.groupBy("previous", "token").agg(*class_counts)


def _differs_significantly(
    ordinary: Column, toxic: Column, proportions: dict[str, float], min_evidence: float
) -> Column:
    """Check whether two counts deviate from the class proportions, by both a G-test and a minimum effect size."""
    counts = {"ordinary": ordinary, "toxic": toxic}
    rates = [count / proportions[name] for name, count in counts.items()]
    expected = {
        name: proportion * (ordinary + toxic)
        for name, proportion in proportions.items()
    }
    terms = [
        when(count > 0, count * log(count / expected[name]))
        for name, count in counts.items()
    ]
    g_statistic = 2 * sum(coalesce(term, lit(0.0)) for term in terms)
    return (g_statistic >= min_evidence) & (
        greatest(*rates) >= _MIN_ODDS_RATIO * least(*rates)
    )


def _class_counts(proportions: dict[str, float], min_count: float) -> dict[str, Column]:
    """Build each model's total and discounted count columns from ``pooled``, ``differs`` and the per-class counts.

    Class-specific counts are scaled to the pooled size. N-grams with ``uses`` below ``min_count`` are pruned:
    their discounted count is zero.
    """
    counts = {"listed": col("uses") >= min_count}
    for name, proportion in proportions.items():
        count = when(col("differs"), col(name)).otherwise(col("pooled"))
        scale = when(col("differs"), 1 / proportion).otherwise(1.0)
        counts[f"{name}_all"] = count * scale
        counts[f"{name}_kept"] = when(
            counts["listed"] & (count > 0), (count - _DISCOUNT) * scale
        ).otherwise(0.0)
    return counts


def _stack_class_columns(table: pa.Table, suffix: str) -> np.ndarray:
    return np.column_stack([table[f"{name}_{suffix}"].to_numpy() for name in _CLASSES])


def _fit_kneser_ney(
    examples_df: DataFrame,
    min_evidence: float,
    max_entries: int,
    materialize: Materializer,
) -> KneserNey:
    counts_df = materialize(_count_document_frequencies(examples_df)).withColumn(
        "uses", col("ordinary") + col("toxic")
    )
    is_bigram = col("previous").isNotNull()
    totals = counts_df.where(is_bigram).agg(*sum_aggregates(_CLASSES)).fillna(0).first()
    proportions = {name: (totals[name] + 1) / (sum(totals) + 2) for name in _CLASSES}
    # At most max_entries counts can reach total / max_entries, which bounds the table size.
    class_counts = _class_counts(proportions, max(2, sum(totals) / max_entries))

    tokens_df = counts_df.groupBy("token").agg(
        F.count("previous").alias("pooled"),
        F.sum(when(is_bigram, col("uses"))).alias("uses"),
        *[count_if(is_bigram & (col(name) > 0)).alias(name) for name in _CLASSES],
        *[
            F.max(when(~is_bigram, col(name))).alias(f"{name}_texts")
            for name in _CLASSES
        ],
    )
    # Neither duplicate passages nor repeated occurrences within one text count as independent evidence.
    evidence = [least(name, f"{name}_texts") for name in _CLASSES]
    tokens_df = materialize(
        tokens_df.withColumn(
            "differs", _differs_significantly(*evidence, proportions, min_evidence)
        ).withColumns(class_counts)
    )

    bigrams_df = skew_join(
        counts_df.where(is_bigram),
        tokens_df.where("differs").select("token", "differs"),
        ["token"],
        "left",
    )
    differs = col("differs").isNotNull() | _differs_significantly(
        *map(col, _CLASSES), proportions, min_evidence
    )
    bigrams_df = bigrams_df.withColumns({"differs": differs, "pooled": col("uses")})
    return KneserNey(
        *_build_bigram_tables(materialize(bigrams_df.withColumns(class_counts))),
        _build_continuation_table(tokens_df),
    )


def _build_bigram_tables(
    bigrams_df: DataFrame,
) -> tuple[_ClassLookupTable, _ClassLookupTable]:
    count_cols = [f"{name}_{suffix}" for name in _CLASSES for suffix in ("all", "kept")]
    contexts = (
        bigrams_df.groupBy("previous")
        .agg(*sum_aggregates(count_cols), F.max("listed").alias("listed"))
        .where("listed")
        .toArrow()
    )
    totals = _ClassLookupTable(
        contexts["previous"].to_numpy(),
        np.maximum(_stack_class_columns(contexts, "all"), 1),
    )
    back_off_weights = 1 - _stack_class_columns(contexts, "kept") / totals.values
    frequent_bigrams = (
        bigrams_df.where("listed").select("previous", "token", *count_cols).toArrow()
    )
    previous = frequent_bigrams["previous"].to_numpy()
    discounted_probs = np.vstack(
        [_stack_class_columns(frequent_bigrams, "kept") / totals[previous], [0, 0]]
    )
    back_off = _ClassLookupTable(totals.keys, np.vstack([back_off_weights, [1, 1]]))
    return (
        _ClassLookupTable(
            _hash_bigrams(previous, frequent_bigrams["token"].to_numpy()),
            discounted_probs,
        ),
        back_off,
    )


def _build_continuation_table(tokens_df: DataFrame) -> _ClassLookupTable:
    vocabulary = tokens_df.where("listed").toArrow()
    unknown_count = tokens_df.where(~col("listed")).agg(F.sum("pooled")).first()[0] or 1
    discounted_counts = np.vstack(
        [_stack_class_columns(vocabulary, "kept"), [unknown_count - _DISCOUNT] * 2]
    )
    probs = discounted_counts / (
        _stack_class_columns(vocabulary, "all").sum(axis=0) + unknown_count
    )
    return _ClassLookupTable(
        vocabulary["token"].to_numpy(), probs + (1 - probs.sum(axis=0)) / len(probs)
    )


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method, using the smoothed targets of Platt (1999)."""
    positives = is_toxic.sum()
    negatives = (~is_toxic).sum()
    intercept_only = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    if (
        not positives
        or not negatives
        or margins[is_toxic].mean() <= margins[~is_toxic].mean()
    ):
        return tuple(intercept_only.tolist())
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefficients / 2)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-9 * np.eye(2)
        coefficients += 0.5 * np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return tuple(coefficients.tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the Platt scaling parameters that convert their margin to a score."""

    models: KneserNey
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 2500,
        min_evidence: float = 12.0,
        max_entries: int = 2_000_000,
    ) -> ToxicityModel:
        """Train on the full text of at most ``max_per_class`` documents from each class.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels, null ids and labels with no matching document
        are dropped. Documents are deduplicated by id and treated as toxic if any of their labels is toxic.
        ``min_evidence`` is the minimum G statistic for an n-gram to get class-specific counts. Each lookup
        table is limited to ``max_entries`` rows; rarer n-grams use the back-off distribution.
        If either class has no examples, every text with words scores the smoothed fraction of toxic labels.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            doc_labels_df = labels.groupBy("doc_id").agg(
                (F.max(col("toxic").cast("int")) > 0).alias("is_toxic")
            )
            matched_df = doc_labels_df.join(
                docs.select("doc_id").distinct(), "doc_id", "semi"
            )
            sampled_df = broadcast(
                sample_per_class(materialize(matched_df), "is_toxic", max_per_class)
            )
            examples_df = first_row_per_key(
                docs.select("doc_id", "text").join(sampled_df, "doc_id"),
                ["doc_id"],
                [desc("text")],
            )
            examples_df = repartition_by_key(materialize(examples_df), ["doc_id"])
            models = _fit_kneser_ney(
                examples_df, min_evidence, max_entries, materialize
            )
            scored = (
                examples_df.select(models.margin().alias("margin"), "is_toxic")
                .toArrow()
                .drop_null()
            )
        return cls(
            models,
            *_fit_platt_scaling(
                scored["margin"].to_numpy(), scored["is_toxic"].to_numpy()
            ),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 based only on the full text. Null texts and texts without words score 0."""
        return coalesce(
            1 / (1 + exp(-self.slope * self.models.margin(text) - self.intercept)),
            lit(0.0),
        )

    def keep(self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD) -> DataFrame:
        """Return the documents scoring below ``threshold``, with all columns. Duplicate rows get the same result."""
        return docs.where(self.score() < threshold)
