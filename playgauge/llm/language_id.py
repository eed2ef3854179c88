"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are
stored with one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of all
languages that contain it. A text is assigned the language with the most hits, after subtracting the
filter's expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from playgauge.functions.values import constant
from playgauge.llm.batches import (
    map_batches,
    map_texts,
    sizes_to_offsets,
    iter_text_chunks,
)
from playgauge.llm.documents import sample_per_class
from playgauge.operators.rows import repartition_by_key
from playgauge.sources.folders import scratch_tables

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# Odd multipliers for the n-gram rolling hash and for the Bloom filters' hash functions.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOOM_HASH_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
# Unicode has no letters at or above this code point.
_CODE_POINT_LIMIT = 0x40000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_CHUNK_BYTES = 1 << 17


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = map(chr, range(_CODE_POINT_LIMIT + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint32,
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash at every position and a mask of single-word n-grams, for each length from 2 up.

    A word's n-grams may include the boundary on either side. Each text occupies its length plus two positions.
    """
    padded = " " + "  ".join(texts.to_pylist()) + " " * _MAX_NGRAM_LENGTH
    letters = _build_letter_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), mode="clip"
    )
    num_positions = len(letters) - _MAX_NGRAM_LENGTH + 1
    is_letter = letters != 0
    hashes = (
        letters[:num_positions] * _ROLLING_HASH_MULTIPLIER
        + letters[1 : num_positions + 1]
    )
    yield hashes, is_letter[:num_positions] | is_letter[1 : num_positions + 1]
    within_word = np.ones(num_positions, bool)
    for offset in range(2, _MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ np.uint32(offset)
        ) * _ROLLING_HASH_MULTIPLIER + letters[offset : num_positions + offset]
        within_word = within_word & is_letter[offset - 1 : num_positions + offset - 1]
        yield hashes, within_word


def _bloom_bit_positions(ngram_hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        (ngram_hashes * multiplier) >> np.uint32(32 - slot_bits)
        for multiplier in _BLOOM_HASH_MULTIPLIERS
    ]


def _count_ngrams(examples: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for language in batch["lang"].unique():
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                valid_hashes = np.concatenate(
                    [hashes[valid] for hashes, valid in _hash_ngrams(chunk)]
                )
                ngrams, counts = np.unique(valid_hashes, return_counts=True)
                yield {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "times": counts,
                }

    partial_counts = map_batches(
        examples, count_batch, "lang string, gram long, times long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("times").alias("times"))


def _build_bloom_filters(
    profiles: DataFrame, num_languages: int, slot_bits: int
) -> np.ndarray:
    """Build Bloom filters from ``(language, gram)`` rows on the executors, collecting only the final bitmaps."""

    def to_bitmap(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        bits[
            np.concatenate(
                _bloom_bit_positions(
                    rows["gram"].to_numpy().astype(np.uint32), slot_bits
                )
            )
        ] = True
        return pa.table(
            {"language": rows["language"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = np.zeros(((num_languages + 7) // 8, 1 << slot_bits), np.uint8)
    for language, bits in (
        profiles.groupBy("language")
        .applyInArrow(to_bitmap, "language int, bits binary")
        .collect()
    ):
        filters[language // 8] |= np.unpackbits(np.frombuffer(bits, np.uint8)) << (
            language % 8
        )
    return filters


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters, ordered by descending training n-gram count.

    Bit ``i % 8`` of ``filters[i // 8]`` holds the filter for ``languages[i]``.
    """

    languages: Sequence[str]
    filters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_per_language: int = 2000,
        slot_bits: int = 19,
        min_frequency: float = 1e-6,
        min_frequency_ratio: float = 0.25,
    ) -> LanguageBloomFilters:
        """Fit on ``text`` and ``lang`` of at most ``max_per_language`` distinct documents per language.

        Rows with no language or no letters are ignored. Bloom filters store no counts, so an n-gram is added
        only if its relative frequency in the language is at least ``min_frequency``, which bounds the number of
        entries, and at least ``min_frequency_ratio`` times that in any other language, which excludes quotations.
        """
        examples = sample_per_class(
            docs.select("doc_id", "text", "lang"), "lang", max_per_language
        )
        with scratch_tables(docs.sparkSession) as store:
            counts = store(_count_ngrams(repartition_by_key(examples, ["doc_id"])))
            totals = dict(counts.groupBy("lang").agg(F.sum("times")).collect())
            languages = sorted(
                totals, key=lambda language: (-totals[language], language)
            )
            language_ids = constant(
                {language: i for i, language in enumerate(languages)},
                "map<string, int>",
            )
            frequency = (
                col("times") / constant(totals, "map<string, bigint>")[col("lang")]
            )
            max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
            is_typical = (frequency >= min_frequency) & (
                frequency >= min_frequency_ratio * max_frequency
            )
            flagged = counts.select(
                language_ids[col("lang")].alias("language"),
                "gram",
                is_typical.alias("typical"),
            )
            return cls(
                languages,
                _build_bloom_filters(
                    flagged.filter("typical"), len(languages), slot_bits
                ),
            )

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's filter."""
        set_bits = np.ravel(
            [
                np.bincount(plane, minlength=256) @ _BYTE_TO_BITS
                for plane in self.filters
            ]
        )
        return (set_bits[: len(self.languages)] / self.filters.shape[1]) ** len(
            _BLOOM_HASH_MULTIPLIERS
        )

    def corrected_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's hits per language, corrected for false positives, and its total n-gram count."""
        sizes = pc.utf8_length(texts).to_numpy() + 2
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, sizes)
        mask_histograms = np.zeros((len(self.filters), len(texts) * 256))
        ngram_counts = np.zeros(len(texts))
        for hashes, valid in _hash_ngrams(texts):
            ngram_counts += np.add.reduceat(
                valid, sizes_to_offsets(sizes)[:-1], dtype=np.int32
            )
            slots = _bloom_bit_positions(hashes, self.filters.shape[1].bit_length() - 1)
            for plane, histogram in zip(self.filters, mask_histograms, strict=True):
                masks = (
                    np.bitwise_and.reduce([plane.take(indices) for indices in slots])
                    * valid
                )
                histogram += np.bincount(bin_offsets + masks, minlength=len(histogram))
        popcounts = mask_histograms.reshape(-1, len(texts), 256) @ _BYTE_TO_BITS
        hits = popcounts.transpose(1, 0, 2).reshape(len(texts), -1)[
            :, : len(self.languages)
        ]
        rates = self.false_positive_rates
        return (
            np.maximum(hits - np.outer(ngram_counts, rates), 0)
            / np.maximum(1 - rates, 1e-9),
            ngram_counts,
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang`` and ``score``, the estimated fraction of all the text's n-grams in its filter.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language with the most training text. Only the text column is read.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        model_bc = SparkSession.active().sparkContext.broadcast(self)

        def predict_chunk(chunk: pa.Array) -> Iterator[pa.Array]:
            hits, totals = model_bc.value.corrected_hits(chunk)
            labels = pa.array([UNDETERMINED, *model_bc.value.languages]).take(
                np.where(totals, hits.argmax(axis=1) + 1, 0)
            )
            scores = np.minimum(hits.max(axis=1) / np.maximum(totals, 1), 1)
            yield pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

        return map_texts(
            text, predict_chunk, "struct<lang: string, score: double>", _CHUNK_BYTES
        )
