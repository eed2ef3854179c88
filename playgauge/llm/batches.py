"""Arrow batch utilities for processing text on executors: size-bounded chunking, tokenization and word hashing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from playgauge.session import ship_package

T = TypeVar("T")

ASCII_WHITESPACE = b" \t\n\v\f\r"
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def iter_chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to about ``chunk_size``. No row is split or dropped."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // chunk_size)) + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` bytes without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    return (
        texts[row_slice]
        for row_slice in iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        )
    )


def _release_memory_per_batch(batches: Iterator[T]) -> Iterator[T]:
    """Release unused memory after each batch. Otherwise, each reused worker would retain its peak allocation."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a chunk of texts and yields ``return_type`` values in row order."""
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_per_batch(batches):
            for chunk in iter_text_chunks(texts, chunk_bytes):
                yield from func(chunk)

    return process_chunks(text_col)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields any number of ``{column: values}`` dicts per batch."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, _release_memory_per_batch(batches)):
            yield from map(pa.record_batch, func(batch))

    return df.mapInArrow(process_batches, schema)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """A batch of texts split on separator bytes into a flat sequence of words, with ASCII letters lowercased.

    ``counts`` holds the number of words in each text and ``lengths`` the byte length of each word.
    """

    def __init__(self, texts: pa.Array, separators: bytes = ASCII_WHITESPACE):
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        buffer = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).translate(translation_table)
        is_word_byte = np.frombuffer(buffer, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = np.ascontiguousarray(boundaries[::2])
        self._eight_bytes_at = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        self.lengths = boundaries[1::2] - self._starts
        self.counts = np.diff(
            np.searchsorted(
                self._starts, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
            )
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        word_hashes = (
            splitmix64_mix(self._read(self._starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        if len(long_word_indices):
            extra_block_counts = (self.lengths[long_word_indices] - 1) >> 3
            word_indices = np.repeat(long_word_indices, extra_block_counts)
            block_offsets = 8 * positions_within_groups(extra_block_counts) + 8
            blocks = self._read(
                self._starts[word_indices] + block_offsets,
                self.lengths[word_indices] - block_offsets,
            )
            block_hashes = splitmix64_mix(
                blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64
            )
            word_hashes[long_word_indices] += np.add.reduceat(
                block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
            )
        return word_hashes

    def beginnings(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes (at most eight) of each word."""
        return splitmix64_mix(
            self._read(self._starts, np.minimum(self.lengths, prefix_length))
            + GOLDEN_RATIO_64
        )

    def endings(self) -> np.ndarray:
        """Hash the last two bytes of each word."""
        return splitmix64_mix(self._read(self._starts + self.lengths - 2, 2))
