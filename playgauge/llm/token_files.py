"""Store a corpus as a single stream of token ids, entropy-coded in blocks that can be read in parallel.

Directory layout:

``blocks/``
    Parquet files with one row per block of complete documents: their ids and lengths, the rANS stream and its
    checkpoints. Spark writes and commits the files, so a failed task leaves no partial output.
``header.json``
    The frequency table, computed over all tokens, and the token offset of each partition in the stream.
    It is written last; a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from playgauge.functions.values import constant
from playgauge.llm.batches import (
    build_list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    iter_text_chunks,
)
from playgauge.llm.pieces import BATCH_BYTES, get_bytes_and_offsets, encode_by_pieces
from playgauge.llm.rans import SegmentCheckpoint, RansCoder
from playgauge.sources.folders import read_bytes, scratch_tables, write_bytes

_FORMAT_VERSION = "rans-blocks-1"
_CHECKPOINT_TYPE = pa.struct(
    {
        "states": pa.binary(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "crc32": pa.int64(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
    }
)
# The streams are already compressed, and rows are large enough that row group size must be checked after each one.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_PIECES_PER_CALL = 128
_COUNT_BATCH_IDS = 1 << 20


class _Tokenizer:
    """Wrapper that loads a ``tokenizers`` JSON definition for use in Spark tasks."""

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.no_padding()
        self.library.no_truncation()
        vocabulary = self.library.get_vocab()
        pre_tokenizer = self.library.pre_tokenizer
        self.size = max(vocabulary.values()) + 1
        self.token_bytes = np.zeros(self.size, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self.library.get_added_tokens_decoder().values()
        self.splits_at_spaces = (
            self.library.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and token.content.split() == [token.content]
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.to_pylist()
        batches = [
            strings[start : start + _PIECES_PER_CALL]
            for start in range(0, len(strings), _PIECES_PER_CALL)
        ]
        encodings = self.library.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        # Byte-level tokens cover their piece exactly, so cumulative token lengths give the piece boundaries.
        return build_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    sizes_to_offsets(self.token_bytes[ids]),
                    get_bytes_and_offsets(pieces)[1],
                )
            ),
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        if self.splits_at_spaces:
            yield from encode_by_pieces(texts, self._encode_pieces)
        else:
            for chunk in iter_text_chunks(texts):
                encodings = self.library.encode_batch_fast(
                    chunk.to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )


@lru_cache(maxsize=2)
def _load_tokenizer(content: str) -> _Tokenizer:
    return _Tokenizer(content)


@dataclass(frozen=True)
class _TokenIdSerializer:
    """Compresses each document's token ids with zstd for staging, before the frequency table is known."""

    symbols: int

    @property
    def _kind(self) -> str:
        return "<u2" if self.symbols <= 1 << 16 else "<u4"

    def pack(self, ids: pa.ListArray, end_id: int) -> pa.Array:
        sizes = ids.value_lengths().to_numpy()
        compressor = zstandard.ZstdCompressor(level=1)
        terminated = np.insert(
            ids.flatten().to_numpy().astype(self._kind), np.cumsum(sizes), end_id
        )
        return pa.array(
            [
                compressor.compress(doc.tobytes())
                for doc in np.split(terminated, np.cumsum(sizes + 1)[:-1])
            ]
        )

    def unpack(self, payloads: pa.Array) -> Iterator[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor()
        return (
            np.frombuffer(decompressor.decompress(payload.as_py()), self._kind)
            for payload in payloads
        )

    def count(self, staged_df: DataFrame) -> np.ndarray:
        """Count the occurrences of each token id, collecting at most one row per id to the driver."""

        def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            ids = np.concatenate(list(self.unpack(batch["parcel"])))
            chunks = np.array_split(ids, len(ids) // _COUNT_BATCH_IDS + 1)
            counts = sum(np.bincount(chunk, minlength=self.symbols) for chunk in chunks)
            yield {"id": np.flatnonzero(counts), "times": counts[counts > 0]}

        totals = (
            map_batches(staged_df.select("parcel"), count_batch, "id long, times long")
            .groupBy("id")
            .sum("times")
            .toArrow()
        )
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), self.symbols)


def _group_into_blocks(
    documents: Iterable[tuple[int | None, np.ndarray]], block_tokens: int
) -> Iterator[list]:
    block, num_tokens = [], 0
    for document in documents:
        block.append(document)
        num_tokens += len(document[1])
        if num_tokens >= block_tokens:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _encode_blocks(
    sorted_df: DataFrame,
    serializer: _TokenIdSerializer,
    coder: RansCoder,
    block_tokens: int,
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            zip(
                batch["doc_id"].to_pylist(),
                serializer.unpack(batch["parcel"]),
                strict=True,
            )
            for batch in batches
        )
        start = 0
        for block in _group_into_blocks(chain.from_iterable(pairs), block_tokens):
            doc_ids, ids = zip(*block, strict=True)
            lengths = list(map(len, ids))
            stream, checkpoints = coder.encode(np.concatenate(ids))
            values = [
                TaskContext.get().partitionId(),
                start,
                sum(lengths),
                doc_ids,
                lengths,
                checkpoints,
                stream,
            ]
            yield pa.record_batch([[value] for value in values], schema=_BLOCK_SCHEMA)
            start += sum(lengths)

    return sorted_df.mapInArrow(encode_partition, from_arrow_schema(_BLOCK_SCHEMA))


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes a directory of entropy-coded token ids."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: str | Path,
        end_id: int = 0,
        block_tokens: int = 1_000_000,
    ) -> None:
        """Tokenize each text without truncation, append ``end_id``, and write in ascending ``doc_id`` order.

        The directory must not contain previous output. A null or empty text is encoded as just ``end_id``. Null
        document ids sort first; rows with duplicate ids are all written, ordered by a hash of their tokens. A block
        is flushed once it reaches ``block_tokens`` tokens, and may exceed that because documents are never split.
        Empty input produces no blocks.
        """
        tokenizer_bc = self.spark.sparkContext.broadcast(
            Path(tokenizer).read_text(encoding="utf-8")
        )
        serializer = _TokenIdSerializer(
            max(_load_tokenizer(tokenizer_bc.value).size, end_id + 1)
        )

        def tokenize(chunk: pa.Array) -> Iterator[pa.Array]:
            return (
                serializer.pack(ids, end_id)
                for ids in _load_tokenizer(tokenizer_bc.value).encode(chunk)
            )

        with scratch_tables(self.spark) as materialize:
            payload = map_texts("text", tokenize, "binary", BATCH_BYTES)
            staged_df = materialize(
                docs.select(
                    col("doc_id").cast("long").alias("doc_id"), payload.alias("parcel")
                )
            )
            coder = RansCoder.from_counts(serializer.count(staged_df))
            blocks_df = _encode_blocks(
                staged_df.orderBy("doc_id", xxhash64("parcel")),
                serializer,
                coder,
                block_tokens,
            )
            blocks_df.write.options(**_PARQUET_OPTIONS).parquet(f"{self.folder}/blocks")
        sizes = dict(self.blocks().groupBy("part").sum("n_tokens").collect())
        offsets = [
            0,
            *accumulate(
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0) + 1)
            ),
        ]
        header = {
            "format": _FORMAT_VERSION,
            "end_id": end_id,
            "part_starts": offsets,
            "frequencies": coder.frequencies.tolist(),
        }
        write_bytes(
            self.spark, f"{self.folder}/header.json", json.dumps(header).encode()
        )

    def blocks(self) -> DataFrame:
        """Read the stored blocks without decoding them."""
        return self.spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
            f"{self.folder}/blocks"
        )

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Read the documents whose starting token offset is in ``[start, stop)``, or all documents by default.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (token ids packed as little-endian uint32).
        A corrupt segment raises :class:`playgauge.llm.rans.CorruptBlockError` in the task that decodes it.
        """
        header = json.loads(read_bytes(self.spark, f"{self.folder}/header.json"))
        if header["format"] != _FORMAT_VERSION:
            raise ValueError(
                f"{self.folder} has the format {header['format']}, not {_FORMAT_VERSION}."
            )
        coder = RansCoder(np.array(header["frequencies"], np.uint64))
        stop = header["part_starts"][-1] if stop is None else stop

        def decode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            for row_index in range(batch.num_rows):
                (block,) = batch.slice(row_index, 1).to_pylist()
                offsets = sizes_to_offsets(block["lengths"])
                first, last = np.searchsorted(
                    offsets[:-1] + block["start"], [start, stop]
                )
                offsets = offsets[first : last + 1]
                checkpoints = [
                    SegmentCheckpoint(**fields) for fields in block["checkpoints"]
                ]
                ids = coder.decode(
                    block["stream"], checkpoints, offsets[0], offsets[-1]
                )
                buffers = [
                    None,
                    pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                yield {
                    "doc_id": pa.array(block["doc_ids"][first:last], pa.int64()),
                    "start": offsets[:-1] + block["start"],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), last - first, buffers),
                }

        block_start = constant(header["part_starts"], "array<bigint>")[
            col("part")
        ] + col("start_in_part")
        overlapping_df = (
            self.blocks()
            .withColumn("start", block_start)
            .where((block_start < stop) & (block_start + col("n_tokens") > start))
        )
        return map_batches(
            overlapping_df,
            decode_batch,
            "doc_id long, start long, n_tokens long, ids binary",
        )
