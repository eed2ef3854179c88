"""Encode and decode text with a lowercasing byte-pair encoding (BPE) tokenizer that uses an end-of-word suffix.

Results match the ``tokenizers`` library for the same file, without added special tokens,
truncation or padding. Merges are applied by :mod:`playgauge.llm.merge_trees`, once per distinct word in
a batch. These are column functions over whole texts and require no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from playgauge.llm.batches import (
    build_list_array,
    map_texts,
    sizes_to_offsets,
    iter_chunk_slices,
)
from playgauge.llm.merge_trees import MergeTable
from playgauge.llm.pieces import (
    BATCH_BYTES,
    get_bytes_and_offsets,
    encode_by_pieces,
    concat_list_ranges,
)
from playgauge.session import ship_package

_MAX_IDS_PER_CHUNK = 1 << 20


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: printable bytes map to themselves, the rest to U+0100 and up."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    def get_step_types(section: str, key: str) -> list[str]:
        return [step["type"] for step in (config[section] or {}).get(key, [])]

    if (
        not config["model"].get("end_of_word_suffix")
        or get_step_types("normalizer", "normalizers")
        != ["NFC", "Replace", "Lowercase"]
        or get_step_types("pre_tokenizer", "pretokenizers") != ["Split", "ByteLevel"]
        or config["decoder"] is not None
    ):
        raise ValueError(
            "Expected a lower-casing, byte-level BPE tokenizer with an end-of-word suffix and no decoder."
        )


class _Vocabulary:
    """A parsed tokenizer file with the lookup tables needed to encode and decode on executors."""

    def __init__(self, content: str):
        config = json.loads(content)
        token_to_id = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.merges = MergeTable(token_to_id, merge_pairs)
        self.inner_ids = np.array(
            [token_to_id[character] for character in _bytes_to_unicode()]
        )
        self.final_ids = np.array(
            [token_to_id[character + suffix] for character in _bytes_to_unicode()]
        )

        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_alternation = "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))
        )
        self.special_pattern = regex.compile(f"({special_alternation or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = regex.compile(pattern)
        self.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def _words(self, piece: str) -> list[str]:
        """Pre-tokenize into words and special tokens, using the Unicode tables the vocabulary was built with."""
        words = []
        for part in self.special_pattern.split(piece):
            if part in self.special:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self.splitter.pre_tokenize_str(
                        self.normalizer.normalize_str(part)
                    )
                ]
        return words

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # Fast path: Latin-1 is already normalized and is stable across Unicode versions, so it is split directly.
        slow_path_pattern = "|".join(
            [r"[^\x00-\xFF]", *[rf"\Q{token}\E" for token in self.special]]
        )
        flagged_pieces = zip(
            pieces.to_pylist(),
            pc.match_substring_regex(pieces, slow_path_pattern).to_pylist(),
            strict=True,
        )
        # Put the special tokens first so that dictionary encoding assigns them the lowest indices.
        all_words, word_counts = list(self.special), []
        for piece, needs_slow_path in flagged_pieces:
            piece_words = (
                self._words(piece)
                if needs_slow_path
                else self.word_pattern.findall(piece.lower())
            )
            all_words += piece_words
            word_counts.append(len(piece_words))

        words = pa.array(all_words, pa.string()).dictionary_encode()
        word_bytes, offsets = get_bytes_and_offsets(
            words.dictionary[len(self.special) :]
        )
        symbols = self.inner_ids[word_bytes]
        symbols[offsets[1:] - 1] = self.final_ids[word_bytes[offsets[1:] - 1]]
        special_ids = pa.array(
            [[token_id] for token_id in self.special.values()], pa.list_(pa.int32())
        )
        ids_by_word = pa.concat_arrays(
            [special_ids, self.merges.apply(symbols, np.diff(offsets))]
        )
        return concat_list_ranges(
            ids_by_word.take(words.indices[len(self.special) :]),
            sizes_to_offsets(word_counts),
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        return encode_by_pieces(texts, self.encode_pieces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens) - 1
        tokens = self.tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            sizes = np.diff(
                sizes_to_offsets(np.asarray(tokens.is_valid()))[sizes_to_offsets(sizes)]
            )
        return pc.binary_join(build_list_array(tokens.drop_null(), sizes), " ")


@lru_cache(maxsize=2)
def _load_vocabulary(content: str) -> _Vocabulary:
    return _Vocabulary(content)


class BytePairCodec:
    """Column functions for a BPE tokenizer file, which is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        _validate_tokenizer_config(json.loads(content))
        ship_package(spark)
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, text_col: Column | str = "text") -> Column:
        """Encode text as token IDs, recognizing literal special tokens. Null or blank text gives an empty array."""
        return map_texts(
            text_col,
            lambda chunk: _load_vocabulary(self._content.value).encode(chunk),
            "array<int>",
            BATCH_BYTES,
        )

    def decode(self, ids_col: Column | str) -> Column:
        """Decode token IDs to their raw vocabulary tokens, joined by spaces.

        Null and unknown IDs are skipped, and a null array decodes to an empty string.
        """

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in iter_chunk_slices(
                    id_lists.value_lengths().fill_null(0).to_numpy(), _MAX_IDS_PER_CHUNK
                ):
                    yield _load_vocabulary(self._content.value).decode(
                        id_lists[row_slice]
                    )

        return decode_batches(ids_col)

    def round_trip(self, text_col: Column | str = "text") -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(chunk: pa.Array) -> Iterator[pa.Array]:
            vocabulary = _load_vocabulary(self._content.value)
            for ids in vocabulary.encode(chunk):
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.decode(ids)], ["ids", "decoded"]
                )

        return map_texts(
            text_col,
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            BATCH_BYTES,
        )
