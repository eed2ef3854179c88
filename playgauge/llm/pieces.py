"""Split a batch of texts into pieces and tokenize each distinct piece once, since most words repeat often."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from playgauge.llm.batches import iter_text_chunks

# Larger batches deduplicate better, since a smaller fraction of their pieces is distinct.
BATCH_BYTES = 32 << 20

_MAX_PIECES_PER_BATCH = 1 << 15
_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0xC2, 0x9A, 0x80, 0x81]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_list_ranges(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where ASCII whitespace follows non-whitespace. Return the pieces and each text's offsets into them."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_space = _IS_ASCII_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(piece_offsets, text_offsets)


def encode_by_pieces(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield token ids for each chunk of texts, using ``encode`` to tokenize the pieces independently.

    Only valid for tokenizers whose tokens never span from a non-whitespace character into whitespace.
    """
    pieces, chunk_bounds = zip(*map(_cut, iter_text_chunks(texts)), strict=True)
    pieces = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
    batch_starts = range(0, len(pieces.dictionary), _MAX_PIECES_PER_BATCH)
    encoded = (
        encode(pieces.dictionary[start : start + _MAX_PIECES_PER_BATCH])
        for start in batch_starts
    )
    ids_by_piece = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
    remaining_indices = pieces.indices
    for bounds in chunk_bounds:
        yield concat_list_ranges(
            ids_by_piece.take(remaining_indices[: bounds[-1]]), bounds
        )
        remaining_indices = remaining_indices[bounds[-1] :]
