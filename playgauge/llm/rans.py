"""A static, interleaved range asymmetric numeral system (Duda, 2013; Giesen, Interleaved Entropy Coders, 2014).

Symbol i of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so a row of symbols is encoded in a few vectorized operations. At fixed row intervals
the encoder records a checkpoint: the lane states, the stream offset and a CRC-32 of the symbols up to the
next checkpoint. The resulting segments can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Frequencies sum to 2**_SCALE_BITS; each state stays between 2**31 and 2**63.
_SCALE_BITS = 22
_STATE_LOWER_BOUND = 1 << 31
_MAX_LANES = 2048
_ROWS_PER_SEGMENT = 256


class CorruptBlockError(ValueError):
    """Raised when a segment does not decode to the original symbols."""


class SegmentCheckpoint(NamedTuple):
    """Initial decoder states, stream offset and expected checksum for a segment of ``length`` symbols."""

    states: bytes
    offset: int
    length: int
    crc32: int


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))


@dataclass(frozen=True)
class RansCoder:
    """An rANS encoder and decoder with one frequency table shared by all blocks."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> RansCoder:
        """Normalize counts into a frequency table. Every symbol gets at least 1 so that it can be encoded."""
        spare_slots = (1 << _SCALE_BITS) - len(counts)
        if spare_slots < 0:
            raise ValueError(
                f"At most {1 << _SCALE_BITS} different symbols can be coded."
            )
        frequencies = 1 + np.floor(counts / max(counts.sum(), 1) * spare_slots).astype(
            np.int64
        )
        frequencies[counts.argmax()] += (1 << _SCALE_BITS) - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(
        self, symbols: np.ndarray, max_lanes: int = _MAX_LANES
    ) -> tuple[bytes, list[SegmentCheckpoint]]:
        """Encode a block and return its stream and checkpoints. rANS is LIFO, so symbols are encoded in reverse."""
        num_lanes = min(len(symbols) // _ROWS_PER_SEGMENT + 1, max_lanes)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<u8")
        words, words_written, reversed_checkpoints = [np.empty(0, "<u4")], 0, []
        for segment_start in reversed(
            range(0, len(symbols), num_lanes * _ROWS_PER_SEGMENT)
        ):
            segment = symbols[
                segment_start : segment_start + num_lanes * _ROWS_PER_SEGMENT
            ]
            for row_start in reversed(range(0, len(segment), num_lanes)):
                row = segment[row_start : row_start + num_lanes].astype(np.intp)
                state = states[: len(row)]
                frequency = self.frequencies.take(row)
                renorm_lanes = np.flatnonzero(state >= frequency << (63 - _SCALE_BITS))
                words.append(state[renorm_lanes].astype("<u4"))
                words_written += len(renorm_lanes)
                state[renorm_lanes] >>= 32
                quotient = state // frequency
                state += (
                    (quotient << _SCALE_BITS)
                    - quotient * frequency
                    + self._starts.take(row)
                )
            reversed_checkpoints.append(
                SegmentCheckpoint(
                    states.tobytes(), words_written, len(segment), _checksum(segment)
                )
            )
        checkpoints = [
            ckpt._replace(offset=words_written - ckpt.offset)
            for ckpt in reversed(reversed_checkpoints)
        ]
        return np.concatenate(words[::-1]).tobytes(), checkpoints

    def decode_segment(
        self, stream: bytes, checkpoint: SegmentCheckpoint
    ) -> np.ndarray:
        """Decode and verify the segment at ``checkpoint``, returning its symbols as unsigned 32-bit integers."""
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        symbols = np.empty(checkpoint.length, "<u4")
        read_offset = checkpoint.offset
        for row_start in range(0, len(symbols), len(states)):
            state = states[: len(symbols) - row_start]
            slots = state & ((1 << _SCALE_BITS) - 1)
            symbols[row_start : row_start + len(state)] = row = (
                self._symbol_of_slot.take(slots.view(np.int64)).astype(np.intp)
            )
            state[:] = (
                self.frequencies.take(row) * (state >> _SCALE_BITS)
                + slots
                - self._starts.take(row)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if read_offset + len(renorm_lanes) > len(words):
                raise CorruptBlockError("The stream ends before its symbols do.")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[read_offset : read_offset + len(renorm_lanes)]
            )
            read_offset += len(renorm_lanes)
        if _checksum(symbols) != checkpoint.crc32:
            raise CorruptBlockError("The decoded symbols do not match their checksum.")
        return symbols

    def decode(
        self,
        stream: bytes,
        checkpoints: Sequence[SegmentCheckpoint],
        start: int,
        stop: int,
    ) -> np.ndarray:
        """Return a block's symbols in ``[start, stop)``, decoding only the segments that overlap the range."""
        parts, segment_start = [np.empty(0, "<u4")], 0
        for checkpoint in checkpoints:
            if start < segment_start + checkpoint.length and segment_start < stop:
                parts.append(
                    self.decode_segment(stream, checkpoint)[
                        max(start - segment_start, 0) : stop - segment_start
                    ]
                )
            segment_start += checkpoint.length
        return np.concatenate(parts)
