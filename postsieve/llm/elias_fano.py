"""Elias-Fano coding of a sorted integer sequence.

Each value keeps its low bits verbatim; the high bits become a bit vector in
which the i-th one stands at position ``high + i``. About 2 + log2(range / n)
bits per value are needed, and any value is found from a small directory of
set bits per block.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BYTES = 64
_HEADER = struct.Struct("<QBQ")


class EliasFano:
    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count = count
        self._low_bits = low_bits
        self._low = low
        self._high = high.reshape(-1, BLOCK_BYTES)
        ones = np.unpackbits(self._high, axis=1).sum(axis=1, dtype=np.uint32)
        self._before = np.concatenate([[0], ones.cumsum(dtype=np.int64)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` must be non-negative and must not decrease."""
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        bits = np.zeros(count * low_bits, dtype=np.uint8)
        for k in range(low_bits):
            bits[k::low_bits] = (values >> k) & 1
        high = np.zeros(-(-(count + (top >> low_bits) + 1) // (8 * BLOCK_BYTES)) * 8 * BLOCK_BYTES, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(bits), np.packbits(high))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The values at the given positions of the sequence."""
        ranks = np.asarray(ranks, dtype=np.int64)
        block = np.searchsorted(self._before, ranks, side="right") - 1
        seen = np.unpackbits(self._high[block], axis=1).cumsum(axis=1, dtype=np.uint16)
        within = (seen > (ranks - self._before[block])[:, None]).argmax(axis=1)
        values = (block * 8 * BLOCK_BYTES + within - ranks) << self._low_bits
        for k in range(self._low_bits):
            at = ranks * self._low_bits + k
            values |= ((self._low[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(np.int64) << k
        return values

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self._low_bits, len(self._low))
        return header + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low_size = _HEADER.unpack_from(data)
        body = np.frombuffer(data, dtype=np.uint8, offset=_HEADER.size)
        return cls(count, low_bits, body[:low_size], body[low_size:])
