"""Elias-Fano coding of sorted integers.

Each value is split into low bits, stored as they are, and high bits, stored as gaps in unary
code.  That takes about 2 + log2(largest / count) bits a value.  Positions of every 256th set bit
let ``select`` find the high bits of any value without decoding those before it.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQQQ")
SAMPLE = 256


def _pack(values: np.ndarray, width: int) -> bytes:
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


class EliasFano:
    """A sorted sequence of unsigned integers that can be read in place from its bytes."""

    def __init__(self, data: bytes):
        self.count, self.width, low_bytes, high_bytes = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._low = np.frombuffer(data, np.uint8, low_bytes, at)
        self._high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self._samples = np.frombuffer(data, np.uint32, -(-self.count // SAMPLE),
                                      at + low_bytes + high_bytes)
        self.size = at + low_bytes + high_bytes + 4 * len(self._samples)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = _pack(values, width) if width else b""
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        high_bytes = np.packbits(high, bitorder="little").tobytes()
        return (_HEAD.pack(count, width, len(low), len(high_bytes)) + low + high_bytes
                + ones[::SAMPLE].astype(np.uint32).tobytes())

    def _low_bits(self, first: int, count: int) -> np.ndarray:
        if not self.width:
            return np.zeros(count, np.uint64)
        start, stop = first * self.width, (first + count) * self.width
        bits = np.unpackbits(self._low[start // 8:-(-stop // 8)], bitorder="little")
        bits = bits[start % 8:start % 8 + count * self.width].reshape(count, self.width)
        return (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value number i."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[byte:byte + 64], bitorder="little"))
            ones = ones[ones >= skip]
            if left < len(ones):
                high = 8 * byte + int(ones[left]) - i
                return (high << self.width) | int(self._low_bits(i, 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0

    def select_range(self, first: int, count: int) -> np.ndarray:
        """Values number ``first`` to ``first + count - 1``, decoding none far from them."""
        if not count:
            return np.zeros(0, np.uint64)
        if not 0 <= first < first + count <= self.count:
            raise IndexError(first, count)
        start, after = int(self._samples[first // SAMPLE]), -(-(first + count) // SAMPLE)
        stop = int(self._samples[after]) // 8 if after < len(self._samples) else len(self._high)
        bits = np.unpackbits(self._high[start // 8:stop + 1], bitorder="little")
        ones = np.flatnonzero(bits[start % 8:])[first % SAMPLE:first % SAMPLE + count] + start
        high = (ones - np.arange(first, first + count)).astype(np.uint64)
        return (high << np.uint64(self.width)) | self._low_bits(first, count)
