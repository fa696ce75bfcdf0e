"""Elias-Fano coding of sorted whole numbers.

Each number is split: its low bits are stored as they are, its high part as a one in a row of bits,
after as many zeros as the high part says. That takes about two bits a number more than the low bits,
and the n-th number is found by selecting the n-th one, without a table of all numbers.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

_HEAD = struct.Struct("<QBQ")  # how many numbers, low bits of each, bytes of the high parts
BLOCK = 64  # bytes of high parts for each count of the ones before them
_AT_ONCE = 1 << 14


class SortedNumbers(NamedTuple):
    """``count`` numbers in ascending order, repeats allowed, from 0 to 2**64 - 1."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    before: np.ndarray  # ones before each block of ``high``

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places, counted from 0."""
        parts = [self._at(places[i:i + _AT_ONCE]) for i in range(0, len(places), _AT_ONCE)]
        return np.concatenate([np.zeros(0, np.uint64), *parts])

    def _at(self, places: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, places, side="right") - 1
        ones = np.cumsum(_bits(self.high.reshape(-1, BLOCK)[block]), axis=1, dtype=np.uint16)
        inside = np.argmax(ones == (places - self.before[block] + 1)[:, None], axis=1)
        high = (block * BLOCK * 8 + inside - places).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(places) if self.low_bits else high

    def _low(self, places: np.ndarray) -> np.ndarray:
        start = places.astype(np.int64) * self.low_bits
        near = self.low[(start >> 3)[:, None] + np.arange(9)].astype(np.uint64)
        skip = (start & 7).astype(np.uint64)
        value = (near[:, :8] << (np.arange(8, dtype=np.uint64) * np.uint64(8))).sum(axis=1, dtype=np.uint64) >> skip
        rest = np.where(skip > 0, near[:, 8] << (np.uint64(64) - np.maximum(skip, np.uint64(1))), np.uint64(0))
        return (value | rest) & np.uint64((1 << self.low_bits) - 1)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, self.low_bits, len(self.high)) + self.low.tobytes() + self.high.tobytes()


def _bits(rows: np.ndarray) -> np.ndarray:
    return np.unpackbits(rows, axis=-1, bitorder="little")


def _sorted_numbers(count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> SortedNumbers:
    ones = np.bitwise_count(high.reshape(-1, BLOCK)).sum(axis=1, dtype=np.int64)
    return SortedNumbers(count, low_bits, low, high, np.cumsum(ones) - ones)


def _low_bytes(count: int, low_bits: int) -> int:
    return (count * low_bits + 7) // 8 + 9  # the last number may be read with the bytes behind it


def encode(numbers: np.ndarray) -> SortedNumbers:
    """Code ascending unsigned 64-bit numbers."""
    count = len(numbers)
    top = int(numbers[-1]) if count else 0
    low_bits = max(0, (top // max(1, count)).bit_length() - 1)
    low = np.zeros(_low_bytes(count, low_bits), np.uint8)
    if low_bits:
        each = _bits(np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8))[:, :low_bits]
        packed = np.packbits(each.ravel(), bitorder="little")
        low[:len(packed)] = packed
    ones = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    row = np.zeros((int(ones[-1]) // (8 * BLOCK) + 1 if count else 1) * 8 * BLOCK, np.uint8)
    row[ones] = 1
    return _sorted_numbers(count, low_bits, low, np.packbits(row, bitorder="little"))


def decode(data: bytes, start: int = 0) -> tuple[SortedNumbers, int]:
    """Read what ``to_bytes`` wrote at ``start``; also return where it ends."""
    count, low_bits, high_size = _HEAD.unpack_from(data, start)
    start += _HEAD.size
    size = _low_bytes(count, low_bits)
    low = np.frombuffer(data, np.uint8, size, start)
    high = np.frombuffer(data, np.uint8, high_size, start + size)
    return _sorted_numbers(count, low_bits, low, high), start + size + high_size
