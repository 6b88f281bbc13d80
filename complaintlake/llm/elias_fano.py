"""Elias-Fano coding of non-decreasing integers with random access."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QqB7x")

# One running count of ones is kept for so many bits of the upper half.
BLOCK_BITS = 512


class EliasFano:
    """Non-decreasing integers in about 2 + log2(range / count) bits each.

    Each value's lower bits are packed side by side. The upper bits stand in
    unary in one bit string: the i-th value sets bit ``upper + i``. Looking up
    the i-th value means finding the i-th one (select): a binary search in the
    counts of ones before each block, then a look at one block.
    """

    def __init__(self, count: int, least: int, width: int, lower: np.ndarray, upper: np.ndarray):
        self.count, self.least, self.width, self.lower, self.upper = count, least, width, lower, upper
        ones = np.bitwise_count(upper.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.int64)
        # Counts fit 32 bits; a table of 64-bit offsets is what this avoids.
        self.before = (np.cumsum(ones) - ones).astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: int64, non-decreasing, fewer than 2**32 of them."""
        count = len(values)
        least = int(values[0]) if count else 0
        offsets = values.view(np.uint64) - np.uint64(least & (1 << 64) - 1) if count else np.zeros(0, np.uint64)
        top = int(offsets[-1]) if count else 0
        width = max(0, (top // count).bit_length() - 1) if count else 0
        bits = np.zeros((count, width), np.uint8)
        for b in range(width):
            bits[:, b] = offsets >> np.uint64(b) & np.uint64(1)
        ones = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(count)
        size = int(ones[-1]) + 1 if count else 0
        upper = np.zeros(-(-size // BLOCK_BITS) * BLOCK_BITS, np.uint8)
        upper[ones] = 1
        return cls(count, least, width, np.packbits(bits, bitorder="little"), np.packbits(upper, bitorder="little"))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        at = block * BLOCK_BITS // 8
        inside = np.flatnonzero(np.unpackbits(self.upper[at : at + BLOCK_BITS // 8], bitorder="little"))
        upper = block * BLOCK_BITS + int(inside[i - int(self.before[block])]) - i
        first = i * self.width
        packed = int.from_bytes(self.lower[first // 8 : (first + self.width + 7) // 8].tobytes(), "little")
        return self.least + (upper << self.width) + (packed >> first % 8 & (1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """All values as int64."""
        upper = np.flatnonzero(np.unpackbits(self.upper, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.lower, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        out = upper.astype(np.uint64) << np.uint64(self.width)
        for b in range(self.width):
            out |= bits[:, b].astype(np.uint64) << np.uint64(b)
        return (out + np.uint64(self.least & (1 << 64) - 1)).view(np.int64)

    def to_bytes(self) -> bytes:
        return HEADER.pack(self.count, self.least, self.width) + struct.pack("<QQ", len(self.lower), len(self.upper)) + self.lower.tobytes() + self.upper.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """Reads what ``to_bytes`` wrote, and where it ends."""
        count, least, width = HEADER.unpack_from(data, at)
        at += HEADER.size
        low, high = struct.unpack_from("<QQ", data, at)
        at += 16
        lower = np.frombuffer(data, np.uint8, low, at)
        return cls(count, least, width, lower, np.frombuffer(data, np.uint8, high, at + low)), at + low + high
