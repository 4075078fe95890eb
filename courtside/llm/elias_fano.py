"""Non-decreasing integers in near-minimal space, each readable on its own."""

from __future__ import annotations

import numpy as np

#: One in so many set bits has its position stored, from which a select goes on.
SELECT_STEP = 256


class EliasFano:
    """``n`` non-decreasing integers, about ``2 + log2(range / n)`` bits each.

    The low bits of every value are stored as they are. The high bits are
    stored in unary: the bit at ``high + index`` is set for each value. The
    i-th value is found by selecting the i-th set bit, starting from the
    nearest stored position.
    """

    def __init__(self, count: int, base: int, width: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray) -> None:
        self.count, self.base, self.width = count, base, width
        self.low, self.high, self.marks = low, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        base = int(values[0]) if n else 0
        rest = (values - base).astype(np.uint64)
        spread = int(rest[-1]) if n else 0
        width = max(0, (spread // max(n, 1)).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return cls(n, base, width, low, np.packbits(unary, bitorder="little"), ones[::SELECT_STEP].astype("<u4"))

    def to_bytes(self) -> bytes:
        sizes = [self.count, self.base, self.width, len(self.low), len(self.high)]
        return b"".join([np.array(sizes, "<i8").tobytes(), self.low.tobytes(), self.high.tobytes(), self.marks.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes, at: int) -> tuple[EliasFano, int]:
        """The values stored at ``at``, and where their bytes end."""
        count, base, width, n_low, n_high = (int(x) for x in np.frombuffer(data, "<i8", 5, at))
        at += 40
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        n_marks = -(-count // SELECT_STEP)
        marks = np.frombuffer(data, "<u4", n_marks, at + n_low + n_high)
        return cls(count, base, width, low, high, marks), at + n_low + n_high + 4 * n_marks

    def _joined(self, ones: np.ndarray, index: np.ndarray) -> np.ndarray:
        at = index[:, None] * self.width + np.arange(self.width)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        low = (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1)
        return ((ones - index) << self.width) + low + self.base

    def select(self, i: int) -> int:
        """The i-th value, without decoding those before it."""
        start = int(self.marks[i // SELECT_STEP])
        end = int(self.marks[i // SELECT_STEP + 1]) if i // SELECT_STEP + 1 < len(self.marks) else 8 * len(self.high) - 1
        first = start >> 3
        ones = np.flatnonzero(np.unpackbits(self.high[first : (end >> 3) + 1], bitorder="little")) + 8 * first
        one = ones[np.searchsorted(ones, start) + i % SELECT_STEP]
        return int(self._joined(np.array([one]), np.array([i]))[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return self._joined(ones, np.arange(self.count))
