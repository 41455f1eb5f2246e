"""A wavelet matrix: a sequence of small numbers as bit-planes that answer rank queries.

The first plane holds the highest bit of every value in order.  The next one holds
the second bit, values whose first bit is 0 before those whose first bit is 1, and
so on.  Following a value through the planes counts its occurrences before any
position in one step per bit, however long the sequence is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class BitPlane:
    """Bits with the number of ones before every 64th of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)  # one word more, so that the end is a position too
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at):
        """How many of the first ``at`` bits are set."""
        at = np.asarray(at)
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


def split_planes(values: np.ndarray, n_bits: int) -> list[np.ndarray]:
    """The bits of every plane, highest first."""
    planes = []
    for shift in reversed(range(n_bits)):
        bits = (values >> values.dtype.type(shift) & values.dtype.type(1)).astype(bool)
        planes.append(bits)
        if shift:  # taking by position is several times faster than by mask
            values = np.concatenate((values.take(np.flatnonzero(~bits)), values.take(np.flatnonzero(bits))))
    return planes


def join_planes(planes: list[np.ndarray], dtype=np.uint32) -> np.ndarray:
    """The values whose planes these are."""
    values = np.zeros(len(planes[0]) if planes else 0, dtype)
    for shift, bits in enumerate(reversed(planes)):
        if shift:
            zeros = np.flatnonzero(~bits)
            above = np.empty_like(values)
            above[zeros], above[np.flatnonzero(bits)] = values[: len(zeros)], values[len(zeros) :]
            values = above
        values |= bits.astype(dtype) << dtype(shift)
    return values


class WaveletMatrix:
    """Rank queries on ``planes``, which need ``ones(at)`` only; ``n`` is the length of the sequence."""

    def __init__(self, planes: list, n: int):
        self.planes, self.n = planes, n
        self.zeros = [n - int(plane.ones(n)) for plane in planes]

    @classmethod
    def of(cls, values: np.ndarray, n_bits: int) -> WaveletMatrix:
        return cls([BitPlane(bits) for bits in split_planes(values, n_bits)], len(values))

    def values(self, at) -> np.ndarray:
        """The values at the positions ``at``."""
        at = np.asarray(at)
        values = np.zeros_like(at)
        for plane, zeros in zip(self.planes, self.zeros):
            ones = plane.ones(at)
            bits = plane.ones(at + 1) - ones
            values = 2 * values + bits
            at = np.where(bits == 1, zeros + ones, at - ones)
        return values

    def find(self, value: int) -> np.ndarray:
        """Every position of ``value``, in order."""
        total = int(self.rank(value, self.n))
        return bisect_counts(lambda at: self.rank(value, at), np.arange(1, total + 1), np.zeros(total), np.full(total, self.n)) - 1

    def rank(self, value: int, at):
        """How often ``value`` occurs among the first ``at`` values; ``at`` may be an array."""
        if value >> len(self.planes):
            return np.zeros_like(at)
        first = 0
        for level, plane in enumerate(self.planes):
            ones, ones_first = plane.ones(at), int(plane.ones(first))
            if value >> (len(self.planes) - 1 - level) & 1:
                at, first = self.zeros[level] + ones, self.zeros[level] + ones_first
            else:
                at, first = at - ones, first - ones_first
        return at - first


def bisect_counts(count: Callable, wanted, low, high):
    """The smallest positions in [low, high] where the rising ``count(position)`` reaches ``wanted``; ``high`` where it never does."""
    low, high, wanted = np.array(low, np.int64), np.array(high, np.int64), np.asarray(wanted)
    while (low < high).any():
        middle = (low + high) >> 1
        reached = count(middle) >= wanted
        high, low = np.where(reached, middle, high), np.where(reached | (low >= high), low, middle + 1)
    return high
