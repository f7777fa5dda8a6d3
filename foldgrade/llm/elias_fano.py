"""Sorted integers in Elias-Fano form, searched in place with NumPy."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bits of each value, one after the other, in 64-bit words."""
    parts = [np.zeros(0, np.uint64)]
    for first in range(0, len(values), 1 << 16):
        some = values[first:first + (1 << 16)]
        some = np.concatenate([some, np.zeros(-len(some) % 64, np.uint64)])
        bits = (some[:, None] >> np.arange(width, dtype=np.uint64)) & ONE
        parts.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").view(np.uint64))
    return np.concatenate([*parts, np.zeros(1, np.uint64)])


def unpacked(words: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    place = at * width
    word, shift = place >> 6, (place & 63).view(np.uint64)
    spill = words.take(word + 1) << ONE << (shift ^ np.uint64(63))
    return (words.take(word) >> shift | spill) & np.uint64((1 << width) - 1)


class EliasFano:
    """A strictly rising sequence: low bits packed, high bits in unary with a count of zeros for each word."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, width: int, size: int):
        self.low, self.high, self.zeros, self.width, self.size = low, high, zeros, width, size

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        top = int(values[-1]) if len(values) else 0
        width = max(1, min(56, (top // max(1, len(values))).bit_length()))
        upper = values >> np.uint64(width)
        marks = np.zeros(-(-(len(values) + (top >> width) + 2) // 64) * 64, np.uint8)
        marks[upper.astype(np.int64) + np.arange(len(values))] = 1
        high = np.packbits(marks, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        zeros = np.append(0, 64 * np.arange(1, len(high)) - ones[:-1])
        return cls(packed(values, width), high, zeros, width, len(values))

    def zero_place(self, rank: np.ndarray) -> np.ndarray:
        """Place of the zero with this rank, from 0, in the high bits."""
        word = np.searchsorted(self.zeros, rank, "right") - 1
        rest, bits, place = rank - self.zeros[word], ~self.high[word], word * 64
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << step) - 1))
            beyond = rest >= count
            rest = rest - count * beyond
            place = place + step * beyond
            bits = np.where(beyond, bits >> np.uint64(step), bits)
        return place

    def zero_before(self, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Place of the zero before the one with this place and rank, or -1; mostly it is in the same word."""
        word = place >> 6
        bits = ~self.high[word] & ((ONE << (place & 63).astype(np.uint64)) - ONE)
        for step in (1, 2, 4, 8, 16, 32):
            bits |= bits >> np.uint64(step)
        before = word * 64 + np.bitwise_count(bits) - 1
        far = np.flatnonzero(bits == 0)
        before[far] = np.where(rank[far] > 0, self.zero_place(np.maximum(rank[far] - 1, 0)), -1)
        return before

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key in the sequence, or -1.  Sorted keys are found fastest."""
        found = np.full(len(keys), -1, np.int64)
        upper = keys >> np.uint64(self.width)
        last = 64 * len(self.high) - self.size - 1
        here = np.flatnonzero(upper <= np.uint64(max(0, last)))
        bucket, want = upper[here].astype(np.int64), keys[here] & np.uint64((1 << self.width) - 1)
        place = self.zero_place(bucket)
        high, low = place - bucket, self.zero_before(place, bucket) - bucket + 1
        end = high.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = unpacked(self.low, self.width, middle) < want[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        inside = np.flatnonzero(low < end)
        inside = inside[unpacked(self.low, self.width, low[inside]) == want[inside]]
        found[here[inside]] = low[inside]
        return found
