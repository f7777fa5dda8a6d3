"""Words and n-grams of whole Arrow text columns, hashed with NumPy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z is lower-cased first.  Words
are named by 64-bit hashes, so n-grams of any order are one multiply-add per
position and no Python string is made.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(32))
    x *= _STEP
    x ^= x >> np.uint64(29)
    x *= _BASE
    x ^= x >> np.uint64(32)
    return x


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64; only those for a slice are kept."""
    size = SLICE_BYTES + (SLICE_BYTES >> 2)
    if n <= size and not _powers:
        _powers.update(up=_geometric(_BASE, size), down=_geometric(_INVERSE, size))
    return (_powers["up"][:n], _powers["down"][:n]) if n <= size else (_geometric(_BASE, n), _geometric(_INVERSE, n))


def _geometric(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive parts of about `limit` bytes; a longer text is a part of its own."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first, base = 0, 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield first, column.slice(first, last - first)
        first, base = last, int(ends[last - 1])


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each text followed by a line feed, and the offset where each text starts
    (one more offset than texts)."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    starts = offsets - offsets[0] + np.arange(len(texts) + 1)
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    raw = ended.buffers()[2]
    return np.frombuffer(raw, np.uint8)[:starts[-1]] if raw else np.zeros(0, np.uint8), starts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return data + (((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5))


@dataclass
class Words:
    """Words of some texts: hash, text index, and byte range within `data`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def string(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ascending byte ranges, computed over about a slice at a time, so that a long text needs little more memory."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        up, down = powers(int(ends[last - 1] - base) + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum((data[base:ends[last - 1]].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        low, high = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = mix((sums[high] - sums[low]) * down[low])
        first = last
    return hashes


def not_space(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data - np.uint8(9)) > 4)


def split_words(column: pa.Array, inside: Callable[[np.ndarray], np.ndarray] = not_space) -> Words:
    """The words of every text; `inside` tells which bytes of the lower-cased texts, each ended by a line feed, belong to words."""
    data, text_starts = joined_bytes(column)
    data = lower_ascii(data)
    edges = np.diff(inside(data).view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.searchsorted(starts, text_starts)
    counts = np.diff(bounds)
    return Words(data, text_starts, starts, ends, np.repeat(np.arange(len(column)), counts), hash_strings(data, starts, ends), counts)


def ngrams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within one text, and the index of each run's first word."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k:k + size]
    at = np.flatnonzero(text[:size] == text[n - 1:n - 1 + size])
    return mix(total[at]), at


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of every text, sorted, and the offset where each text's set starts.

    A text with fewer than n words, but at least one, has its whole word sequence as its one shingle."""
    grams, at = ngrams(words.hashes, words.text, n)
    text = words.text[at]
    firsts = np.cumsum(words.counts) - words.counts
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            here = words.counts[short] > k
            at = np.where(here, firsts[short] + k, 0)
            total = np.where(here, total * _BASE + words.hashes[at], total)
        grams = np.concatenate([grams, mix(total + words.counts[short].astype(np.uint64))])
        text = np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(words.counts) + 1))
