"""Remove passages that also start in an earlier document, byte by byte.

Strings of 50 bytes are compared by grouping the minimisers of their windows.
Every 50-byte window is represented by the 20-byte string of least hash inside
it; equal windows have equal representatives, and neighbouring windows mostly
share one, so they form runs.  Spark groups the names of these 20-byte strings
and drops the unique ones, then groups the whole runs, 50 bytes and longer,
that are left.  A run that occurs in an earlier document as a whole is decided;
only where a repeated passage begins or ends are single windows compared.

Texts are never shuffled: each round's repeated names are kept in compact files
that are mapped into memory in the next pass over the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import table
from foldgrade.llm.mapped_files import KeyTable, key_table
from foldgrade.llm.words import joined_bytes, mix, powers, slices
from foldgrade.session import work_dir

WINDOW = 50
SAMPLE = 20
BLOCK = 1 << 14
SHARD_BYTES = 64 << 20
COMBINED = 2_000_000
NO_ID = np.iinfo(np.int64).min
NOWHERE = np.iinfo(np.int64).max
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@dataclass
class Runs:
    """Runs of neighbouring windows with equal representatives: first window, number of windows, and names."""

    data: np.ndarray
    text_starts: np.ndarray
    sums: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sample: np.ndarray
    document: np.ndarray

    def names(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash of the strings that start at these bytes."""
        _, down = powers(len(self.sums))
        return mix((self.sums[starts + lengths] - self.sums[starts]) * down[starts] + np.uint64(1) * np.asarray(lengths).astype(np.uint64))

    def whole(self) -> np.ndarray:
        return self.names(self.first, self.count + WINDOW - 1)

    def windows(self, runs: np.ndarray) -> np.ndarray:
        """First byte of every window of the given runs."""
        count = self.count[runs]
        return np.repeat(self.first[runs] - np.cumsum(count) + count, count) + np.arange(count.sum())


def least_samples(sums: np.ndarray, down: np.ndarray, low: int, high: int) -> np.ndarray:
    """The least hash of a 20-byte string inside each window that starts at low to high."""
    end = high + WINDOW - SAMPLE
    least = (sums[low + SAMPLE:end + SAMPLE] - sums[low:end]) * down[low:end]
    width, wanted = 1, WINDOW - SAMPLE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def find_runs(texts: pa.Array, ids: np.ndarray) -> Runs:
    data, text_starts = joined_bytes(texts)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.multiply(data + np.uint8(1), up[:-1], out=sums[1:]), out=sums[1:])
    lengths = np.diff(text_starts) - 1
    full = np.flatnonzero(lengths >= WINDOW)
    starts, ends = text_starts[full], text_starts[full] + lengths[full] - WINDOW + 1
    new = np.zeros(max(0, len(data) - WINDOW + 1), bool)
    new[starts] = True
    # The windows of a block stay in the processor's cache; a run goes on across blocks.
    firsts, samples, last = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], np.zeros(1, np.uint64)
    for low in range(0, len(new), BLOCK):
        least = least_samples(sums, down, low, min(low + BLOCK, len(new)))
        at = np.flatnonzero(new[low:low + BLOCK] | (least != np.concatenate([last, least[:-1]])))
        firsts.append(at + low)
        samples.append(least[at])
        last = least[-1:]
    first, sample = np.concatenate(firsts), np.concatenate(samples)
    text = np.searchsorted(starts, first, "right") - 1
    inside = np.flatnonzero((text >= 0) & (first < np.append(ends, 0)[text]))
    text, following = text[inside], np.append(first[1:], len(new))[inside]
    first = first[inside]
    return Runs(data, text_starts, sums, first, np.minimum(following, ends[text]) - first, mix(sample[inside]), ids[full[text]])


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
    for batch in batches:
        for first, texts in slices(batch["text"]):
            yield find_runs(texts, batch["doc_id"].slice(first, len(texts)).to_numpy(zero_copy_only=False))


def combined(keys: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    """Distinct keys with the least document that has them, and how far above it the greatest is."""
    order = np.argsort(keys)
    keys, documents = keys[order], documents[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    low = np.minimum.reduceat(documents, first) if len(first) else documents
    high = np.maximum.reduceat(documents, first) if len(first) else documents
    return pa.RecordBatch.from_pydict({"key": keys[first].view(np.int64), "low": low, "above": high - low})


def repeated(docs: DataFrame, name: Callable[[Runs], tuple[np.ndarray, np.ndarray]], folder: str, bits: int) -> KeyTable:
    """The earliest document of every name that several documents have; `name` gives names and their documents."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for runs in runs_of(batches):
            held.append(name(runs))
            size += len(held[-1][0])
            if size >= COMBINED:
                yield combined(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield combined(*map(np.concatenate, zip(*held)))

    # Dealt out before they are grouped: most names have one document, and a column of zeros takes no room in a shuffle.
    grouped = (docs.mapInArrow(emit, "key long, low long, above long").repartition("key")
               .groupBy("key").agg(F.min("low").alias("value"), F.max(F.col("low") + F.col("above")).alias("high"))
               .where("value < high").select("key", "value"))
    return key_table(grouped, folder, bits)


@dataclass
class Rounds:
    """What the rounds so far know about runs."""

    samples: KeyTable
    wholes: KeyTable | None = None
    edges: KeyTable | None = None

    def repeated_samples(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.samples.look_up(runs.sample, NOWHERE) != NOWHERE)
        return runs.whole()[at], runs.document[at]

    def decided(self, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs that an earlier document has as a whole, runs that it may have in part or lend to later ones, and the
        earliest document with each run's sample."""
        earliest = self.samples.look_up(runs.sample, NOWHERE)
        shared = np.flatnonzero(earliest != NOWHERE)
        whole = np.zeros(len(runs.first), bool)
        whole[shared] = self.wholes.look_up(runs.whole()[shared], NOWHERE) < runs.document[shared]
        return whole, (earliest != NOWHERE) & ~whole, earliest

    def edge_samples(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Samples of undecided runs that an earlier document shares, each under two documents so that none is unique."""
        _, part, earliest = self.decided(runs)
        at = np.flatnonzero(part & (earliest < runs.document))
        return np.tile(runs.sample[at], 2), np.repeat(np.array([0, 1]), len(at))

    def edge_windows(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        at = self.open_runs(runs)[1]
        return runs.names(runs.windows(at), WINDOW), np.repeat(runs.document[at], runs.count[at])

    def open_runs(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        whole, part, _ = self.decided(runs)
        at = np.flatnonzero(part)
        return np.flatnonzero(whole), at[self.edges.look_up(runs.sample[at], NOWHERE) != NOWHERE]


def cut(rounds: Rounds, windows: KeyTable):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                ids = batch["doc_id"].slice(first, len(texts))
                runs = find_runs(texts, ids.to_numpy(zero_copy_only=False))
                whole, part = rounds.open_runs(runs)
                single = runs.windows(part)
                single = single[windows.look_up(runs.names(single, WINDOW), NOWHERE) < np.repeat(runs.document[part], runs.count[part])]
                change = np.zeros(len(runs.data) + 1, np.int32)
                np.add.at(change, np.concatenate([runs.first[whole], single]), 1)
                np.add.at(change, np.concatenate([runs.first[whole] + runs.count[whole] + WINDOW - 1, single + WINDOW]), -1)
                gone = np.cumsum(change)[:-1] > 0
                begins = np.flatnonzero(np.diff(gone.view(np.int8), prepend=np.int8(0)) == 1)
                starts = runs.text_starts
                total = np.append(0, np.cumsum(gone))[starts]
                spans = np.searchsorted(begins, starts)
                kept = [hashlib.sha256(runs.data[i:j - 1][~gone[i:j - 1]].tobytes()).hexdigest() for i, j in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids.to_numpy(zero_copy_only=False), mask=ids.to_numpy(zero_copy_only=False) == NO_ID),
                    "n_bytes": np.diff(starts) - 1, "n_removed": np.diff(total), "n_spans": np.diff(spans), "kept_sha256": kept})

    return remove


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document without bytes in a 50-byte string that also starts in a document of smaller id.

    Reads doc_id and text.  Returns doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and the SHA-256 of the remaining bytes.  Strings are
    judged on the whole input.  Null and empty texts have no bytes; texts under
    50 bytes, and rows without an id, lose nothing; rows that repeat an id do
    not shorten each other; other columns are ignored."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    named = texts.where(F.col("doc_id") != NO_ID)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, bits = work_dir(docs.sparkSession, "repeats"), max(1, int(size // SHARD_BYTES).bit_length())
    rounds = Rounds(repeated(named, lambda runs: (runs.sample, runs.document), folder, bits))
    rounds.wholes = repeated(named, rounds.repeated_samples, folder, bits)
    rounds.edges = repeated(named, rounds.edge_samples, folder, bits)
    windows = repeated(named, rounds.edge_windows, folder, bits)
    return texts.mapInArrow(cut(rounds, windows), RESULT)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    return remove_repeats(table(spark, tables_dir, "documents"))
