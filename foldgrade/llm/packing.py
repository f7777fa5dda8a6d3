"""Pack tokenised documents into as few fixed-length training sequences as possible.

Where pieces go is decided on counts per length, never on the pieces: for the
longest piece left, the gap is filled exactly by one, two or three lengths
that are still available, as many times at once as the counts allow.  A gap
that no such combination fills takes its best fit, the longest piece that is
not too long, and is looked at again.  There are at most `capacity` lengths, so
the plan stays small however many documents there are.  Pieces then find their
place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldgrade.llm.documents import table
from foldgrade.llm.words import slices
from foldgrade.session import stored

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long")


def byte_characters() -> dict[int, int]:
    """The characters by which byte-level vocabularies write the bytes that Latin-1 does not print."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in printed)}


class WordIds(dict):
    """Little-endian token ids of words between spaces: a bounded cache over the tokenizer.

    The vocabulary ignores case, drops white space and never joins across it,
    so a text's ids are its words' ids in order."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.characters = tokenizer, tokenizer.model, byte_characters()

    def __missing__(self, word: str) -> bytes:
        letters = word[:-1] if word[-1] in ".," else word
        if letters.isalpha() and letters == letters.lower() and unicodedata.is_normalized("NFC", letters):
            if letters is not word:
                return self[letters] + self[word[-1]]
            plain = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            ids = [token.id for token in self.model.tokenize(plain)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if "<|" not in text and "\u03a3" not in text and unicodedata.is_normalized("NFC", text):
            text = text.lower()
        return b"".join(self[word] for word in text.replace("\n", " ").split(" ") if word)


_encoders: dict[str, WordIds] = {}


def word_ids(tokenizer_path: str) -> WordIds:
    """The worker's encoder, kept between tasks."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = WordIds(Tokenizer.from_file(tokenizer_path))
    return _encoders[tokenizer_path]


def cut_pieces(tokenizer_path: str, capacity: int):
    """Tokenise texts and cut those longer than `capacity`; `place` counts equal lengths within the partition."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_path), np.uint32(END_ID).astype("<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for first, texts in slices(batch["text"]):
                rows = []
                for doc_id, text in zip(batch["doc_id"].slice(first, len(texts)).to_pylist(), texts.to_pylist()):
                    ids = encoder.encode(text or "") + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        cut = ids[4 * start:4 * (start + capacity)]
                        length = len(cut) // 4
                        rows.append((doc_id, piece, start, length, zlib.crc32(cut), part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_pydict(dict(zip(
                    ("doc_id", "piece", "start", "length", "ids_crc32", "part", "place"),
                    (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))))))

    return tokenise


class FreeLengths:
    """How many pieces of each length are left, with bit sets of the lengths that have any."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count = [0] * (capacity + 1)
        self.capacity, self.present, self.mirrored = capacity, 0, 0
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, change: int) -> None:
        self.count[length] += change
        bit, mirror = 1 << length, 1 << (self.capacity - length)
        if self.count[length]:
            self.present, self.mirrored = self.present | bit, self.mirrored | mirror
        else:
            self.present, self.mirrored = self.present & ~bit, self.mirrored & ~mirror

    def longest(self, limit: int) -> int:
        """The longest length left that is at most `limit`, or 0."""
        return max(0, (self.present & ((2 << limit) - 1)).bit_length() - 1)

    def pair(self, total: int) -> list[int]:
        """Two lengths left that add up to `total`, the longest first."""
        both = self.present & (self.mirrored >> (self.capacity - total)) & ((1 << total) - 2)
        while both:
            length = both.bit_length() - 1
            if 2 * length != total or self.count[length] > 1:
                return [length, total - length]
            both ^= 1 << length
        return []

    def exact_fill(self, gap: int) -> list[int]:
        """One, two or three lengths left that add up to `gap`, the longest first; none if there are none."""
        if self.count[gap]:
            return [gap]
        found = self.pair(gap)
        length = self.longest(gap - 2) if gap > 2 and not found else 0
        while length and 3 * length >= gap and not found:
            self.add(length, -1)
            rest = self.pair(gap - length)
            self.add(length, 1)
            found = [length, *rest] if rest else []
            length = self.longest(length - 1)
        return found


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """(lengths that share one sequence, number of such sequences) for the given count of each length."""
    free = FreeLengths(counts, capacity)
    plan: list[tuple[list[int], int]] = []
    while longest := free.longest(capacity):
        held, gap = [], capacity
        fill = [longest]
        while fill:
            for length in fill:
                free.add(length, -1)
                held.append(length)
                gap -= length
            fill = free.exact_fill(gap) or [x for x in [free.longest(gap)] if x] if gap else []
        used = Counter(held)
        more = min(free.count[length] // n for length, n in used.items())
        for length, n in used.items():
            free.add(length, -more * n)
        plan.append((held, 1 + more))
    return plan


def slots(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences: rank r from `first` on lies in sequence
    `sequence` + (r - first), at `offset`."""
    rows, sequence, taken = [], 0, defaultdict(int)
    for held, count in plan:
        offset = 0
        for length in held:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def place_pieces(found: pd.DataFrame, columns: list[str]):
    """Look up each piece's sequence and offset by its length and rank."""
    by_length = {length: group for length, group in found.groupby("length")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                slot = by_length[length]
                rank = batch["rank"].to_numpy()[rows]
                at = np.searchsorted(slot["first"].to_numpy(), rank, "right") - 1
                sequence[rows] = slot["sequence"].to_numpy()[at] + rank - slot["first"].to_numpy()[at]
                offset[rows] = slot["offset"].to_numpy()[at]
            yield batch.assign(sequence_id=sequence, offset=offset)[columns]

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` tokens.

    Reads doc_id and text.  Returns per piece doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.  Null and empty texts are one end token;
    repeated rows are packed once each; an empty table gives an empty result."""
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut_pieces(tokenizer_path, capacity), PIECES), "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ranked = pieces.join(offsets, ["part", "length"]).select(*columns[:5], (F.col("earlier") + F.col("place")).alias("rank"))
    return ranked.mapInPandas(place_pieces(slots(packing_plan(counts, capacity)), columns),
                              "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), default_tokenizer())
