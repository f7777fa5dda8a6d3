"""Find training documents that contain benchmark items, also edited or paraphrased ones.

The rare word trigrams of an item are its seeds: those that few documents of the
corpus hold.  An edited copy is so found by any rare three words in a row that
the edits left; where a stretch of an item has only common trigrams, the rarest
of them is a seed too.  A document that holds a seed is aligned with the seed's
item by Smith-Waterman over words around that place.  Documents are never
shuffled: the items travel to them, in blocks of bounded size, so a benchmark of
any size takes as many passes as it has blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import table
from foldgrade.llm.words import Words, ngrams, slices, split_words

SEED_WORDS = 3
# A trigram is common if it is in more than this share of the documents, and in more than a few.
COMMON_SHARE = 0.001
COMMON_DOCUMENTS = 10
STRETCH = 8
# Matches less edits must reach half the item's words, and this many; a shorter item must match as a whole.
LEAST_SHARE = 0.5
LEAST_WORDS = 8
BLOCK_BYTES = 16 << 20
ALIGN_CELLS = 1 << 19
LEAKS = "doc_id long, item_id long, score double, first_word long, last_word long"


@dataclass
class Items:
    """A block of benchmark items: their ids and words, and the sorted seeds with the place each comes from."""

    ids: np.ndarray
    words: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    gram_item: np.ndarray
    gram_place: np.ndarray


    def only(self, seeds: np.ndarray) -> Items:
        return replace(self, grams=self.grams[seeds], gram_item=self.gram_item[seeds], gram_place=self.gram_place[seeds])


def all_grams(words: Words, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams and their first words; with `short`, single words and pairs as well."""
    found = [ngrams(words.hashes, words.text, n) for n in range(1 if short else SEED_WORDS, SEED_WORDS + 1)]
    return np.concatenate([grams for grams, _ in found]), np.concatenate([at for _, at in found])


def read_items(rows: pa.Table) -> Items:
    """Items with all their trigrams; one of fewer words has itself as its only seed."""
    words = split_words(rows["text"].combine_chunks())
    sizes = [ngrams(words.hashes, words.text, n) for n in range(1, SEED_WORDS + 1)]
    kept = [(grams[right], at[right]) for n, (grams, at) in enumerate(sizes, 1) for right in [np.minimum(words.counts[words.text[at]], SEED_WORDS) == n]]
    grams, at = (np.concatenate(column) for column in zip(*kept))
    order = np.argsort(grams, kind="stable")
    grams, at = grams[order], at[order]
    firsts = np.cumsum(words.counts) - words.counts
    return Items(rows["item_id"].to_numpy(), words.hashes, firsts, words.counts, grams, words.text[at], at - firsts[words.text[at]])


def has_short(items: Items) -> bool:
    return bool((items.counts[items.gram_item] < SEED_WORDS).any())


def count_documents(items: Items):
    """In how many documents of a partition each of the items' distinct seeds is."""
    seeds, short = np.unique(items.grams), has_short(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds), np.int64)
        for batch in batches:
            for _, texts in slices(batch["text"]):
                words = split_words(texts)
                grams, at = all_grams(words, short)
                place = np.minimum(np.searchsorted(seeds, grams), len(seeds) - 1)
                known = seeds[place] == grams
                pairs = np.unique(words.text[at[known]] * len(seeds) + place[known])
                total += np.bincount(pairs % len(seeds), minlength=len(seeds))
        yield pa.RecordBatch.from_pydict({"seed": np.flatnonzero(total), "documents": total[total > 0]})

    return count


def with_rare_seeds(items: Items, texts: DataFrame, documents: int) -> Items:
    """Items with their rare seeds, and the rarest of every stretch that has no rare one.

    Of items under LEAST_WORDS words only rare seeds count: a short phrase that many documents have is no leak."""
    found = texts.mapInArrow(count_documents(items), "seed long, documents long").groupBy("seed").agg(F.sum("documents")).toPandas()
    holding = np.zeros(len(np.unique(items.grams)), np.int64)
    holding[found.iloc[:, 0]] = found.iloc[:, 1]
    count = holding[np.unique(items.grams, return_inverse=True)[1]]
    rare = count <= max(COMMON_DOCUMENTS, COMMON_SHARE * documents)
    stretch = items.gram_place // STRETCH
    order = np.lexsort((count, stretch, items.gram_item))
    first = np.append(True, (np.diff(items.gram_item[order]) != 0) | (np.diff(stretch[order]) != 0))[:len(order)]
    chosen = rare.copy()
    chosen[order[first]] |= items.counts[items.gram_item[order[first]]] >= LEAST_WORDS
    return items.only(np.flatnonzero(chosen))


def candidates(words: Words, items: Items) -> np.ndarray:
    """Distinct (text, item, band) of the seeds found; a band is a stretch of the text as long as the item."""
    grams, at = all_grams(words, has_short(items))
    low = np.searchsorted(items.grams, grams, "left")
    near = np.flatnonzero(items.grams[np.minimum(low, len(items.grams) - 1)] == grams)
    low, high = low[near], np.searchsorted(items.grams, grams[near], "right")
    times = high - low
    seed = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    place = np.repeat(at[near], times)
    text, item = words.text[place], items.gram_item[seed]
    start = place - (np.cumsum(words.counts) - words.counts)[text] - items.gram_place[seed]
    return np.unique(np.stack([text, item, start // items.counts[item]], axis=1), axis=0)


def align(queries: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman of each row of `queries` with the same row of `regions`: a match scores 1, a mismatch or
    gap costs 1, and 0 pads queries.  Returns the best score and the column it ends at."""
    width = regions.shape[1]
    ramp = np.arange(width, dtype=np.int32)
    last = np.zeros((len(queries), width + 1), np.int32)
    best, end = np.zeros(len(queries), np.int32), np.zeros(len(queries), np.int64)
    for word in queries.T:
        matched = np.where((regions == word[:, None]) & (word[:, None] != 0), 1, -1)
        row = np.maximum(np.maximum(last[:, :-1] + matched, last[:, 1:] - 1), 0)
        row = np.maximum.accumulate(row + ramp, axis=1) - ramp
        top = row.argmax(axis=1)
        score = np.take_along_axis(row, top[:, None], axis=1)[:, 0]
        better = score > best
        best, end = np.where(better, score, best), np.where(better, top, end)
        last[:, 1:] = row
    return best, end


def gathered(values: np.ndarray, first: np.ndarray, count: np.ndarray, pad: int) -> np.ndarray:
    """Runs of `values` as rows, padded at the end."""
    columns = np.arange(count.max(initial=1))
    inside = columns < count[:, None]
    return np.where(inside, values[np.where(inside, first[:, None] + columns, 0)], np.uint64(pad))


def aligned(words: Words, items: Items) -> dict[str, np.ndarray]:
    """The best alignment of each text with each item it may contain, if it is good enough."""
    text, item, band = candidates(words, items).T
    length = items.counts[item]
    begins = np.cumsum(words.counts) - words.counts
    low = np.maximum((band * length) - length // 2, 0)
    high = np.minimum((band + 2) * length + length // 2, words.counts[text])
    found = []
    order = np.argsort(length, kind="stable")
    done = 0
    while done < len(order):
        size = max(1, int(ALIGN_CELLS // (3 * max(1, length[order[min(len(order) - 1, done + 255)]]))))
        rows = order[done:done + min(size, 256)]
        done += len(rows)
        query = gathered(items.words, items.firsts[item[rows]], length[rows], 0)
        region = gathered(words.hashes, begins[text[rows]] + low[rows], high[rows] - low[rows], 1)
        score, end = align(query, region)
        good = np.flatnonzero(score >= np.maximum(LEAST_SHARE * length[rows], np.minimum(length[rows], LEAST_WORDS)))
        if len(good):
            rows, score, end = rows[good], score[good], end[good]
            back = gathered(items.words, items.firsts[item[rows]], length[rows], 0)[:, ::-1]
            _, start = align(back, region[good][:, ::-1])
            found.append(np.stack([text[rows], item[rows], score, low[rows] + region.shape[1] - 1 - start, low[rows] + end]))
    every = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    every = every[:, np.lexsort((every[3], -every[2], every[1], every[0]))]
    first = np.ones(every.shape[1], bool)
    first[1:] = (np.diff(every[0]) != 0) | (np.diff(every[1]) != 0)
    return dict(zip(("text", "item", "score", "first", "last"), every[:, first]))


def search(items: Items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                hit = aligned(split_words(texts), items)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)).take(pa.array(hit["text"])),
                    "item_id": items.ids[hit["item"]], "score": hit["score"] / items.counts[hit["item"]],
                    "first_word": hit["first"].astype(np.int64), "last_word": hit["last"].astype(np.int64)})

    return find


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks whose text is about 16 MB at most."""
    texts = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        items = read_items(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if len(items.grams):
            yield items


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, benchmark item) pair where the document contains the item or a large part of it.

    Reads doc_id and text, item_id and text.  A leak is a local alignment whose
    matches, less edits, reach half the item's words and eight at least, around
    a rare seed that both have; items of fewer words must match as a whole.
    Returns doc_id, item_id, score (that difference as a share of the item's
    words), and the first and last aligned word of the document, from 0.  Null
    and empty texts leak nothing, and items without an id or words are passed
    over; repeated documents are reported each; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    documents = texts.count()
    blocks = (with_rare_seeds(items, texts, documents) for items in benchmark_blocks(benchmark))
    found = [texts.mapInArrow(search(items), LEAKS) for items in blocks if len(items.grams)]
    if not found:
        return texts.sparkSession.createDataFrame([], LEAKS)
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
