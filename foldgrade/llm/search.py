"""Ranked search: the documents that match each query best, by a bounded term-frequency score.

Documents are read once.  What a block of queries needs of them, the counts of
its own terms, is stored as a small index in the order of the documents, so
that no text and no posting is ever shuffled.  Each task then ranks its share of
the documents for every query, and the best of all tasks are merged.

A query's short posting lists are summed term by term into accumulators.
These then count as one more list beside the long ones, with a bound of its
own, and documents are scored in order: lists whose bounds together can't
lift a document among the best are not read through, but only looked up for
the documents that the other lists name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldgrade.llm.documents import table
from foldgrade.llm.words import slices, split_words
from foldgrade.session import stored

TOP = 10
# A posting list is short if it has at most this share of a segment's documents.
SHORT_SHARE = 1 / 16
BLOCK_BYTES = 1 << 20
SEGMENT_POSTINGS = 1 << 21
NO_ID = np.iinfo(np.int64).max
INDEX = "doc_id long, length long, terms array<int>, counts array<int>"
FOUND = "query int, item_id long, doc_id long, score long"


def in_term(data: np.ndarray) -> np.ndarray:
    """Bytes of terms: ASCII letters (lower-cased before) and digits, and all of any other character."""
    return (data >= 128) | ((data - np.uint8(48)) < 10) | ((data - np.uint8(97)) < 26)


@dataclass
class Queries:
    """A block of queries: their ids, the distinct terms of all, and each query's terms with how often it has them."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks whose text is about 1 MB; a longer query adds its own length."""
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        words = split_words(rows["text"].combine_chunks(), in_term)
        vocabulary, term = np.unique(words.hashes, return_inverse=True)
        counted = [np.unique(part, return_counts=True) for part in np.split(term, np.cumsum(words.counts)[:-1])] if len(rows) else []
        if len(vocabulary):
            yield Queries(rows["item_id"].combine_chunks(), vocabulary, [terms for terms, _ in counted], [times for _, times in counted])


def indexed(vocabulary: np.ndarray):
    """The number of terms of each document that has any, and how often it has those of the vocabulary."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                words = split_words(texts, in_term)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == words.hashes
                pairs, counts = np.unique(words.text[known] * len(vocabulary) + at[known], return_counts=True)
                documents = np.flatnonzero(words.counts)
                offsets = pa.array(np.searchsorted(pairs, np.append(documents, len(texts)) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)).take(pa.array(documents)), "length": words.counts[documents].astype(np.int64),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))})

    return index


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the partition each term is."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        seen = np.bincount(batch["terms"].flatten().to_numpy(), minlength=len(total))
        seen[:len(total)] += total
        total = seen
    yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(total), "documents": total[total > 0]})


@dataclass
class Statistics:
    """Of all documents with terms: their number, the number of their terms, and each query term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """What each posting adds to its document's score; `postings` is the number of postings of each document."""
        distinct, at = np.unique(lengths, return_inverse=True)
        # Python's integers, as the product may pass 64 bits.
        relative = np.array([25 + 75 * int(length) * self.documents // self.length for length in distinct], np.int64)[at]
        counts = counts.astype(np.int64)
        return self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * np.repeat(relative, postings)))


def statistics(index: DataFrame, size: int) -> Statistics:
    documents, length = index.agg(F.count("*"), F.sum("length")).first()
    found = index.select("terms").mapInArrow(term_counts, "term long, documents long").groupBy("term").agg(F.sum("documents")).toPandas()
    holding = np.zeros(size, np.int64)
    holding[found.iloc[:, 0]] = found.iloc[:, 1]
    return Statistics(documents, length or 0, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64))


class Segment:
    """Posting lists over some documents in the order of their ids, with each list's greatest impact."""

    def __init__(self, rows: pa.Table, known: Statistics):
        rows = rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable")).combine_chunks()
        self.ids = rows["doc_id"].to_numpy()
        terms, counts = (rows[name].combine_chunks().flatten().to_numpy() for name in ("terms", "counts"))
        postings = np.diff(rows["terms"].combine_chunks().offsets.to_numpy())
        impacts = known.impacts(terms, counts, rows["length"].to_numpy(), postings)
        order = np.argsort(terms, kind="stable")
        self.documents, self.impacts = np.repeat(np.arange(len(rows)), postings)[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(known.weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.bounds = np.zeros(len(known.weights), np.int64)
        self.bounds[filled] = np.maximum.reduceat(self.impacts, self.starts[filled]) if len(filled) else 0

    def accumulated(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in any of these lists, ascending, with the sum of their impacts."""
        spans = [slice(self.starts[term], self.starts[term + 1]) for term in terms]
        documents, at = np.unique(np.concatenate([self.documents[span] for span in spans]), return_inverse=True)
        sums = np.zeros(len(documents), np.int64)
        np.add.at(sums, at, np.concatenate([self.impacts[span] * n for span, n in zip(spans, times)]))
        return documents, sums

    def best(self, terms: np.ndarray, times: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The `top` best documents by ascending id for equal scores, and their scores; those below `least` may lack."""
        size = self.starts[terms + 1] - self.starts[terms]
        terms, times, size = terms[size > 0], times[size > 0], size[size > 0]
        short = size <= max(top, SHORT_SHARE * len(self.ids))
        lists = [(self.documents[a:b], self.impacts[a:b] * n) for a, b, n in
                 zip(self.starts[terms[~short]], self.starts[terms[~short] + 1], times[~short])]
        bounds = list(self.bounds[terms[~short]] * times[~short])
        if short.any():
            lists.append(self.accumulated(terms[short], times[short]))
            bounds.append(lists[-1][1].max())
        # A list's own `top` best are a lower bound of the final ones.
        for (_, impacts), bound in zip(lists, bounds):
            if bound > least and len(impacts) >= top:
                least = max(least, int(np.partition(impacts, -top)[-top]))
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(np.array(bounds, np.int64)[order])
        needless = int(np.searchsorted(reach, max(1, least), "left"))
        scores = np.zeros(len(self.ids), np.int64)
        for at in order[needless:]:
            documents, impacts = lists[at]
            scores[documents] += impacts
        found = np.flatnonzero(scores)
        for rank in range(needless - 1, -1, -1):
            found = found[scores[found] + reach[rank] >= least]
            documents, impacts = lists[order[rank]]
            place = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
            hit = documents[place] == found
            scores[found[hit]] += impacts[place[hit]]
        found = found[scores[found] >= max(1, least)]
        found = found[np.argsort(-scores[found], kind="stable")[:top]]
        return self.ids[found], scores[found]


def ranked(queries: Queries, known: Statistics, top: int, segment_postings: int):
    """Each query's best documents of a partition."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten()) + len(batch)
            if size >= segment_postings:
                yield Segment(pa.Table.from_batches(held), known)
                held, size = [], 0
        if size:
            yield Segment(pa.Table.from_batches(held), known)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        for segment in segments(batches):
            for number, (terms, times) in enumerate(zip(queries.terms, queries.times)):
                ids, scores = best[number]
                more = segment.best(terms, times, int(scores[-1]) if len(scores) == top else 0, top) if len(terms) else (ids[:0], scores[:0])
                ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                order = np.lexsort((ids, -scores))[:top]
                best[number] = ids[order], scores[order]
        number = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids = np.concatenate([ids for ids, _ in best])
        yield pa.RecordBatch.from_pydict({"query": number.astype(np.int32), "item_id": queries.ids.take(pa.array(number)),
                                          "doc_id": pa.array(ids, mask=ids == NO_ID), "score": np.concatenate([scores for _, scores in best])})

    return rank


def search(docs: DataFrame, items: DataFrame, top: int = TOP, segment_postings: int = SEGMENT_POSTINGS) -> DataFrame:
    """The `top` documents with the highest scores above 0 for every item: item_id, rank, doc_id and score.

    Reads doc_id and text, item_id and text.  Rare terms weigh more, repeats in a
    document add less and less, and long documents need more of them; terms that an
    item repeats count each time.  Equal scores rank by ascending doc_id, a row
    without one last.  Null and empty texts match nothing.  Every row is a document
    or an item of its own, repeated ones too; other columns are ignored."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").where("text is not null")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for queries in query_blocks(items):
        index = stored(texts.mapInArrow(indexed(queries.vocabulary), INDEX), "term-counts")
        known = statistics(index, len(queries.vocabulary))
        best = index.mapInArrow(ranked(queries, known, top, segment_postings), FOUND).withColumn("rank", F.row_number().over(order))
        found.append(best.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
