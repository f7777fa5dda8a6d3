"""Near-duplicate documents: groups linked by a Jaccard similarity of at least 0.75.

A document is its set of distinct five-word shingles.  Documents with equal
sets are one class from the start.  A class's signature has 32 coordinates,
each made of three minimum hashes; classes are posted under every
coordinate-value pair and their collisions counted.  Two classes must share at
least two coordinates, so the last coordinate need not be posted (the prefix),
and classes already in one component are skipped.  A pair that also agrees on
enough minimum hashes is confirmed on the full sets.

A shingle that only one posted class has counts for the union but never for an
intersection.  So a class with over a quarter of such shingles is linked with
nothing and is left out.  Shingles of few classes, such as the edits of a copy,
are also marked in a small bitmap: a mark that the other class lacks is a shingle
that it lacks.  Two classes are compared only if what they may have in common
suffices, so copies that were edited too much cost no comparison each.

A posting list may be long, so its pairs are not all written out.  First every
class is compared with one pivot of its lists, which joins groups of copies
into components while writing one row per member; only then are the pairs left
between different components compared, and these are few.

A linked pair shares fewer than two coordinates, or too few minimum hashes,
with a probability below one in 100,000 at a similarity of exactly 0.75, and far
less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.components import connected_components
from foldgrade.llm.documents import keep_listed, table
from foldgrade.llm.words import mix, shingle_sets, slices, split_words
from foldgrade.session import stored

SHINGLE_WORDS = 5
COORDINATES = 32
HASHES = 192
LEAST_COORDINATES = 2
LEAST_HASHES = 118
PIVOT_ROUNDS = 2
RARE_SETS = 64
MARKS = ["marks_0", "marks_1", "marks_2", "marks_3"]
SIGNATURES = "doc_id long, n_shingles long, set_id binary, coordinates array<long>, sketch binary"
PAIRS = "a long, b long"


def multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def minimum_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of minimum hashes for each set; sets must not be empty."""
    found = np.empty((len(offsets) - 1, HASHES), np.uint64)
    for k, factor in enumerate(multipliers(HASHES)):
        found[:, k] = np.minimum.reduceat(shingles * factor, offsets[:-1])
    return found


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch["text"]):
            shingles, offsets = shingle_sets(split_words(texts), SHINGLE_WORDS)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            at = np.append(offsets[full], offsets[-1])
            rows = np.full(len(texts), -1)
            rows[full] = np.arange(len(full))
            if len(full):
                least = minimum_hashes(shingles, at)
                triple = least[:, :3 * COORDINATES].reshape(len(full), COORDINATES, 3)
                coordinates = mix(mix(mix(triple[:, :, 0]) + triple[:, :, 1]) + triple[:, :, 2] + np.arange(COORDINATES, dtype=np.uint64))
                names = np.stack([np.add.reduceat(mix(shingles + np.uint64(k)), at[:-1]) for k in (1, 2)], axis=1)
            else:
                least, coordinates, names = (np.zeros((0, n), np.uint64) for n in (HASHES, COORDINATES, 2))
            take = pa.array(rows, mask=rows < 0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(first, len(texts)),
                "n_shingles": sizes.astype(np.int64),
                "set_id": fixed_binary(names.view(np.uint8).reshape(len(full), 16)).take(take),
                "coordinates": lists(coordinates.view(np.int64)).take(take),
                "sketch": fixed_binary((least >> np.uint64(20)).astype(np.uint8)).take(take),
            })


def fixed_binary(rows: np.ndarray) -> pa.Array:
    """A 2-D byte array as one binary value per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.reshape(-1))


def similar_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree on enough minimum hashes."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= LEAST_HASHES))


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch["text"]):
            shingles, offsets = shingle_sets(split_words(texts), SHINGLE_WORDS)
            yield pa.RecordBatch.from_pydict({
                "node": batch["node"].slice(first, len(texts)),
                "shingles": [shingles[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:])]})


def spread_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for first, sets in slices(batch["shingles"]):
            counts = np.array([len(x.as_buffer()) // 8 for x in sets])
            yield pa.RecordBatch.from_pydict({
                "node": np.repeat(batch["node"].slice(first, len(sets)).to_numpy(), counts),
                "shingle": np.frombuffer(b"".join(x.as_buffer() for x in sets), np.int64)})


def similar_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets have a Jaccard similarity of at least 0.75."""
    for batch in batches:
        linked = []
        for a, b in zip(batch["set_a"], batch["set_b"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= 75 * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def attached(pairs: DataFrame, values: DataFrame, column: str, to: str) -> DataFrame:
    """`pairs` with `column` of both classes as `to`_a and `to`_b."""
    for side in "ab":
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(column).alias(f"{to}_{side}")), side)
    return pairs


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are linked, judged by their signatures and then by their full sets."""
    likely = attached(pairs, classes, "sketch", "sketch").select("a", "b", "sketch_a", "sketch_b").mapInArrow(similar_sketches, PAIRS)
    return stored(attached(likely, sets, "shingles", "set").select("a", "b", "set_a", "set_b").mapInArrow(similar_sets, PAIRS), "similar-sets")


def common_shingles(sets: DataFrame) -> DataFrame:
    """node, n_common (how many of its shingles another set has too) and the bitmap of its rare ones, for sets that may have a link."""
    spread = sets.mapInArrow(spread_sets, "node long, shingle long").repartition("shingle")
    rare = spread.join(spread.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE_SETS), "shingle")
    mark = F.when(F.col("n") > 1, F.expr("shiftleft(1L, int(shingle >> 2 & 63))"))
    found = rare.groupBy("node").agg(F.count_if(F.col("n") == 1).alias("n_own"), *(
        F.bit_or(F.when(F.expr(f"shingle & 3 = {k}"), mark)).alias(name) for k, name in enumerate(MARKS)))
    return (sets.select("node", (F.octet_length("shingles") / 8).cast("long").alias("n_shingles")).join(found, "node", "left")
            .select("node", (F.col("n_shingles") - F.coalesce("n_own", F.lit(0))).alias("n_common"), "n_shingles",
                    *(F.coalesce(name, F.lit(0)).alias(name) for name in MARKS))
            .where("4 * n_common >= 3 * n_shingles").drop("n_shingles"))


def most_in_common(one: str, other: str) -> str:
    """SQL: how many shingles of the class with column prefix `one` the class `other` has at most."""
    return f"{one}n_common - " + " - ".join(f"bit_count({one}{name} & ~{other}{name})" for name in MARKS)


def in_components(posts: DataFrame, links: DataFrame | None) -> DataFrame:
    """Posts with their class's component; lists whose classes all share one component are left out."""
    if links is None:
        named = posts.withColumn("component", F.col("node"))
    else:
        named = (posts.join(connected_components(links), "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
    return stored(named, "posts")


def open_lists(posts: DataFrame, *more) -> DataFrame:
    """Keys whose posting lists hold several components."""
    return (posts.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *more)
            .where("low < high").drop("low", "high"))


def pivot_pairs(posts: DataFrame, turn: int) -> DataFrame:
    """Each class with the pivot, among those of its lists, that it collides with most.

    The first pivots are the classes with the fewest shingles of their own, the centres of groups; later ones are random."""
    rank = F.struct(F.lit(0) if turn else 1 - F.col("n_common") / F.col("n_shingles"), F.xxhash64("node", F.lit(turn)))
    pivots = open_lists(posts, F.min_by(F.struct("node", "component"), rank).alias("pivot"))
    collisions = (posts.join(pivots, "key").where("component != pivot.component")
                  .groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b")).agg(F.count("*").alias("n"))
                  .where(F.col("n") >= LEAST_COORDINATES))
    return collisions.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))


def remaining_pairs(posts: DataFrame) -> DataFrame:
    """All pairs of classes in different components that collide often enough and may have enough shingles in common."""
    left = posts.join(open_lists(posts), "key")
    right = left.select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "n_shingles", "n_common", *MARKS)))
    return (left.join(right, "key").where("component < other_component")
            .where(f"7 * least({most_in_common('', 'other_')}, {most_in_common('other_', '')}) >= 3 * (n_shingles + other_n_shingles)")
            .groupBy(F.col("node").alias("a"), F.col("other_node").alias("b")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COORDINATES).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    A component is named by its smallest doc_id, and that document is kept.
    Null and empty texts have no shingles and, like rows without an id, stand
    alone and are kept.  Rows that repeat an id share its decision.  Other
    columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(sign, SIGNATURES), "signatures")
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                     .agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "coordinates", "sketch"))), "classes")
    posted = classes.select("node", "n_shingles", F.explode(F.slice("coordinates", 1, COORDINATES - LEAST_COORDINATES + 1)).alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    posts = posted.join(shared, "key")
    members = posts.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COORDINATES).select("node")
    sets = stored(texts.withColumnRenamed("doc_id", "node").join(members, "node").dropDuplicates(["node"])
                  .mapInArrow(read_sets, "node long, shingles binary"), "sets")
    posts = stored(posts.join(common_shingles(sets), "node"), "posts")
    links = None
    for turn in range(PIVOT_ROUNDS):
        found = confirmed(pivot_pairs(in_components(posts, links), turn), classes, sets)
        links = found if links is None else links.union(found)
    links = links.union(confirmed(remaining_pairs(in_components(posts, links)), classes, sets))
    named = (classes.select("set_id", "node").join(connected_components(links), "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    return keep_listed(docs, near_duplicates(docs).where("kept").select("doc_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the group of near copies that each document belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"))
