"""Score documents with an n-gram language model learned from the corpus.

The model is a trie of three levels in Elias-Fano form.  The first holds the
words, as sorted hashes, with their counts.  The second holds, for each word,
all words that follow it, and the third all words that follow each of these
pairs.  Successors are named by their rank and offset by their context's place
in the level above, so that one rising sequence holds all contexts; each has a
quantised probability, and each context the quantised weight it leaves to words
never seen after it.

All levels are split into files of bounded size in the shared work folder,
written by the tasks that build them, and mapped into memory where documents
are scored.  They grow with the corpus; the driver sees only names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import id_remainder, table
from foldgrade.llm.elias_fano import EliasFano
from foldgrade.llm.mapped_files import mapped, mapped_sequence, save, sequence_arrays
from foldgrade.llm.words import Words, slices, split_words
from foldgrade.session import work_dir

END = np.uint64(0x5D588B656C078965)
DISCOUNT = 0.6
LONGEST_CONTEXT = 2
SHARD_ROWS = 1_000_000
# Probabilities are kept in 16 bits, rounded down: no context ever gives away more than it has.
CODES_PER_DECADE = 4000
COMBINED = 2_000_000
# Text looked up at a time.  Every file of a level is searched once for it, so less text would take longer in a large model.
LOOKED_UP_BYTES = 4 << 20
FILES = "shard long, path string, n long, tokens long"
PARTS = "shard long, size long, keys binary, counts binary"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Vocabulary:
    """First level: files of words by the upper bits of their hash, the rank of each file's first word, and totals."""

    bits: int
    paths: tuple[str | None, ...]
    firsts: tuple[int, ...]
    words: int
    tokens: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (or -1) and count of sorted hashes."""
        ranks, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        edges = np.searchsorted(hashes >> np.uint64(64 - self.bits), np.arange(len(self.paths) + 1, dtype=np.uint64))
        for path, first, low, high in zip(self.paths, self.firsts, edges, edges[1:]):
            if path and low < high:
                found = mapped_sequence(path).find(hashes[low:high])
                known = found >= 0
                ranks[low:high][known] = first + found[known]
                counts[low:high][known] = mapped(path)["counts"][found[known]]
        return ranks, counts


@dataclass(frozen=True)
class Level:
    """Successors of the level above; file i holds those of the contexts from place i * span to (i + 1) * span.

    A successor's key is its file and, within it, context * words + rank; the last of
    the `words` ranks stands for all words that the vocabulary lacks."""

    words: int
    span: int
    paths: tuple[str | None, ...]
    firsts: tuple[int, ...]
    size: int

    def keys(self, contexts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return successor_keys(contexts, ranks, self.span, self.words)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For keys of successors: their place (or -1), own probability, and the weight left to shorter contexts.
        In file -1 are those without a known context, which leaves all weight."""
        distinct, _, inverse = distinct_keys(keys)
        size = distinct.shape[1]
        places, own, left = np.full(size, -1, np.int64), np.zeros(size), np.ones(size)
        edges = np.searchsorted(distinct[0], np.arange(len(self.paths) + 1))
        for path, first, low, high in zip(self.paths, self.firsts, edges, edges[1:]):
            if path and low < high:
                inside = distinct[1, low:high]
                found = mapped_sequence(path).find(inside.view(np.uint64))
                known = found >= 0
                places[low:high][known] = first + found[known]
                own[low:high][known] = decoded(mapped(path)["own"][found[known]])
                left[low:high] = decoded(mapped(path)["left"][inside // self.words])
        return places[inverse], own[inverse], left[inverse]


@dataclass(frozen=True)
class Model:
    """The words, and the levels of their successors."""

    vocabulary: Vocabulary
    levels: tuple[Level, ...]


def coded(share: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of a logarithmic scale, the next lower one of each."""
    return np.clip(np.ceil(-CODES_PER_DECADE * np.log10(np.maximum(share, 1e-16)) - 1e-6), 0, 65535).astype(np.uint16)


SHARES = 10.0 ** (-np.arange(65536) / CODES_PER_DECADE)


def decoded(codes: np.ndarray) -> np.ndarray:
    return SHARES[codes]


def pressed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with the bytes of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpressed(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def with_ends(words: Words) -> np.ndarray:
    """Word hashes of all texts, each text followed by one end."""
    return np.insert(words.hashes, np.cumsum(words.counts), END)


def combined(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct keys with their number, summed up over a few million keys at a time."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= COMBINED:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})
            held, size = [], 0
    if held:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for _, texts in slices(batch["text"], LOOKED_UP_BYTES):
            yield split_words(texts)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from combined(with_ends(words) for words in texts_of(batches))


def successor_keys(contexts: np.ndarray, ranks: np.ndarray, span: int, words: int) -> np.ndarray:
    """The key of each token after its context: file and place in it, as two rows; file -1 without a known context.

    Two numbers, as the places of all pairs of words may pass 64 bits in a large corpus."""
    inside = contexts % span * words + np.where(ranks < 0, words - 1, ranks)
    return np.where(contexts >= 0, np.stack([contexts // span, inside]), np.array([[-1], [0]]))


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, how often each occurs, and where each given key is among them."""
    files, inside = keys
    bits = int(inside.max(initial=0)).bit_length()
    if bits + int(files.max(initial=0) + 1).bit_length() < 64:
        # Small enough to be sorted as one number, which takes a fraction of the time.
        whole = (files + 1) << bits | inside
        order = np.argsort(whole)
        whole = whole[order]
        new = np.diff(whole, prepend=-1) != 0
        first = np.flatnonzero(new)
        distinct = np.stack([(whole[first] >> bits) - 1, whole[first] & ((1 << bits) - 1)])
    else:
        order = np.lexsort((inside, files))
        ordered = keys[:, order]
        new = np.append(True, (ordered[:, 1:] != ordered[:, :-1]).any(axis=0))
        first = np.flatnonzero(new)
        distinct = ordered[:, first]
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return distinct, np.diff(np.append(first, len(order))), inverse


def ranked(vocabulary: Vocabulary, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks of an end and all tokens, the tokens' counts, and whether each token starts a text."""
    tokens, inverse = np.unique(np.append(END, with_ends(words)), return_inverse=True)
    ranks, counts = vocabulary.look_up(tokens)
    return ranks[inverse], counts[inverse[1:]], (tokens == END)[inverse[:-1]]


def longer(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Contexts of one word more: the place where the token before was found; none at the start of a text."""
    return np.where(starts, -1, np.append(-1, places[:-1]))


def count_successors(model: Model, span: int):
    """Counts of the keys of the model's next level, in compressed parts for files of `span` contexts."""

    def keys_of(words: Words) -> np.ndarray:
        ranks, _, starts = ranked(model.vocabulary, words)
        contexts = ranks[:-1]
        for level in model.levels:
            contexts = longer(level.look_up(level.keys(contexts, ranks[1:]))[0], starts)
        keys = successor_keys(contexts, ranks[1:], span, model.vocabulary.words + 1)
        return keys[:, keys[0] >= 0]

    def parts(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n, _ = distinct_keys(np.concatenate(held, axis=1))
        shards, firsts = np.unique(keys[0], return_index=True)
        ends = np.append(firsts[1:], len(n))
        return pa.RecordBatch.from_pydict({
            "shard": shards, "size": ends - firsts,
            "keys": pa.array([pressed(np.diff(keys[1, a:b], prepend=0)) for a, b in zip(firsts, ends)], pa.binary()),
            "counts": pa.array([pressed(n[a:b]) for a, b in zip(firsts, ends)], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for words in texts_of(batches):
            held.append(keys_of(words))
            size += held[-1].shape[1]
            if size >= COMBINED:
                yield parts(held)
                held, size = [], 0
        if size:
            yield parts(held)

    return count


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, sorted, with the sums of their counts."""
    keys, n = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new], np.add.reduceat(n, new)


def learn_vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    counted = texts.mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // (64 * SHARD_ROWS)).bit_length())

    def build(rows: pa.Table) -> pa.Table:
        words, counts = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        order = np.argsort(words)
        counts = counts[order]
        path = save(folder, sequence_arrays(EliasFano.encode(words[order])) | {"counts": counts.astype(np.min_scalar_type(counts.max()))})
        return pa.table({"shard": rows["shard"][:1], "path": [path], "n": [len(words)], "tokens": [int(counts.sum())]})

    files = {r.shard: r for r in counted.withColumn("shard", F.shiftrightunsigned("key", 64 - bits)).groupBy("shard").applyInArrow(build, FILES).collect()}
    sizes = [files[i].n if i in files else 0 for i in range(1 << bits)]
    return Vocabulary(bits, tuple(files[i].path if i in files else None for i in range(1 << bits)), tuple(np.append(0, np.cumsum(sizes))[:-1].tolist()),
                      sum(sizes), sum(r.tokens for r in files.values()))


def with_next_level(texts: DataFrame, model: Model, folder: str) -> Model:
    """The model with one level more, of all successors in the texts."""
    words, contexts = model.vocabulary.words + 1, model.levels[-1].size if model.levels else model.vocabulary.words
    shards = 1 + model.vocabulary.tokens // (2 * SHARD_ROWS)
    span = max(1, -(-contexts // shards))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                parts.append((np.cumsum(unpressed(row["keys"], row["size"])), unpressed(row["counts"], row["size"])))
                size += row["size"]
                if size > COMBINED + 2 * len(parts[0][0]):
                    parts = [summed(parts)]
                    size = len(parts[0][0])
        keys, n = summed(parts)
        context = keys // words
        own = coded((n - DISCOUNT) / np.bincount(context, n, span)[context])
        left = coded(1 - np.bincount(context, decoded(own), span))
        path = save(folder, sequence_arrays(EliasFano.encode(keys.view(np.uint64))) | {"own": own, "left": left})
        yield pa.RecordBatch.from_pydict({"shard": [row["shard"]], "path": [path], "n": [len(keys)], "tokens": [int(n.sum())]})

    counted = texts.mapInArrow(count_successors(model, span), PARTS)
    files = {r.shard: r for r in counted.groupBy("shard").applyInArrow(build, FILES).collect()}
    sizes = [files[i].n if i in files else 0 for i in range(shards)]
    level = Level(words, span, tuple(files[i].path if i in files else None for i in range(shards)),
                  tuple(np.append(0, np.cumsum(sizes))[:-1].tolist()), sum(sizes))
    return Model(model.vocabulary, (*model.levels, level))


def learn_model(texts: DataFrame) -> Model:
    """Learn from all texts (column text, not null)."""
    folder = work_dir(texts.sparkSession, "ngram-model")
    model = Model(learn_vocabulary(texts, folder), ())
    for _ in range(LONGEST_CONTEXT):
        model = with_next_level(texts, model, folder)
    return model


def score(model: Model):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = model.vocabulary.tokens + model.vocabulary.words + 1
        for batch in batches:
            for first, texts in slices(batch["text"], LOOKED_UP_BYTES):
                words = split_words(texts)
                ranks, counts, begins = ranked(model.vocabulary, words)
                base = (counts + 1) / total
                chance, contexts = base, ranks[:-1]
                for level in model.levels:
                    places, own, left = level.look_up(level.keys(contexts, ranks[1:]))
                    chance, contexts = own + left * chance, longer(places, begins)
                starts = np.cumsum(words.counts + 1) - words.counts - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)), "held_out": batch["held_out"].slice(first, len(texts)),
                    "n_tokens": words.counts + 1, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                    "train_tokens": np.full(len(texts), model.vocabulary.tokens), "base_score": np.add.reduceat(np.log10(base), starts),
                    "score": np.add.reduceat(np.log10(chance), starts)})

    return judge


def score_documents(docs: DataFrame) -> DataFrame:
    """The log10 probability of every document under a model learned from six sevenths of them.

    Reads doc_id and text.  Documents whose CRC-32 id remainder modulo 7 is 2
    are held out of training.  Returns doc_id, held_out, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, base_score (by word
    counts alone) and score.  Null and empty texts are one end; repeated rows
    count and are scored each; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(id_remainder(F.col("doc_id"), 7) == 2, F.lit(False)).alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score(learn_model(texts.where("not held_out").select("text"))), RESULT)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model of their own corpus."""
    return score_documents(table(spark, tables_dir, "documents"))
