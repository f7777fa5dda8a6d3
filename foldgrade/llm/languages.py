"""Language identification of documents that may mix languages.

Each language has a smoothed model of hashed byte trigrams, learned from
labelled documents.  A document is a mixture: each run of a few words is
written in one language, with the likelihood its trigrams have there, and
expectation-maximisation estimates how much of the document each language
fills.  Sets of one, two, ... languages are compared by likelihood less a
penalty for every language, so a second language must earn its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import id_remainder, table
from foldgrade.llm.words import joined_bytes, lower_ascii, slices

BUCKETS = 1 << 16
UNIT_WORDS = 8
ROUNDS = 8
PENALTY = 8.0
SCORED_CELLS = 1 << 23
UNKNOWN = "und"
RESULT = "doc_id long, held_out boolean, lang_pred string, score double, languages array<string>, shares array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every trigram bucket in every language."""

    names: list[str]
    log_p: np.ndarray


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte; the last two bytes have none."""
    wide = data.astype(np.uint32)
    wide[data < 33] = 32
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for first, texts in slices(batch["text"]):
            labels = batch["lang"].slice(first, len(texts)).dictionary_encode()
            data, starts = joined_bytes(texts)
            if len(data) < 3:
                continue
            code = trigram_buckets(lower_ascii(data))
            which = np.repeat(labels.indices.to_numpy(), np.diff(starts))[:-2]
            names = labels.dictionary.to_pylist()
            found = np.bincount(which * np.int64(BUCKETS) + code, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names, found):
                counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "bucket": at.astype(np.int32), "n": row[at].astype(np.int64)})


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang; rows without either are passed over.

    The model's size depends on the number of languages alone: 256 KB for each."""
    counted = (labelled.where("text is not null and lang is not null").select("text", "lang")
               .mapInArrow(count_trigrams, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    found = counted.toPandas()
    names = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(names)), 0.5)
    np.add.at(counts, (found["bucket"].to_numpy(), np.searchsorted(names, found["lang"])), found["n"].to_numpy())
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def unit_likelihoods(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each run of words in each language, and the text each run belongs to."""
    data, starts = joined_bytes(texts)
    data = lower_ascii(data)
    gap = (data == 32) | ((data - np.uint8(9)) <= 4)
    word = np.cumsum(np.diff(gap.view(np.int8), append=np.int8(1)) == -1)[:-1]
    word = np.append(0, word)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    first = word[starts[:-1]]
    unit = (word - np.repeat(first, np.diff(starts))) // UNIT_WORDS
    new = np.flatnonzero((np.diff(unit, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    code = np.append(trigram_buckets(data), [0, 0]) if len(data) > 2 else np.zeros(len(data), np.int64)
    # Some million scores at a time, so that memory does not grow with text length times languages.
    likelihoods, ends, done = np.empty((len(new), len(model.names))), np.append(new[1:], len(data)), 0
    while done < len(new):
        start = new[done]
        more = max(done + 1, int(np.searchsorted(ends, start + SCORED_CELLS // len(model.names), "right")))
        scores = model.log_p[code[start:ends[more - 1]]]
        scores[max(0, len(data) - 2 - start):] = 0
        likelihoods[done:more] = np.add.reduceat(scores, new[done:more] - start, axis=0)
        done = more
    return likelihoods, text[new]


def fitted(relative: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of each column's language in each text, and how well these shares fit the text."""
    first = np.searchsorted(text, np.arange(texts))
    units = np.diff(np.append(first, len(text)))[:, None]
    shares = np.full((texts, relative.shape[1]), 1 / relative.shape[1])
    for _ in range(ROUNDS):
        joint = relative * shares[text]
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        shares = np.add.reduceat(joint, first, axis=0) / units
    return shares, np.add.reduceat(np.log(np.maximum((relative * shares[text]).sum(axis=1), 1e-300)), first)


def mixtures(likelihoods: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Share of each language in each text, zero outside the chosen set."""
    relative = np.exp(np.maximum(likelihoods - likelihoods.max(axis=1, keepdims=True), -200))
    languages = likelihoods.shape[1]
    order = np.argsort(-fitted(relative, text, texts)[0], axis=1, kind="stable")
    relative = np.take_along_axis(relative, order[text], axis=1)
    best_score, best = np.full(texts, -np.inf), np.zeros((texts, languages))
    for size in range(1, languages + 1):
        # No fit exceeds 0, so a text is settled once the penalty alone is worse than its best score.
        unsettled = best_score < -PENALTY * size
        rows = np.flatnonzero(unsettled)
        if not len(rows):
            break
        units = unsettled[text]
        shares, fit = fitted(relative[units, :size], (np.cumsum(unsettled) - 1)[text[units]], len(rows))
        better = fit - PENALTY * size > best_score[rows]
        rows = rows[better]
        best_score[rows] = fit[better] - PENALTY * size
        best[rows[:, None], order[rows, :size]] = shares[better]
    return best


def has_letter(texts: pa.Array) -> np.ndarray:
    data, starts = joined_bytes(texts)
    plain = np.add.reduceat((lower_ascii(data) - np.uint8(97)) < 26, starts[:-1]) > 0
    for i in np.flatnonzero(~plain):
        plain[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return plain


def language_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Share of each language in each text; all zero where no language can be told."""
    if not model.names:
        return np.zeros((len(texts), 1))
    return mixtures(*unit_likelihoods(texts, model), len(texts)) * has_letter(texts)[:, None]


def identify(model: LanguageModel):
    names = np.array([*model.names, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                shares = language_shares(texts, model)
                order = np.argsort(-shares, axis=1, kind="stable")
                sorted_shares = np.take_along_axis(shares, order, axis=1)
                used = sorted_shares > 0
                offsets = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "held_out": batch["held_out"].slice(first, len(texts)),
                    "lang_pred": names[np.where(used[:, 0], order[:, 0], len(names) - 1)],
                    "score": np.clip(sorted_shares[:, 0], 0, 1),
                    "languages": pa.ListArray.from_arrays(offsets, pa.array(names[order[used]], pa.string())),
                    "shares": pa.ListArray.from_arrays(offsets, sorted_shares[used]),
                })

    return predict


def identify_languages(docs: DataFrame) -> DataFrame:
    """The main language of every document, and the languages it mixes.

    Reads doc_id, text and lang.  A document whose CRC-32 id remainder modulo
    4 is 2 is held out: its label is never learned from.  Returns doc_id,
    held_out, lang_pred, score (the main language's share), languages and
    shares.  A null text, a text without letters, or a corpus without labels
    gives `und` with score 0.  Repeated rows are judged one by one."""
    remainder = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~remainder))
    return docs.select(F.col("doc_id").cast("long"), remainder.alias("held_out"), F.col("text")).mapInArrow(identify(model), RESULT)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents in which a language is recognised, with all their columns."""
    model = learn_languages(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                yield batch.slice(first, len(texts)).filter(pa.array(language_shares(texts, model).max(axis=1) > 0))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return identify_languages(table(spark, tables_dir, "documents"))
