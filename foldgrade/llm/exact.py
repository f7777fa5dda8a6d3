"""Exact de-duplication that stays even when a few texts fill much of the corpus.

Texts are compared by the SHA-256 of their lower-cased (A-Z only) form.  A
Misra-Gries summary of every partition finds the digests that may be frequent;
an exact count confirms them, and the confirmed few are broadcast, so their
copies are decided where they lie.  Only the remaining digests are shuffled,
and none of their groups is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldgrade.llm.documents import keep_listed, lower_ascii, table
from foldgrade.session import stored

HEAVY_SHARE = 1 / 1024


def misra_gries(counters: int):
    """Summary of a partition's digests: at most `counters` of them with a lower bound of their count,
    each too low by at most rows / counters."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            total = total.add(batch["digest"].value_counts(), fill_value=0).astype("int64")
            if len(total) > counters:
                cut = total.nlargest(counters + 1).iloc[-1]
                total = total[total > cut] - cut
        yield pd.DataFrame({"digest": total.index.astype(object), "seen": total.to_numpy("int64")})

    return summarise


def frequent_digests(digests: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(digest, keep_id, group_size) of every digest on at least `share` of the rows: 2 / share rows at most."""
    rows = digests.count()
    candidates = (digests.select("digest").mapInPandas(misra_gries(int(2 / share)), "digest binary, seen long")
                  .groupBy("digest").agg(F.sum("seen").alias("seen"))
                  .where(F.col("seen") >= max(1, rows * share / 2)).select("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where(F.col("group_size") >= rows * share))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: which row of its equal texts stays, and how many texts are equal.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  The largest id
    stays.  Null and empty texts are equal to each other.  Rows that repeat an
    id share its decision; a row without an id stays only if no equal text has
    one.  Other columns are ignored; an empty table gives an empty result."""
    digests = stored(docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(lower_ascii(F.col(text)), 256)).alias("digest")),
                     "digests")
    heavy = stored(frequent_digests(digests), "frequent-digests")
    group = Window.partitionBy("digest")
    light = (digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
             .withColumns({"keep_id": F.max("doc_id").over(group), "group_size": F.count("*").over(group)}))
    every = light.unionByName(digests.join(F.broadcast(heavy), "digest"))
    return every.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns."""
    return keep_listed(docs, exact_duplicates(docs).where("kept").select("doc_id"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide for every document whether an equal text replaces it."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
