"""Helpers that several document jobs share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Text with only A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo `modulus`: a split that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def keep_listed(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Rows of `docs` whose id is in the one column of `ids`; a null id equals a null id."""
    listed = ids.toDF("listed_id")
    return docs.join(listed, docs[doc_id].eqNullSafe(listed["listed_id"]), "left_semi")


def drawn_by_hash(hashed: Column, wanted: int, rows: int) -> Column:
    """Whether a row belongs to a sample of about `wanted` of `rows` rows with distinct 64-bit hashes; all, if there are fewer."""
    return F.shiftrightunsigned(hashed, 11) < min(1.0, wanted / max(1, rows)) * 2.0 ** 53
