"""Turn raw documents into packed training sequences, one stage after another.

Every stage reads all that its predecessor kept.  All but the last return the
columns of the documents table; the last returns the place of every piece of
every remaining document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldgrade.llm.decontaminate import without_leaks
from foldgrade.llm.documents import table
from foldgrade.llm.exact import without_exact_duplicates
from foldgrade.llm.languages import in_known_language
from foldgrade.llm.near import without_near_duplicates
from foldgrade.llm.packing import default_tokenizer, pack_documents
from foldgrade.session import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    return in_known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark items", benchmark_items),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each stage's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
