"""Manifest key parsing and key quarantine.

A model key names ``<a>/<b>/<round>/<target>/<model_id>`` and a native key
``<a>/<b>/<round>/<target>.pdb``.  Keys are stripped of surrounding spaces,
tabs, CR and LF; only keys with the exact segment count and a non-empty last
segment are accepted.  Everything else goes to the rejects with a reason, so
accepted plus rejected rows always equal the manifest's line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.text import segments, strip_key

MODEL_SEGMENTS = 5
NATIVE_SEGMENTS = 4
NATIVE_SCORE = 100.0


def _with_key_parts(df: DataFrame, expected: int) -> DataFrame:
    stripped = strip_key(F.col("key"))
    parts = segments(stripped)
    reason = (F.when(F.size(parts) != expected, F.lit("segments"))
              .when(F.element_at(parts, -1) == "", F.lit("empty_id")))
    return df.withColumns({"stripped_key": stripped, "_parts": parts, "reason": reason})


def parse_candidate_keys(model_keys: DataFrame) -> DataFrame:
    """Accepted model keys: round of the list, stripped key, source, target, id."""
    df = _with_key_parts(model_keys, MODEL_SEGMENTS).where(F.col("reason").isNull())
    p = F.col("_parts")
    return df.select(
        "list_round",
        "stripped_key",
        F.element_at(p, 3).alias("candidate_source"),
        F.element_at(p, 4).alias("protein_id"),
        F.element_at(p, 5).alias("candidate_id"),
    )


def parse_native_keys(native_keys: DataFrame) -> DataFrame:
    """Accepted native keys: id (file name with extension), source, score 100."""
    df = _with_key_parts(native_keys, NATIVE_SEGMENTS).where(F.col("reason").isNull())
    p = F.col("_parts")
    return df.select(
        "stripped_key",
        F.element_at(p, 4).alias("candidate_id"),
        F.element_at(p, 3).alias("candidate_source"),
        F.lit(NATIVE_SCORE).alias("score"),
    )


def reject_keys(model_keys: DataFrame, native_keys: DataFrame) -> DataFrame:
    """Lines the key parsers refuse, with reason 'segments' or 'empty_id'."""
    models = (_with_key_parts(model_keys, MODEL_SEGMENTS).where(F.col("reason").isNotNull())
              .select(F.lit("model_keys").alias("source_table"), "list_round", "key", "reason"))
    natives = (_with_key_parts(native_keys, NATIVE_SEGMENTS).where(F.col("reason").isNotNull())
               .select(F.lit("native_keys").alias("source_table"),
                       F.lit(None).cast("string").alias("list_round"), "key", "reason"))
    return models.unionByName(natives)
