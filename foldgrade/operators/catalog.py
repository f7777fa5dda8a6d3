"""Pairing manifest lines with scores, building the catalog, accounting.

The catalog holds one row per (accepted model line, scored report) pair of the
same round and candidate id whose structure has residues, plus one row per
accepted native line with residues.  Maps are computed last, after every
filter and join, from the residue arrays (never shuffled as n x n matrices).

Counting jobs (quality counts, reconciliation) never materialize pairs: each
side is first reduced to counts per (round, candidate_id), and the pair count
of a key is the product of its two counts.  A key repeated on both sides
therefore costs one row, not the product of its repeats.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.operators.maps import default_weight, with_contact_map

# Load unit of native rows; model rows are loaded per manifest round.
NATIVES_UNIT = "natives"

CATALOG_COLUMNS = ["candidate_id", "protein_id", "candidate_source", "score", "n",
                   "contact_map", "is_native", "dup_id"]


def pair_keys_with_scores(keys: DataFrame, scores: DataFrame) -> DataFrame:
    """Every (key line, scored report) pair with equal round and candidate id."""
    k = keys.select("list_round", "candidate_id", "protein_id", "candidate_source", "stripped_key")
    s = scores.select(F.col("report_round").alias("list_round"), "candidate_id", "score", "path")
    return k.join(s, ["list_round", "candidate_id"], "inner")


def catalog_rows(pairs: DataFrame, natives: DataFrame) -> DataFrame:
    """Narrow catalog rows before structures: path, ids, source, score, is_native."""
    models = pairs.select(
        F.col("stripped_key").alias("path"), "candidate_id", "protein_id", "candidate_source",
        "score", F.lit(False).alias("is_native"), F.col("list_round").alias("load_unit"))
    nats = natives.select(
        F.col("stripped_key").alias("path"), "candidate_id",
        F.lit(None).cast("string").alias("protein_id"), "candidate_source", "score",
        F.lit(True).alias("is_native"), F.lit(NATIVES_UNIT).alias("load_unit"))
    return models.unionByName(nats)


def flag_duplicates(rows: DataFrame, usable: DataFrame) -> DataFrame:
    """Narrow rows whose structure has residues, with ``dup_id``.

    Ids are counted with a partial aggregation and joined back, so a hot id
    is split by the skew-join handling instead of landing in one window task.
    """
    kept = rows.join(usable.select("path"), "path", "left_semi")
    counts = kept.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (kept.join(counts, "candidate_id", "inner")
            .withColumn("dup_id", F.col("_rows") > 1).drop("_rows"))


def attach_maps(flagged: DataFrame, usable: DataFrame,
                weight: Callable[[Column], Column] = default_weight,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Join residues by path and compute each row's map, the last step before output."""
    return (flagged.join(usable, "path", "inner")
            .transform(lambda df: with_contact_map(df, "residues", weight))
            .select(*CATALOG_COLUMNS, *extra))


def build_catalog(rows: DataFrame, residues: DataFrame,
                  weight: Callable[[Column], Column] = default_weight) -> DataFrame:
    """Attach maps to narrow rows whose structure has residues; flag duplicate ids.

    ``residues`` is the per-path residue array table.  Duplicate ids are
    counted on the narrow rows (no maps), the maps are computed after the
    last join.
    """
    usable = residues.where(F.size("residues") > 0)
    return attach_maps(flag_duplicates(rows, usable), usable, weight)


def duplicate_ids(catalog: DataFrame) -> DataFrame:
    """Candidate ids on more than one catalog row, with score and source variety."""
    return (catalog.groupBy("candidate_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("score").alias("distinct_scores"),
                 F.array_sort(F.collect_set("candidate_source")).alias("sources"))
            .where(F.col("rows") > 1))


def key_counts(keys: DataFrame, *extra: str) -> DataFrame:
    return (keys.groupBy(F.col("list_round").alias("round"), "candidate_id", *extra)
            .agg(F.count(F.lit(1)).alias("key_rows")))


def score_counts(scores: DataFrame, *extra: str) -> DataFrame:
    return (scores.groupBy(F.col("report_round").alias("round"), "candidate_id", *extra)
            .agg(F.count(F.lit(1)).alias("report_rows")))


def unmatched(keys: DataFrame, scores: DataFrame) -> DataFrame:
    """Accepted lines without a scored report and scored reports without a line."""
    k = keys.select(F.col("list_round").alias("round"), "candidate_id",
                    F.col("stripped_key").alias("detail")).distinct()
    s = scores.select(F.col("report_round").alias("round"), "candidate_id",
                      F.col("path").alias("detail")).distinct()
    k_ids = k.select("round", "candidate_id").distinct()
    s_ids = s.select("round", "candidate_id").distinct()
    models = k.join(s_ids, ["round", "candidate_id"], "left_anti").withColumn("side", F.lit("model"))
    reports = s.join(k_ids, ["round", "candidate_id"], "left_anti").withColumn("side", F.lit("report"))
    return models.unionByName(reports).select("side", "round", "candidate_id", "detail")
