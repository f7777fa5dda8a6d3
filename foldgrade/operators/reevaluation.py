"""One current row per candidate, and groups ranked by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE = ["candidate_id", "protein_id", "candidate_source", "score", "is_native", "report_path", "modified", "stripped_key"]


def evaluated_rows(keys: DataFrame, scores: DataFrame) -> DataFrame:
    """Every (manifest line, scored report) pair of a model as a candidate row."""
    s = scores.select(F.col("report_round").alias("list_round"), "candidate_id", "score", F.col("path").alias("report_path"), "modified")
    return keys.join(s, ["list_round", "candidate_id"]).withColumn("is_native", F.lit(False)).select(*CANDIDATE)


def native_rows(natives: DataFrame) -> DataFrame:
    missing = {"protein_id": "string", "report_path": "string", "modified": "timestamp"}
    return natives.withColumns({name: F.lit(None).cast(kind) for name, kind in missing.items()} | {"is_native": F.lit(True)}).select(*CANDIDATE)


def newest(rows: DataFrame) -> DataFrame:
    """The current row of each candidate_id: with a number for a score, if any has one, and then the latest.

    Ties go to the greater report path, key and score; null is the lowest.  A maximum
    is merged before the shuffle and has no order, so reports may come in any order and twice."""
    order = ["modified", "report_path", "stripped_key", "score"]
    best = F.max(F.struct((~F.isnan("score")).alias("is_number"), *order, *(name for name in CANDIDATE[1:] if name not in order)))
    return rows.groupBy("candidate_id").agg(best.alias("best")).select("candidate_id", *(f"best.{name}" for name in CANDIDATE[1:]))


def rank_groups(candidates: DataFrame) -> DataFrame:
    """Prediction groups of each round by how far their first models lie above the mean of their targets.

    A model's z is its distance from its target's mean score in standard deviations;
    a group's total is the sum of those above 0."""
    target = ["candidate_source", "protein_id"]
    rest = F.expr("substring(candidate_id, length(protein_id) + 1)")
    first = (candidates.where("score between 0 and 100").where(F.col("candidate_id").startswith(F.col("protein_id")) & rest.rlike("\\ATS[0-9]+_1\\z"))
             .select(*target, "score", F.regexp_extract(rest, "[0-9]+", 0).alias("group_id")))
    spread = first.groupBy(*target).agg(F.mean("score").alias("mean"), F.when(F.min("score") < F.max("score"), F.stddev_pop("score")).alias("spread"))
    z = F.coalesce((F.col("score") - F.col("mean")) / F.col("spread"), F.lit(0.0))
    groups = (first.join(spread, target).groupBy("candidate_source", "group_id")
              .agg(F.count("*").alias("targets"), F.mean("score").alias("mean_score"), F.round(F.sum(F.greatest(z, F.lit(0.0))), 6).alias("total_z")))
    return groups.withColumn("rank", F.rank().over(Window.partitionBy("candidate_source").orderBy(F.desc("total_z"))))
