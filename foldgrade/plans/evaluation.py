"""Jobs that judge models: against experimental structures, against each other, and by their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import consensus as C
from foldgrade.operators import evaluation as E
from foldgrade.plans import common
from foldgrade.session import stored
from foldgrade.sources.tables import read_table


def models_with_natives(spark: SparkSession, tables_dir: str) -> DataFrame:
    residues = stored(common.listed_residues(spark, tables_dir), "residues")
    return E.with_natives(common.model_keys(spark, tables_dir), common.native_keys(spark, tables_dir), residues)


def score_models_against_natives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDT_TS of every listed model against its target's experimental structure, reported or not."""
    return E.score_against_natives(models_with_natives(spark, tables_dir))


def score_residues_locally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each residue's surroundings in a model match the experimental structure."""
    return E.score_residues(models_with_natives(spark, tables_dir))


def models_with_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed model with two residues at least: path, candidate_id, target and residues."""
    keys = (common.model_keys(spark, tables_dir)
            .select(F.col("stripped_key").alias("path"), "candidate_id", "candidate_source", "protein_id").distinct())
    return keys.join(common.residues(spark, tables_dir, keys.select("path")).where(F.size("residues") >= 2), "path")


def consensus_model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each target's models by their agreement with the average contact map of all of them."""
    return C.rank_by_consensus(models_with_residues(spark, tables_dir))


def model_selection_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDT_TS points lost per target by taking the best model of the consensus ranking."""
    true = score_models_against_natives(spark, tables_dir).groupBy("path").agg(F.max("gdt_ts").alias("score"))
    ranked = consensus_model_ranking(spark, tables_dir).join(true, "path")
    return (ranked.groupBy(*C.TARGET)
            .agg(F.count("*").alias("models"), F.min_by("candidate_id", "rank").alias("picked_id"), F.min_by("score", "rank").alias("picked_score"),
                 F.max("score").alias("best_score"), F.mean("score").alias("mean_score"))
            .withColumn("loss", F.col("best_score") - F.col("picked_score")))


def residue_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of each target that models get wrong, from the distances that reports list."""
    return E.residue_errors(read_table(spark, tables_dir, "gdt_reports"))


def shortlist_distinct_models(spark: SparkSession, tables_dir: str, k: int = 5, least_difference: float = 0.5) -> DataFrame:
    """For each target, the few most promising models that really differ."""
    models = stored(models_with_residues(spark, tables_dir), "models")
    return C.shortlist(C.rank_by_consensus(models), models.select("path", "residues"), k, least_difference)
