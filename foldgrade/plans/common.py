"""Shared building blocks of the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import catalog as cat
from foldgrade.operators import keys as K
from foldgrade.operators import reports as R
from foldgrade.operators import structures as S
from foldgrade.session import stored
from foldgrade.sources.tables import read_table


def model_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.parse_candidate_keys(read_table(spark, tables_dir, "model_keys"))


def native_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.parse_native_keys(read_table(spark, tables_dir, "native_keys"))


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scored_reports(read_table(spark, tables_dir, "gdt_reports"))


def listed_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct structure paths named by an accepted model or native key."""
    m = model_keys(spark, tables_dir).select(F.col("stripped_key").alias("path"))
    n = native_keys(spark, tables_dir).select(F.col("stripped_key").alias("path"))
    return m.unionByName(n).distinct()


def accepted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model_keys(spark, tables_dir).select("stripped_key", F.lit("model").alias("kind"))
    n = native_keys(spark, tables_dir).select("stripped_key", F.lit("native").alias("kind"))
    return m.unionByName(n)


def residues(spark: SparkSession, tables_dir: str, paths: DataFrame) -> DataFrame:
    """Residue arrays of the structure files in ``paths`` that have at least one residue."""
    return S.residue_arrays(read_table(spark, tables_dir, "structure_lines"), paths).where(F.size("residues") > 0)


def listed_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residue arrays of listed files with at least one residue."""
    return residues(spark, tables_dir, listed_paths(spark, tables_dir))


def paths_with_residues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.paths_with_residues(read_table(spark, tables_dir, "structure_lines"))


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.pair_keys_with_scores(model_keys(spark, tables_dir), scores(spark, tables_dir))


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_rows(pairs(spark, tables_dir), native_keys(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with its maps.

    Residues are needed twice, to count duplicate ids and to compute maps, so
    they are stored once instead of reading all structure lines again."""
    usable = stored(listed_residues(spark, tables_dir), "residues")
    return cat.build_catalog(catalog_rows(spark, tables_dir), usable)


def narrow_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows without maps: path, ids, source, score and is_native.

    Score, label and id jobs start here: they read the structure lines once and
    gather no residues.  Each path occurs once among those with residues, so an
    inner join keeps the rows as they are; a semi-join would be planned, and its
    lines read, for models and natives apart.
    """
    return catalog_rows(spark, tables_dir).join(paths_with_residues(spark, tables_dir), "path")
