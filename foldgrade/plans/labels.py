"""Jobs that split and label catalog rows and summarize their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import labels as L
from foldgrade.plans import catalog as catalog_sql
from foldgrade.plans import common


def narrow_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows without their maps; no map is computed."""
    return common.narrow_catalog(spark, tables_dir)


def target_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training / test split of each distinct catalog id by its target pattern."""
    return (narrow_catalog(spark, tables_dir).select("candidate_id", "is_native").distinct()
            .withColumn("split", L.split_of(F.col("candidate_id"))))


def _labelled(spark: SparkSession, tables_dir: str, higher_is_better: bool) -> DataFrame:
    return narrow_catalog(spark, tables_dir).select(
        "candidate_id", "is_native", "score",
        L.quality_label(F.col("score"), higher_is_better).alias("label"))


def quality_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four quality labels, inverted: lower GDT_TS gets a higher label."""
    return _labelled(spark, tables_dir, higher_is_better=False)


def quality_bucket_higher_is_better(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels with the inversion undone: higher GDT_TS gets a higher label."""
    return _labelled(spark, tables_dir, higher_is_better=True)


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows, distinct ids and natives per (split, label)."""
    return L.label_balance(narrow_catalog(spark, tables_dir))


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrow_catalog(spark, tables_dir).where(~F.col("is_native"))


def score_histogram_casp8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """casp8 model rows per GDT_TS rounded half to even."""
    return L.score_histogram(_models(spark, tables_dir).where(F.col("candidate_source") == "casp8"))


def score_histogram_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows per (source, GDT_TS rounded half to even)."""
    return L.score_histogram(_models(spark, tables_dir), by=["candidate_source"])


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate GDT_TS quartiles per source, without a full sort."""
    return L.score_quantiles(_models(spark, tables_dir))


# DuckDB SQL stating the expected splits, labels and score summaries over the catalog.
SPLIT_SQL = ("CASE WHEN candidate_id LIKE 'T038' OR candidate_id LIKE 'T039%' OR candidate_id LIKE 'T040%' "
              "OR candidate_id LIKE 'T041%' OR candidate_id LIKE 'T042%' OR candidate_id LIKE 'T043%' "
              "OR candidate_id LIKE 'T044%' OR candidate_id LIKE 'T046%' OR candidate_id LIKE 'T047%' "
              "OR candidate_id LIKE 'T048%' OR candidate_id LIKE 'T049%' OR candidate_id LIKE 'T050%' "
              "OR candidate_id LIKE 'T051%' OR candidate_id LIKE 'T055%' OR candidate_id LIKE 'T056%' "
              "OR candidate_id LIKE 'T057%' OR candidate_id LIKE 'T058%' THEN 'train' "
              "WHEN candidate_id LIKE 'T095%' THEN 'test' END")
LABEL_SQL = ("CAST(CASE WHEN isnan(score) THEN NULL "
              "WHEN score > -0.1 AND score <= 25 THEN 4 WHEN score > 25 AND score <= 50 THEN 3 "
              "WHEN score > 50 AND score <= 75 THEN 2 WHEN score > 75 AND score <= 100 THEN 1 END AS INT)")

TARGET_SPLIT_SQL = catalog_sql.STRUCTURE_CTES + f"""
SELECT DISTINCT candidate_id, is_native, {SPLIT_SQL} AS split FROM catalog
"""

QUALITY_BUCKET_SQL = catalog_sql.STRUCTURE_CTES + f"""
SELECT candidate_id, is_native, score, {LABEL_SQL} AS label FROM catalog
"""

QUALITY_BUCKET_HIGHER_IS_BETTER_SQL = catalog_sql.STRUCTURE_CTES + f"""
SELECT candidate_id, is_native, score, CAST(5 - {LABEL_SQL} AS INT) AS label FROM catalog
"""

LABEL_BALANCE_SQL = catalog_sql.STRUCTURE_CTES + f"""
, labelled AS (SELECT candidate_id, is_native, {SPLIT_SQL} AS split, {LABEL_SQL} AS label FROM catalog)
SELECT split, label, count(*) AS rows, count(DISTINCT candidate_id) AS candidates,
       CAST(sum(CAST(is_native AS INT)) AS BIGINT) AS natives
FROM labelled WHERE split IS NOT NULL AND label IS NOT NULL GROUP BY split, label
"""

SCORE_HISTOGRAM_CASP8_SQL = catalog_sql.STRUCTURE_CTES + """
SELECT round_even(score, 0) AS score, count(*) AS count FROM catalog
WHERE NOT is_native AND candidate_source = 'casp8' AND score IS NOT NULL AND NOT isnan(score)
GROUP BY round_even(score, 0)
"""

SCORE_HISTOGRAM_BY_ROUND_SQL = catalog_sql.STRUCTURE_CTES + """
SELECT candidate_source, round_even(score, 0) AS score, count(*) AS count FROM catalog
WHERE NOT is_native AND score IS NOT NULL AND NOT isnan(score)
GROUP BY candidate_source, round_even(score, 0)
"""
