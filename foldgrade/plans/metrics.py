"""Metric and lookup jobs over graded test candidates.

The stand-in prediction table is built from the exported test-split images:
its labels come from the folders, and its predictions follow a fixed rule, so
the metrics have exact expected values without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import lookup as LK
from foldgrade.operators import metrics as MT
from foldgrade.operators.labels import split_of
from foldgrade.plans import catalog as catalog_sql
from foldgrade.plans import common, images
from foldgrade.plans import labels as labels_sql


def stand_in_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split files; prediction = label, except ids ending '_5' get (label mod 4) + 1."""
    files = images.exported_files(spark, tables_dir).where(F.col("split") == "test")
    wrong = F.col("candidate_id").endswith("_5")
    return files.select("candidate_id", "label",
                        F.when(wrong, F.col("label") % 4 + 1).otherwise(F.col("label"))
                        .cast("int").alias("prediction"))


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split files with prediction equal to the label, as the scoring job stored them."""
    files = images.exported_files(spark, tables_dir).where(F.col("split") == "test")
    return files.select("candidate_id", F.col("label").alias("prediction"), "label")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in predictions per (label, prediction)."""
    return MT.confusion(stand_in_predictions(spark, tables_dir))


def label_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label rates, precision, recall and F-measure of the stand-in predictions."""
    return MT.per_label(stand_in_predictions(spark, tables_dir)).drop("_total")


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted metrics of the stand-in predictions."""
    return MT.weighted(stand_in_predictions(spark, tables_dir))


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stand-in predictions equal to their label."""
    return MT.accuracy(stand_in_predictions(spark, tables_dir))


def lookup_candidates_by_target(spark: SparkSession, tables_dir: str,
                                target: str = "T0955", quality_class: int = 4) -> DataFrame:
    """Predicted candidates of one target (literal, case-insensitive prefix) in one class."""
    return LK.lookup(stored_predictions(spark, tables_dir), target, quality_class)


def candidate_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (test-split target, class 1..4) lookup answered in one join."""
    models = common.narrow_catalog(spark, tables_dir).where(~F.col("is_native"))
    targets = (models.where(split_of(F.col("candidate_id")) == "test")
               .select(F.col("protein_id").alias("target")).distinct())
    requests = targets.select("target", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("class"))
    return LK.lookup_batch(stored_predictions(spark, tables_dir), requests)


# DuckDB SQL stating the expected results: the exported test files are the
# catalog rows with a split, a label and a usable name, one per (split, label, id).
EXPORTED_CTES = catalog_sql.STRUCTURE_CTES + """
, labelled AS (
  SELECT r.path, r.candidate_id, """ + labels_sql.SPLIT_SQL + """ AS split, """ + labels_sql.LABEL_SQL + """ AS label
  FROM cat_rows r WHERE r.path IN (SELECT path FROM maps)),
exported AS (
  SELECT split, label, candidate_id, min(path) AS path FROM labelled
  WHERE split IS NOT NULL AND label IS NOT NULL AND candidate_id <> '' AND candidate_id NOT IN ('.', '..')
    AND NOT contains(candidate_id, '/')
  GROUP BY split, label, candidate_id),
stand_in AS (
  SELECT candidate_id, label,
         CAST(CASE WHEN ends_with(candidate_id, '_5') THEN label % 4 + 1 ELSE label END AS INT) AS prediction
  FROM exported WHERE split = 'test')
"""

CONFUSION_COUNTS_SQL = EXPORTED_CTES + """
SELECT label, prediction, count(*) AS count FROM stand_in GROUP BY label, prediction
"""

HOLDOUT_ACCURACY_SQL = EXPORTED_CTES + """
SELECT count(*) AS rows, CAST(coalesce(sum(CAST(prediction = label AS INT)), 0) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0 THEN sum(CAST(prediction = label AS INT)) / count(*) END AS accuracy
FROM stand_in
"""

LOOKUP_CANDIDATES_BY_TARGET_SQL = EXPORTED_CTES + """
SELECT candidate_id, label AS prediction, label FROM exported
WHERE split = 'test' AND starts_with(lower(candidate_id), lower('T0955')) AND label = 4
"""

CANDIDATE_LOOKUP_BATCH_SQL = EXPORTED_CTES + """
, targets AS (
  SELECT DISTINCT protein_id AS target FROM catalog
  WHERE NOT is_native AND """ + labels_sql.SPLIT_SQL + """ = 'test'),
requests AS (SELECT target, c AS class FROM targets, range(1, 5) t(c))
SELECT q.target, CAST(q.class AS INT) AS class, e.candidate_id, e.label
FROM requests q JOIN exported e
  ON e.split = 'test' AND starts_with(lower(e.candidate_id), lower(q.target)) AND e.label = q.class
"""
