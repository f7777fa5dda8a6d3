"""Export catalog rows as labelled gray images and read image folders back.

Layout: ``<root>/split=<split>/label=<label>/<candidate_id>``, one 8-bit gray
PNG per (split, label, candidate_id).  The export never shuffles maps: the
winning row of each file is chosen on narrow rows, then joined to its
structure's residues (already partitioned by path) and the map and pixels are
computed right before the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.functions import codec
from foldgrade.operators import maps as M
from foldgrade.operators.labels import quality_label, split_of
from foldgrade.operators.networks import with_network_features
from foldgrade.plans import catalog as catalog_sql
from foldgrade.plans import common
from foldgrade.plans import labels as labels_sql
from foldgrade.session import checkpoint_dir, qualified, stored
from foldgrade.sources import images as I
from foldgrade.sources.files import write_files
from foldgrade.sources.tables import read_table, tables_version

_EXPORTS: dict[tuple[str, str], str] = {}


def artifacts_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stable folder for what is derived from the present content of one set of input tables."""
    return f"{qualified(spark, checkpoint_dir(spark)).rstrip('/')}/foldgrade/{tables_version(spark, tables_dir)}/{name}"


def export_reason():
    name = F.col("candidate_id")
    return (F.when(split_of(name).isNull(), F.lit("no_split"))
            .when(quality_label(F.col("score")).isNull(), F.lit("no_label"))
            .when(I.bad_name(name), F.lit("bad_id")))


def image_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows that get no image, with reason no_split, no_label or bad_id."""
    rows = common.narrow_catalog(spark, tables_dir).withColumn("reason", export_reason())
    return rows.where(F.col("reason").isNotNull()).select("candidate_id", "is_native", "score", "reason")


def export_images(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Write the labelled images of every exportable catalog row under root, a new folder."""
    # Stored, because they choose the structures to gather and then name the files.
    rows = stored(common.catalog_rows(spark, tables_dir).where(export_reason().isNull())
                  .select(split_of(F.col("candidate_id")).alias("split"), quality_label(F.col("score")).alias("label"),
                          "candidate_id", "path"), "image-names")
    # Needed twice, to tell which structures have a map and to compute it: the structure lines are read once.
    residues = stored(common.residues(spark, tables_dir, rows.select("path")), "residues")
    # One file per (split, label, id): the row with the smallest path wins.
    winners = (rows.join(residues.select("path"), "path").groupBy("split", "label", "candidate_id")
               .agg(F.min("path").alias("path")))
    # Dealt out again: a small residue table is broadcast, and the few partitions of the names would then make all maps.
    images = (winners.join(residues, "path").repartition("path")
              .transform(lambda df: M.with_contact_map(df, columns=["png"])))
    write_files(images, root, F.format_string("split=%s/label=%d/%s", "split", "label", "candidate_id"), F.col("png"))


def ensure_export(spark: SparkSession, tables_dir: str, again: bool = False) -> str:
    """The export folder of these tables, written once per session, or once more."""
    key = (spark.sparkContext.applicationId, tables_version(spark, tables_dir))
    if again or key not in _EXPORTS:
        root = artifacts_dir(spark, tables_dir, f"images-{uuid.uuid4().hex[:12]}")
        export_images(spark, tables_dir, root)
        _EXPORTS[key] = root
    return _EXPORTS[key]


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images under a split=/label= tree, without files that do not decode; no rows for an empty tree."""
    df = I.read_images(spark, root)
    # Without a file there is no folder that could give these columns.
    df = df.withColumns({name: F.lit(None).cast("string") for name in ("split", "label") if name not in df.columns})
    return df.select(F.col("file_name").alias("candidate_id"), "split",
                     F.col("label").cast("int").alias("label"),
                     "height", "width", "n_channels", "data")


def undecoded_images(spark: SparkSession, root: str) -> DataFrame:
    """file_name of every file of the tree that is no image."""
    return I.read_images(spark, root, keep_invalid=True).where(~F.col("valid")).select("file_name")


def exported_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_images(spark, ensure_export(spark, tables_dir))


def export_training_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one PNG per (split, label, id) and list the files as read back."""
    return scan_images(spark, ensure_export(spark, tables_dir, again=True)).select(
        "split", "label", "candidate_id", "height", "width",
        codec.byte_sum(F.col("data")).alias("pixel_sum"))


def image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported image tree read back into a table."""
    return exported_files(spark, tables_dir)


def pretrained_image_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every exported image, by the stored image network of the first name."""
    network = read_table(spark, tables_dir, "image_networks").orderBy("name").select("model").first()["model"]
    images = exported_files(spark, tables_dir).select("candidate_id", "split", "label", "height", "data")
    return with_network_features(images, bytes(network)).drop("height")


# DuckDB SQL stating the expected result: catalog rows that get no image, with the first reason that applies.
IMAGE_EXPORT_REJECTS_SQL = catalog_sql.STRUCTURE_CTES + """
, r AS (
  SELECT candidate_id, is_native, score,
    CASE WHEN """ + labels_sql.SPLIT_SQL + """ IS NULL THEN 'no_split'
         WHEN """ + labels_sql.LABEL_SQL + """ IS NULL THEN 'no_label'
         WHEN candidate_id = '' OR candidate_id IN ('.', '..') OR contains(candidate_id, '/') THEN 'bad_id' END AS reason
  FROM catalog)
SELECT * FROM r WHERE reason IS NOT NULL
"""

EXPORT_TRAINING_IMAGES_SQL = catalog_sql.STRUCTURE_CTES + """
, labelled AS (
  SELECT r.path, r.candidate_id, """ + labels_sql.SPLIT_SQL + """ AS split, """ + labels_sql.LABEL_SQL + """ AS label
  FROM cat_rows r WHERE r.path IN (SELECT path FROM maps)),
exported AS (
  SELECT split, label, candidate_id, min(path) AS path FROM labelled
  WHERE split IS NOT NULL AND label IS NOT NULL AND candidate_id <> '' AND candidate_id NOT IN ('.', '..')
    AND NOT contains(candidate_id, '/')
  GROUP BY split, label, candidate_id),
sums AS (
  SELECT path, CAST(sum(CASE WHEN isnan(CAST(w * 10 AS FLOAT)) THEN 0 ELSE CAST(floor(least(CAST(255 AS FLOAT),
         greatest(CAST(0 AS FLOAT), CAST(w * 10 AS FLOAT)))) AS INT) END) AS BIGINT) AS pixel_sum
  FROM pairs_w GROUP BY path)
SELECT e.split, e.label, e.candidate_id, m.n AS height, m.n AS width, s.pixel_sum
FROM exported e JOIN maps m USING (path) JOIN sums s USING (path)
"""
