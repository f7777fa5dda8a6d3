"""The table of candidates, one row per id, kept current as models are evaluated again.

    <root>/reports/version=<number>/      which report each candidate was seen in
    <root>/candidates/version=<number>/   the rows that changed, contact maps included

Applying reports writes only the candidates that they touch, as a new version;
a candidate's current row is that of its latest version.  A version counts once its
candidates are complete (``_SUCCESS``), so a stopped update shows nothing and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import reevaluation as R
from foldgrade.operators.maps import with_contact_map
from foldgrade.plans import common
from foldgrade.plans.store import folders_below
from foldgrade.session import stored, work_dir

ROWS = ("candidate_id string, protein_id string, candidate_source string, score double, is_native boolean, report_path string, "
        "modified timestamp, stripped_key string, n int, contact_map array<double>, version int")
REPORTS = "candidate_id string, report_path string, version int"


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions."""
    found = map(int, folders_below(spark, f"{root}/candidates", "version="))
    return sorted(version for version in found if folders_below(spark, f"{root}/candidates/version={version}", "_SUCCESS"))


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    folders = [f"{root}/{name}/version={version}" for version in versions(spark, root)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*folders)


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: one row per candidate_id."""
    rows = _read(spark, root, "candidates", ROWS)
    latest = rows.groupBy("candidate_id").agg(F.max("version").alias("version"))
    return rows.join(latest, ["candidate_id", "version"]).drop("version")


def apply_rows(rows: DataFrame, residues: DataFrame, root: str) -> None:
    """Merge newly evaluated rows into the stored table; rows without a structure are left out."""
    spark = rows.sparkSession
    new = stored(rows.join(residues.select(F.col("path").alias("stripped_key")), "stripped_key").select(*R.CANDIDATE), "evaluated-rows")
    # A stopped update may have left its number behind.
    used = [int(version) for name in ("reports", "candidates") for version in folders_below(spark, f"{root}/{name}", "version=")]
    version = max(used, default=0) + 1
    before = current_rows(spark, root).join(new.select("candidate_id").distinct(), "candidate_id", "left_semi").select(*R.CANDIDATE)
    changed = R.newest(new.unionByName(before))
    new.where("report_path is not null").select("candidate_id", "report_path").distinct().write.parquet(f"{root}/reports/version={version}")
    (changed.join(residues.withColumnRenamed("path", "stripped_key"), "stripped_key").transform(with_contact_map)
     .write.parquet(f"{root}/candidates/version={version}"))


def update_reevaluated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the candidates of the earlier half of all reports, apply the later half, and read the table back."""
    root = work_dir(spark, "candidates")
    residues = stored(common.listed_residues(spark, tables_dir), "residues")
    keys, scores = common.model_keys(spark, tables_dir), common.scores(spark, tables_dir)
    half = scores.agg(F.percentile_approx("modified", 0.5)).first()[0]
    later = F.coalesce(F.col("modified") > F.lit(half), F.lit(False))
    apply_rows(R.evaluated_rows(keys, scores.where(~later)).unionByName(R.native_rows(common.native_keys(spark, tables_dir))), residues, root)
    apply_rows(R.evaluated_rows(keys, scores.where(later)), residues, root)
    evaluations = _read(spark, root, "reports", REPORTS).groupBy("candidate_id").agg(F.countDistinct("report_path").alias("evaluations"))
    return (current_rows(spark, root).join(evaluations, "candidate_id", "left")
            .select("candidate_id", "protein_id", "candidate_source", "score", "n", "is_native", "report_path", "modified",
                    F.coalesce("evaluations", F.lit(0)).alias("evaluations")))


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same current rows without maps or a stored table."""
    rows = (R.evaluated_rows(common.model_keys(spark, tables_dir), common.scores(spark, tables_dir))
            .unionByName(R.native_rows(common.native_keys(spark, tables_dir))))
    return R.newest(rows.join(common.paths_with_residues(spark, tables_dir).withColumnRenamed("path", "stripped_key"), "stripped_key"))


def rank_prediction_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction groups of each round by how far their models beat the others on the same targets."""
    return R.rank_groups(current_scores(spark, tables_dir))
