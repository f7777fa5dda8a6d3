"""Train the GDT_TS predictor on early rounds, measure it on held-out targets and apply it to every listed model."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import score_model as SM
from foldgrade.operators.labels import split_of
from foldgrade.plans import common
from foldgrade.session import stored, work_dir

log = logging.getLogger(__name__)


def scored_structures(spark: SparkSession, tables_dir: str, residues: DataFrame) -> DataFrame:
    """Catalog rows of models in either split with a score from 0 to 100: split, target, score and residues."""
    rows = (common.catalog_rows(spark, tables_dir).where("not is_native and score between 0 and 100")
            .select("path", "score", split_of(F.col("candidate_id")).alias("split"), F.col("protein_id").alias("target")))
    return rows.where("split is not null").join(residues, "path").select("split", "target", "score", "residues")


def train_score_model(spark: SparkSession, tables_dir: str, residues: DataFrame) -> tuple[PipelineModel | None, str]:
    """The fitted model, read back from where it was saved, and the folder that holds it and its errors; no model without training rows."""
    folder = work_dir(spark, "score-model")
    scored = scored_structures(spark, tables_dir, residues)
    training = scored.where("split = 'train'")
    mean = training.agg(F.mean("score")).first()[0]
    if mean is None:
        return None, folder
    SM.fit(training).write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    SM.errors(SM.predict(model, scored.where("split = 'test'")), mean).write.parquet(f"{folder}/errors")
    measured = spark.read.parquet(f"{folder}/errors").first()
    log.info("%s held-out models: mean error %s, of the constant prediction %s", *measured)
    return model, folder


def predict_gdt_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A GDT_TS for every listed model with a structure, whether or not a report gives one."""
    residues = stored(common.listed_residues(spark, tables_dir), "residues")
    models = (common.model_keys(spark, tables_dir).select(F.col("stripped_key").alias("path"), "candidate_id").distinct()
              .join(residues, "path"))
    model, _ = train_score_model(spark, tables_dir, residues)
    if model is None:
        return models.select("path", "candidate_id", F.lit(None).cast("double").alias("predicted_score"))
    return SM.predict(model, models)
