"""Train, save, load and apply the quality classifier on exported images."""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import metrics as MT
from foldgrade.operators import model as ML
from foldgrade.plans import images
from foldgrade.plans.maps import contact_maps
from foldgrade.session import stored
from foldgrade.sources.tables import tables_version

log = logging.getLogger(__name__)

_MODELS: dict[tuple[str, str], dict] = {}

_TRAINING_METRICS = ("label int, support bigint, tp bigint, fp bigint, true_positive_rate double, "
                     "false_positive_rate double, precision double, recall double, f_measure double")


def image_rows(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """Exported images of one split, with pixel bytes for the model."""
    files = images.exported_files(spark, tables_dir).where(F.col("split") == split)
    return files.select("candidate_id", "label", F.col("height").alias("n"),
                        F.col("data").alias("pixels"))


def train(spark: SparkSession, tables_dir: str) -> dict:
    """Fit on the training split, save the pipeline, store its reports."""
    key = (spark.sparkContext.applicationId, tables_version(spark, tables_dir))
    if key in _MODELS:
        return _MODELS[key]
    rule = ML.ImageFeatures()
    # Image files come in very many small partitions; their features are stored in few, for every iteration to read.
    training = stored(rule.transform(image_rows(spark, tables_dir, "train")).hint("rebalance"), "image-features")
    model = ML.fit(training, rule)
    labels = sorted(r["label"] for r in training.select("label").distinct().collect())
    model_dir = images.artifacts_dir(spark, tables_dir, "model")
    model.write().overwrite().save(model_dir)
    fitted = ML.predict_from_features(model, training).select("candidate_id", "label", "prediction")
    result = {
        "model": model,
        "model_dir": model_dir,
        "labels": labels,
        # Reports are bounded by the label count and the iteration budget.
        "training_metrics": MT.per_label(fitted).drop("_total").collect(),
        "training_weighted": MT.weighted(fitted).collect(),
        "coefficients": ML.coefficients(spark, model, labels).collect(),
        "objective": ML.objective_history(spark, model).collect(),
    }
    reports = model_dir + "_reports"
    for name in ("training_metrics", "training_weighted", "coefficients", "objective"):
        spark.createDataFrame(result[name]).write.mode("overwrite").parquet(os.path.join(reports, name))
    log.info("classifier saved to %s; training accuracy %.4f", model_dir,
             float(result["training_weighted"][0]["accuracy"]))
    _MODELS[key] = result
    return result


def train_grade_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the classifier on training images; per-label training metrics."""
    t = train(spark, tables_dir)
    return spark.createDataFrame(t["training_metrics"], _TRAINING_METRICS).select(
        "label", "support", "precision", "recall", "false_positive_rate", "f_measure")


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercepts of the fit, keyed by the real label."""
    return spark.createDataFrame(train(spark, tables_dir)["coefficients"],
                                 "label int, feature int, coefficient double")


def objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalized loss at each optimizer iteration of the fit."""
    return spark.createDataFrame(train(spark, tables_dir)["objective"], "iteration int, objective double")


def load_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return PipelineModel.load(train(spark, tables_dir)["model_dir"])


def grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_model(spark, tables_dir)
    test = image_rows(spark, tables_dir, "test")
    return (ML.predict(model, test)
            .select("candidate_id", "label", F.col("prediction").cast("int").alias("prediction")))


def grade_test_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade test images with the saved model and replace the prediction table."""
    table = images.artifacts_dir(spark, tables_dir, "predictions")
    grade(spark, tables_dir).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the in-memory model and of a copy reloaded in a new session."""
    t = train(spark, tables_dir)
    test = image_rows(spark, tables_dir, "test")
    before = ML.predict(t["model"], test).select(
        "candidate_id", "label", F.col("prediction").alias("prediction_before"))
    fresh = spark.newSession()
    loaded = PipelineModel.load(t["model_dir"])
    after_input = image_rows(fresh, tables_dir, "test")
    after = ML.predict(loaded, after_input).select(
        "candidate_id", "label", F.col("prediction").alias("prediction_after"))
    return before.join(after, ["candidate_id", "label"])


def classifier_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every listed structure's gray image, reported or not."""
    model = load_model(spark, tables_dir)
    maps = contact_maps(spark, tables_dir, "pixel_bytes").withColumnRenamed("pixel_bytes", "pixels")
    return ML.predict(model, maps).select("path", "candidate_id",
                                          F.col("prediction").cast("int").alias("prediction"))


def casp13_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F on the test split against the majority share."""
    # Stored, because the counts read the grades more than once, and each time would decode and grade all images.
    m = MT.per_label(stored(grade(spark, tables_dir), "grades"))
    total = F.max("_total")
    return m.agg(
        total.cast("bigint").alias("test_rows"),
        (F.max("support") / total).alias("majority_share"),
        (F.sum("tp") / total).alias("accuracy"),
        F.sum(F.col("support") / F.col("_total") * F.col("f_measure")).alias("weighted_f_measure"))
