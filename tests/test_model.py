"""Classifier laws: labels kept real, history well formed, save/load identical, bar met."""

import math
import os

import numpy as np

from foldgrade.operators import maps as M
from foldgrade.operators import model as ML
from foldgrade.plans import model


def test_classifier_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    metrics = model.train_grade_classifier(spark, tables).collect()
    labels = sorted(r["label"] for r in metrics)
    assert set(labels) <= {1, 2, 3, 4}
    coefs = model.model_coefficients(spark, tables).collect()
    assert {r["label"] for r in coefs} == set(labels)
    dims = {r["feature"] for r in coefs if r["feature"] is not None}
    assert len(coefs) == len(labels) * (len(dims) + 1)

    history = [r["objective"] for r in model.objective_history(spark, tables).orderBy("iteration").collect()]
    assert 1 <= len(history) <= 21
    assert all(math.isfinite(v) and v >= 0 for v in history) and history[-1] <= history[0]

    pairs = model.model_save_load(spark, tables).collect()
    assert pairs and all(r["prediction_before"] == r["prediction_after"] for r in pairs)
    assert all(1 <= r["prediction_before"] <= 4 for r in pairs)

    result = model.casp13_holdout_evaluation(spark, tables).collect()[0]
    assert result["accuracy"] > result["majority_share"]


def test_image_features_follow_the_pooling_rule(spark):
    rng = np.random.default_rng(1)
    sides = [1, 2, 5, 8, 37]
    images = [rng.integers(0, 256, (n, n), np.uint8) for n in sides]
    df = spark.createDataFrame([(n, image.tobytes(), image.ravel().tolist()) for n, image in zip(sides, images)], "n int, pixels binary, numbers array<int>")
    pooled = df.select("n", M.pooled_features("numbers", "n", 8).alias("pooled")).collect()
    found = {row["n"]: row["features"].toArray() for row in ML.ImageFeatures().transform(df).collect()}
    for row, image in zip(pooled, images):
        bands = [np.diagonal(image, k) / 255.0 if len(image) > k else np.zeros(1) for k in range(1, 7)]
        assert found[row["n"]][:64].tolist() == row["pooled"]
        assert np.allclose(found[row["n"]][64:], [stat for band in bands for stat in (band.mean(), band.std())], atol=1e-7)


def test_held_out_images_are_graded_once(spark, data_root):
    counts = model.casp13_holdout_evaluation(spark, os.path.join(data_root, "sf0.01"))
    assert "FileScan image" not in counts._jdf.queryExecution().optimizedPlan().toString() + counts._jdf.queryExecution().executedPlan().toString()
