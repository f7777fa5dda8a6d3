"""Predict a model's GDT_TS from its own contact map, as a pipeline that is saved whole.

Errors in a structure first disturb the distances of residues that are close in
the chain.  So the features are, for the first off-diagonals of the map, the mean,
the spread and its logarithm, along with the number of residues and of close
contacts.  A ridge regression on them gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldgrade.functions.codec import CONTACT_CUTOFF, from_maps
from foldgrade.session import stored

BANDS = 6
CLOSE = (8.0, 4.5)
PENALTIES = (0.01, 0.1, 0.3, 1.0, 3.0)
FOLDS = 5


def map_features(contact_map: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """The features of one n x n map; a band that the structure is too short for counts as zeros."""
    found = []
    for k in range(1, bands + 1):
        band = np.diagonal(contact_map, k) if len(contact_map) > k else np.zeros(1)
        found += [band.mean(), band.std(), np.log(band.std() + 0.05)]
    close = [(contact_map > CONTACT_CUTOFF - distance).sum() / len(contact_map) for distance in CLOSE]
    return np.array([*found, np.log(len(contact_map)), *close])


class MapFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the residue array of each structure by n and the features of its contact map."""

    bands = Param(Params._dummy(), "bands", "number of off-diagonals", TypeConverters.toInt)

    def __init__(self, bands: int = BANDS):
        super().__init__()
        self._setDefault(bands=BANDS)
        self._set(bands=bands)

    def _transform(self, structures: DataFrame) -> DataFrame:
        bands = self.getOrDefault(self.bands)

        def features(maps: list[np.ndarray]) -> pa.Array:
            return pa.array([map_features(m, bands) for m in maps], pa.list_(pa.float64()))

        found = from_maps(structures, {"features": (T.ArrayType(T.DoubleType()), features)})
        return found.withColumn("features", array_to_vector("features"))


def fit(training: DataFrame, penalties: tuple[float, ...] = PENALTIES, folds: int = FOLDS) -> PipelineModel:
    """Fit on structures with `residues`, `target` and `score`.

    The penalty with the least mean absolute error on targets left out is taken; with a
    single target there is none to leave out, and the middle one is."""
    rule = MapFeatures()
    # Targets are few hundred at most; dealt out in turn, every fold has some.
    targets = [row["target"] for row in training.select("target").distinct().orderBy("target").collect()]
    folds = min(folds, len(targets))
    fold = training.sparkSession.createDataFrame([(target, i % folds) for i, target in enumerate(targets)], "target string, fold int")
    # Stored in few partitions: the regressions read them dozens of times, with a task for each.
    rows = stored(rule.transform(training.join(fold, training["target"].eqNullSafe(fold["target"])).select("residues", "score", "fold"))
                  .hint("rebalance"), "map-features")
    regression = LinearRegression(labelCol="score", regParam=penalties[len(penalties) // 2])
    if folds > 1:
        best = CrossValidator(estimator=regression, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, penalties).build(),
                              evaluator=RegressionEvaluator(labelCol="score", metricName="mae"), numFolds=folds, foldCol="fold").fit(rows).bestModel
    else:
        best = regression.fit(rows)
    bounded = SQLTransformer(statement="SELECT *, greatest(0D, least(100D, prediction)) AS predicted_score FROM __THIS__")
    return Pipeline(stages=[rule, best, bounded]).fit(training.limit(0))


def predict(model: PipelineModel, structures: DataFrame) -> DataFrame:
    """Add `predicted_score`, from 0 to 100, to structures with `residues`."""
    return model.transform(structures).drop("features", "prediction", "n")


def errors(predicted: DataFrame, constant: float) -> DataFrame:
    """Number of rows, and the mean absolute error of their predictions and of a constant one."""
    return predicted.agg(F.count("*").alias("rows"), F.mean(F.abs(F.col("score") - F.col("predicted_score"))).alias("mean_error"),
                         F.mean(F.abs(F.col("score") - F.lit(constant))).alias("constant_error"))
