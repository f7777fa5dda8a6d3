"""The four-class quality classifier as an MLlib pipeline.

Stages: the feature rule (grid mean pooling of the gray image plus the mean and
spread of its first off-diagonal bands, saved with its settings), multinomial
elastic-net logistic regression on ``label - 1``, and a final statement that
shifts the class index back to the real label 1..4.  A loaded model therefore
needs nothing but image rows with ``pixels`` (a byte for each) and ``n``.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Training settings of the quality classifier: iterations, regularization, mixing.
MAX_ITER = 20
REG_PARAM = 0.05
ELASTIC_NET_PARAM = 0.3
GRID = 8


# Off-diagonals whose pixel statistics join the pooled grid: band k holds the
# weights of residues k apart, which coordinate errors disturb first.
BANDS = 6


def image_features(image: np.ndarray, g: int = GRID, bands: int = BANDS) -> np.ndarray:
    """The g*g grid means of an n x n gray image, then the mean and standard deviation of each band, all over 255.

    Pixel (i, j) falls in cell (floor(i*g/n), floor(j*g/n)).  Empty cells and bands give 0."""
    n = len(image)
    edges = -(-np.arange(g + 1) * n // g)
    # Sums of whole numbers, so their order does not matter.
    sums = np.zeros((n + 1, n + 1), np.int64)
    sums[1:, 1:] = image.cumsum(0, dtype=np.int64).cumsum(1)
    corners = sums[np.ix_(edges, edges)]
    cells = np.diff(np.diff(corners, axis=0), axis=1)
    counts = np.outer(np.diff(edges), np.diff(edges))
    found = [*(cells / np.maximum(counts, 1) / 255.0).ravel()]
    for k in range(1, bands + 1):
        band = np.diagonal(image, k).astype(np.int64) if n > k else np.zeros(0, np.int64)
        count = max(len(band), 1)
        mean = band.sum() / count / 255.0
        found += [mean, np.sqrt(max((band * band).sum() / count / 65025.0 - mean * mean, 0.0))]
    return np.array(found)


class ImageFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces the pixel bytes of each image by its features."""

    grid = Param(Params._dummy(), "grid", "cells along each side", TypeConverters.toInt)
    bands = Param(Params._dummy(), "bands", "number of off-diagonals", TypeConverters.toInt)

    def __init__(self, grid: int = GRID, bands: int = BANDS):
        super().__init__()
        self._setDefault(grid=GRID, bands=BANDS)
        self._set(grid=grid, bands=bands)

    def _transform(self, images: DataFrame) -> DataFrame:
        g, bands = self.getOrDefault(self.grid), self.getOrDefault(self.bands)

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def features(sides: pa.Array, pixels: pa.Array) -> pa.Array:
            found = [image_features(np.frombuffer(p.as_buffer(), np.uint8).reshape(n, n), g, bands) for n, p in zip(sides.to_pylist(), pixels)]
            return pa.array(found, pa.list_(pa.float64()))

        return images.withColumn("features", array_to_vector(features("n", "pixels"))).drop("pixels")


def with_label_index(images: DataFrame) -> DataFrame:
    return images.withColumn("label_index", (F.col("label") - 1).cast("double"))


def fit(training: DataFrame, rule: ImageFeatures, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
        elastic_net_param: float = ELASTIC_NET_PARAM) -> PipelineModel:
    """Fit on labelled features that `rule` has made, so that no iteration decodes images."""
    lr = LogisticRegression(featuresCol="features", labelCol="label_index",
                            predictionCol="class_index", probabilityCol="probability",
                            rawPredictionCol="raw_prediction", family="multinomial",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net_param)
    shift = SQLTransformer(statement="SELECT *, CAST(class_index AS INT) + 1 AS prediction FROM __THIS__")
    return PipelineModel([rule, lr.fit(with_label_index(training)), shift])


def lr_stage(model: PipelineModel) -> LogisticRegressionModel:
    return [s for s in model.stages if isinstance(s, LogisticRegressionModel)][0]


def coefficients(spark: SparkSession, model: PipelineModel, labels: list[int]) -> DataFrame:
    """Coefficient and intercept rows keyed by the real label (1..4)."""
    lr = lr_stage(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for index in range(matrix.shape[0]):
        label = index + 1
        if label not in labels:
            continue
        rows.extend((label, j, float(v)) for j, v in enumerate(matrix[index]))
        rows.append((label, None, float(intercepts[index])))
    return spark.createDataFrame(rows, "label int, feature int, coefficient double")


def objective_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Loss per iteration; available on the fitted model, not on a reloaded copy."""
    history = lr_stage(model).summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


def predict(model: PipelineModel, images: DataFrame) -> DataFrame:
    return model.transform(images)


def predict_from_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predictions for images whose features are there already."""
    return PipelineModel(model.stages[1:]).transform(features)


# The feature rule runs inside Spark tasks; ship it by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
