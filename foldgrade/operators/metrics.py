"""Classification metrics from (label, prediction) rows.

Rows are reduced to a confusion table first (at most one row per label pair,
with partial aggregation), and all rates are computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def per_label(predictions: DataFrame) -> DataFrame:
    """Support, tp, fp and the rates of each label that occurs among the labels."""
    conf = confusion(predictions)
    support = conf.groupBy("label").agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("tp"))
    fp = (conf.where(F.col("label") != F.col("prediction"))
          .groupBy(F.col("prediction").alias("label")).agg(F.sum("count").alias("fp")))
    # The label domain is small and fixed, so the total is a window over a handful of rows.
    total = F.sum("support").over(Window.partitionBy())
    df = (support.join(fp, "label", "left").withColumn("fp", F.coalesce("fp", F.lit(0)))
          .withColumn("_total", total))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("support"))
    df = df.withColumns({
        "true_positive_rate": recall,
        "false_positive_rate": _ratio(F.col("fp"), F.col("_total") - F.col("support")),
        "precision": precision,
        "recall": recall,
    })
    f = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return df.withColumn("f_measure", f).select(
        "label", F.col("support").cast("bigint"), F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"), "true_positive_rate", "false_positive_rate",
        "precision", "recall", "f_measure", "_total")


def weighted(predictions: DataFrame) -> DataFrame:
    m = per_label(predictions)
    w = F.col("support") / F.col("_total")
    return m.agg(
        F.max("_total").cast("bigint").alias("rows"),
        (F.sum("tp") / F.max("_total")).alias("accuracy"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.col("f_measure")).alias("weighted_f_measure"),
        F.sum(w * F.col("true_positive_rate")).alias("weighted_true_positive_rate"),
        F.sum(w * F.col("false_positive_rate")).alias("weighted_false_positive_rate"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("bigint")).alias("correct"),
    ).select("rows", F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
             F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))
