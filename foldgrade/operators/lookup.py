"""Target / class lookups over the prediction table.

A target is a literal, case-insensitive prefix of the candidate id: it is
never interpreted as a pattern or as query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(predictions: DataFrame, target: str, quality_class: int) -> DataFrame:
    prefix = F.lit(target.lower())
    return (predictions.where(F.lower("candidate_id").startswith(prefix)
                              & (F.col("prediction") == F.lit(int(quality_class))))
            .select("candidate_id", "prediction", "label"))


def lookup_batch(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer (target, class) requests at once as an equi-join on id prefixes.

    Each prediction row is expanded to the prefixes of its lower-cased id that
    are as long as some target, so no rows gather under the short prefixes
    that all ids share.  A target that prefixes another target's ids matches
    those too, exactly as a single lookup does.
    """
    req = requests.select("target", F.col("class").cast("int").alias("class"),
                          F.lower("target").alias("_prefix"))
    # One row per distinct length of a target name.
    lengths = [r[0] for r in req.where(F.col("_prefix").isNotNull()).select(F.length("_prefix")).distinct().collect()]
    lowered = F.lower("candidate_id")
    long_enough = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(lowered))
    expanded = predictions.select(
        "candidate_id", "label", "prediction",
        F.explode(F.transform(long_enough, lambda n: F.substring(lowered, F.lit(1), n))).alias("_prefix"))
    return (expanded.join(req, (expanded["_prefix"] == req["_prefix"])
                          & (expanded["prediction"] == req["class"]), "inner")
            .select("target", "class", "candidate_id", "label"))
