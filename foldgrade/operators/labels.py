"""Splits, quality labels, histograms and quantiles over catalog rows."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.operators.maps import bind

# Training and test target patterns of the image export:
# LIKE patterns, case-sensitive; 'T038' has no wildcard and matches only itself,
# and T045 and T052 to T054 belong to neither split.
TRAIN_PATTERNS = (
    "T038", "T039%", "T040%", "T041%", "T042%", "T043%", "T044%",
    "T046%", "T047%", "T048%", "T049%", "T050%", "T051%",
    "T055%", "T056%", "T057%", "T058%",
)
TEST_PATTERNS = ("T095%",)

# Quality labels by GDT_TS interval, open on the left and closed on the right,
# inverted: the lowest scores get label 4.
QUALITY_EDGES = ((-0.1, 25.0, 4), (25.0, 50.0, 3), (50.0, 75.0, 2), (75.0, 100.0, 1))


def _any_like(c: Column, patterns: Sequence[str]) -> Column:
    return reduce(lambda acc, p: acc | c.like(p), patterns[1:], c.like(patterns[0]))


def split_of(candidate_id: Column, train: Sequence[str] = TRAIN_PATTERNS,
             test: Sequence[str] = TEST_PATTERNS) -> Column:
    return (F.when(_any_like(candidate_id, train), F.lit("train"))
            .when(_any_like(candidate_id, test), F.lit("test")))


def quality_label(score: Column, higher_is_better: bool = False) -> Column:
    """Label 1..4 by interval, NULL for NULL, NaN and out-of-range scores."""
    def label_of(score: Column) -> Column:
        label = None
        for low, high, value in QUALITY_EDGES:
            hit = ~F.isnan(score) & (score > F.lit(low)) & (score <= F.lit(high))
            label = F.when(hit, F.lit(value)) if label is None else label.when(hit, F.lit(value))
        label = label.cast("int")
        return (F.lit(5) - label).cast("int") if higher_is_better else label

    # Bound: a filter on the label moves down to the reports, and would read the score anew for each comparison.
    return bind(score, label_of)


def label_balance(rows: DataFrame) -> DataFrame:
    labelled = rows.select(split_of(F.col("candidate_id")).alias("split"),
                           quality_label(F.col("score")).alias("label"),
                           "candidate_id", "is_native")
    return (labelled.where(F.col("split").isNotNull() & F.col("label").isNotNull())
            .groupBy("split", "label")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("candidate_id").alias("candidates"),
                 F.sum(F.col("is_native").cast("bigint")).alias("natives")))


def _numeric_scores(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("score").isNotNull() & ~F.isnan("score"))


def score_histogram(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per score rounded half to even, with no empty bins."""
    return (_numeric_scores(rows)
            .groupBy(*by, F.bround("score", 0).alias("score"))
            .agg(F.count(F.lit(1)).alias("count")))


def score_quantiles(rows: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per source; rank error at most rows / accuracy."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = (_numeric_scores(rows).groupBy("candidate_source")
           .agg(F.percentile_approx("score", qs, accuracy).alias("_values"),
                F.count(F.lit(1)).alias("rows")))
    return agg.select("candidate_source",
                      F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))),
                      "rows").select("candidate_source", "q", "value", "rows")
