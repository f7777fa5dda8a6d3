"""Per-round, per-class counts of scored pairs, kept current as inputs stream in.

Manifest lines and scored reports are joined as two streams (inner join with
no watermark: a report may arrive long after its line, so both sides stay in
the state store).  Each micro-batch emits only the pairs completed in it;
their counts per (source, label) are written under the batch id, and the
result table is the sum of those deltas.  A replayed batch rewrites its own
delta, so restarts neither double-count nor drop a pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import keys as K
from foldgrade.operators import reports as R
from foldgrade.operators.labels import quality_label
from foldgrade.session import work_dir
from foldgrade.streaming.sources import read_batches, table_stream, write_batch

DELTA_SCHEMA = "candidate_source string, label int, count bigint"


def start(spark: SparkSession, source_dir: str, out: str, max_files_per_trigger: int | None = None):
    keys = K.parse_candidate_keys(table_stream(spark, source_dir, "model_keys", max_files_per_trigger))
    keys = keys.select(F.col("list_round").alias("round"), "candidate_id", "candidate_source")
    reports = R.scored_reports(table_stream(spark, source_dir, "gdt_reports", max_files_per_trigger))
    reports = (reports.withColumn("label", quality_label(F.col("score")))
               .where(F.col("label").isNotNull())
               .select(F.col("report_round").alias("round"), "candidate_id", "label"))
    pairs = keys.join(reports, ["round", "candidate_id"], "inner")
    deltas = os.path.join(out, "deltas")

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("candidate_source", "label").agg(F.count(F.lit(1)).alias("count"))
        write_batch(counts, deltas, batch_id)

    return (pairs.writeStream.foreachBatch(process)
            .option("checkpointLocation", os.path.join(out, "_checkpoint"))
            .start())


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, os.path.join(out, "deltas"), DELTA_SCHEMA)
            .groupBy("candidate_source", "label").agg(F.sum("count").cast("bigint").alias("count")))


def streaming_round_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pairing stream over the inputs present now; the maintained counts."""
    out = work_dir(spark, "stream-quality-counts")
    query = start(spark, tables_dir, out)
    query.processAllAvailable()
    query.stop()
    return current_counts(spark, out)
