"""GDT scores extracted continuously as report files arrive.

Scoring is a per-record function, so any arrival order and batching gives
the same rows as the batch scores view.  Each micro-batch writes its scored
rows and its rejects into folders named by the batch id; the engine's offset
log and checkpoint make a restarted query replay exactly the unfinished
batch, which overwrites its own folders, so no record is repeated or lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import reports as R
from foldgrade.session import work_dir
from foldgrade.streaming.sources import read_batches, table_stream, write_batch

SCORES_SCHEMA = "report_round string, candidate_id string, score double, path string, modified timestamp"
REJECTS_SCHEMA = "path string, report_round string, reason string"


def start(spark: SparkSession, source_dir: str, out: str, max_files_per_trigger: int | None = None):
    scores_dir, rejects_dir = os.path.join(out, "scores"), os.path.join(out, "rejects")

    def process(batch: DataFrame, batch_id: int) -> None:
        fields = R.with_report_fields(batch).persist()
        write_batch(fields.where(F.col("reason").isNull())
                    .select("report_round", "candidate_id", "score", "path", "modified"),
                    scores_dir, batch_id)
        write_batch(fields.where(F.col("reason").isNotNull())
                    .select("path", "report_round", "reason"), rejects_dir, batch_id)
        fields.unpersist()

    return (table_stream(spark, source_dir, "gdt_reports", max_files_per_trigger)
            .writeStream.foreachBatch(process)
            .option("checkpointLocation", os.path.join(out, "_checkpoint"))
            .start())


def scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "scores"), SCORES_SCHEMA).drop("batch")


def rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "rejects"), REJECTS_SCHEMA).drop("batch")


def streaming_report_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring stream over the reports present now; the scores it wrote."""
    out = work_dir(spark, "stream-report-scores")
    query = start(spark, tables_dir, out)
    query.processAllAvailable()
    query.stop()
    return scores(spark, out)
