"""GDT report parsing: candidate id from the file name, GDT_TS from the summary.

The score is read from a fixed window: find the first
``SUMMARY(GDT)``, take a 75-character window from there (a short line lets the
window reach into the next one), split it into non-whitespace runs and read
the third run from the end.  Records that give no score are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.text import parse_decimal, segments, tokens
from foldgrade.operators.maps import bind

SUMMARY_MARKER = "SUMMARY(GDT)"
SUMMARY_WINDOW = 75


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def report_round(path: Column) -> Column:
    return F.try_element_at(segments(path), F.lit(2))


def report_candidate_id(path: Column) -> Column:
    """Second-to-last '.' piece of the file name; NULL without a dot."""
    pieces = segments(file_name(path), ".")
    return F.when(F.size(pieces) >= 2, F.element_at(pieces, -2))


def summary_window(body: Column) -> Column:
    pos = F.instr(body, SUMMARY_MARKER)
    return F.when(pos > 0, F.substring(body, pos, SUMMARY_WINDOW))


def gdt_score(body: Column) -> Column:
    """GDT_TS as a double: NaN for 'nan', NULL when the window gives no number."""
    # Bound: the window is split once, however often its tokens are looked at.
    token = bind(tokens(summary_window(body)), lambda runs: F.when(F.size(runs) >= 3, F.element_at(runs, -3)))
    return bind(token, parse_decimal)


def with_report_fields(reports: DataFrame) -> DataFrame:
    """Adds report_round, file_name, candidate_id, score and the reject reason."""
    df = reports.withColumns({
        "report_round": report_round(F.col("path")),
        "file_name": file_name(F.col("path")),
        "candidate_id": report_candidate_id(F.col("path")),
        "score": gdt_score(F.col("body")),
    })
    reason = (F.when(F.col("candidate_id").isNull(), F.lit("no_dot"))
              .when(F.instr(F.col("body"), SUMMARY_MARKER) == 0, F.lit("no_marker"))
              .when(F.col("score").isNull(), F.lit("bad_score")))
    return df.withColumn("reason", reason)


def report_ids(reports: DataFrame) -> DataFrame:
    return reports.select(
        "path",
        report_round(F.col("path")).alias("report_round"),
        file_name(F.col("path")).alias("file_name"),
        report_candidate_id(F.col("path")).alias("candidate_id"),
    )


def extract_scores(reports: DataFrame) -> DataFrame:
    return reports.select("path", gdt_score(F.col("body")).alias("score"))


def scored_reports(reports: DataFrame) -> DataFrame:
    """The scores view: one row per report with an id and a score (NaN kept)."""
    return (with_report_fields(reports).where(F.col("reason").isNull())
            .select("report_round", "candidate_id", "score", "path", "modified"))


def reject_reports(reports: DataFrame) -> DataFrame:
    return (with_report_fields(reports).where(F.col("reason").isNotNull())
            .select("path", "report_round", "reason"))
