"""Models against their target's experimental structure, as a whole and residue by residue."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.superposition import GDT_CUTOFFS, local_scores, structures, superposed_distances
from foldgrade.functions.text import WHITESPACE_CLASS, segments

# What names a model beside its native.
PAIR = ["path", "native_path", "candidate_id"]
LEAST_SHARED = 3
# Below this the root mean square distance is rounding noise.
LEAST_RMSD = 1e-6
# Pairs whose coordinates are converted at a time: a batch may hold thousands.
PART_PAIRS = 64

# A report line on one residue: 'LGA', chain and number in the model, chain and number in the native, distance.
RESIDUE_LINE = (f"^{WHITESPACE_CLASS}*LGA{WHITESPACE_CLASS}+\\p{{L}}{WHITESPACE_CLASS}+[+-]?[0-9]+{WHITESPACE_CLASS}+\\p{{L}}{WHITESPACE_CLASS}+"
                f"([+-]?[0-9]+){WHITESPACE_CLASS}+([0-9]+(?:[.][0-9]*)?|[.][0-9]+){WHITESPACE_CLASS}*\\z")


def without_extension(name: Column) -> Column:
    """A file name up to its last dot."""
    return F.regexp_replace(name, "[.][^.]*\\z", "")


def with_natives(models: DataFrame, natives: DataFrame, residues: DataFrame) -> DataFrame:
    """Every distinct pair of a model path and its target's native path, with the residues of both.

    ``models`` and ``natives`` are parsed manifest lines, ``residues`` the residue
    array of each path.  A target with many models is split by the skew handling
    of the last join; its native, one row, is repeated to each part."""
    model = (models.select(F.col("stripped_key").alias("path"), "candidate_id", "candidate_source", "protein_id").distinct()
             .join(residues, "path"))
    native = (natives.select(F.col("stripped_key").alias("path"), "candidate_source", without_extension(F.col("candidate_id")).alias("protein_id"))
              .distinct().join(residues, "path").withColumnsRenamed({"path": "native_path", "residues": "native_residues"}))
    return model.join(native, ["candidate_source", "protein_id"]).select("path", "native_path", "candidate_id", "residues", "native_residues")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), PART_PAIRS):
            yield batch.slice(first, PART_PAIRS)


def _score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        rows, common, rmsd, gdt = [], [], [], []
        for row, (model, native) in enumerate(zip(structures(batch["residues"]), structures(batch["native_residues"]))):
            shared, in_model, in_native = np.intersect1d(model[0], native[0], assume_unique=True, return_indices=True)
            if len(shared) < LEAST_SHARED:
                continue
            apart = superposed_distances(model[1][in_model], native[1][in_native])
            error = float(np.sqrt((apart ** 2).mean()))
            rows.append(row)
            common.append(len(shared))
            rmsd.append(error if error >= LEAST_RMSD else 0.0)
            gdt.append(100.0 * np.mean([(apart <= cutoff).sum() / len(native[0]) for cutoff in GDT_CUTOFFS]))
        kept = batch.select(PAIR).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_pydict({
            **{name: kept[name] for name in PAIR},
            "common_residues": pa.array(common, pa.int32()), "rmsd": pa.array(rmsd, pa.float64()), "gdt_ts": pa.array(gdt, pa.float64())})


def score_against_natives(pairs: DataFrame) -> DataFrame:
    """GDT_TS and root mean square distance of each pair after the best rigid superposition, for pairs that share three residues."""
    return pairs.mapInArrow(_score_batches, "path string, native_path string, candidate_id string, common_residues int, rmsd double, gdt_ts double")


def _residue_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        # Without the residue arrays, which would be repeated for every residue as well.
        pairs = batch.select(PAIR)
        for row, (model, native) in enumerate(zip(structures(batch["residues"]), structures(batch["native_residues"]))):
            numbers, neighbours, score = local_scores(model, native)
            ids = pairs.take(pa.array(np.full(len(numbers), row)))
            yield pa.RecordBatch.from_pydict({
                **{name: ids[name] for name in PAIR},
                "residue_no": pa.array(numbers, pa.int32()), "neighbours": pa.array(neighbours, pa.int32()),
                "local_score": pa.array(score, mask=neighbours == 0)})


def score_residues(pairs: DataFrame) -> DataFrame:
    """For each residue that model and native share, how well its distances to its surroundings are met."""
    return pairs.mapInArrow(_residue_batches, "path string, native_path string, candidate_id string, residue_no int, neighbours int, local_score double")


def residue_errors(reports: DataFrame) -> DataFrame:
    """Per round, target and residue: number, mean and exact median of the distances that reports list.

    Records equal in path and body count once.  Distances have few decimals, so
    the median's counts per value stay small however many reports there are."""
    parts = segments(F.col("path"))
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(RESIDUE_LINE))
    found = F.transform(lines, lambda line: F.struct(F.regexp_extract(line, RESIDUE_LINE, 1).try_cast("int").alias("residue_no"),
                                                     F.regexp_extract(line, RESIDUE_LINE, 2).cast("double").alias("distance")))
    records = (reports.where(F.size(parts) == 4)
               .select("path", F.element_at(parts, 2).alias("round"), F.element_at(parts, 3).alias("target"),
                       F.sha2("body", 256).alias("digest"), found.alias("found")).dropDuplicates(["path", "digest"]))
    return (records.select("round", "target", F.inline("found")).where("residue_no is not null").groupBy("round", "target", "residue_no")
            .agg(F.count("*").alias("distances"), F.mean("distance").alias("mean_distance"), F.median("distance").alias("median_distance")))
