"""Rank a target's models by how closely they agree with each other.

The consensus of a target is the mean contact map of its models, matched by
residue number.  Models are gathered in blocks of a few hundred, so a target
with very many of them is spread over tasks: each block sums its maps, the sums
of residue pairs are added up by Spark, and the mean returns to every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldgrade.functions.codec import contact_weight, distances
from foldgrade.functions.superposition import structures
from foldgrade.session import stored

BLOCK_MODELS = 256
TARGET = ["candidate_source", "protein_id"]
BLOCK = [*TARGET, "block"]


def in_blocks(models: DataFrame, block_models: int = BLOCK_MODELS) -> DataFrame:
    """Add the number of the target's `models` and a `block` of about `block_models` of them."""
    sizes = models.groupBy(*TARGET).agg(F.count("*").alias("models"))
    return (models.join(sizes, TARGET)
            .withColumn("block", F.pmod(F.xxhash64("path"), F.ceil(F.col("models") / block_models)).cast("int")))


def _aligned(rows: pa.Table) -> tuple[np.ndarray, Iterable[tuple[np.ndarray, np.ndarray]]]:
    """The residue numbers of a group's models; of each model its places among them and its map, made one at a time."""
    found = structures(rows["residues"].combine_chunks())
    numbers = np.unique(np.concatenate([number for number, _ in found]))
    return numbers, ((np.searchsorted(numbers, number), contact_weight(distances(xyz.T))) for number, xyz in found)


def _block_sums(rows: pa.Table) -> pa.Table:
    numbers, maps = _aligned(rows)
    total, count = np.zeros((len(numbers),) * 2), np.zeros((len(numbers),) * 2, np.int64)
    for at, weights in maps:
        total[np.ix_(at, at)] += weights
        count[np.ix_(at, at)] += 1
    low, high = np.nonzero(np.triu(count, 1))
    target = rows.select(TARGET).take(np.zeros(len(low), np.int64))
    return pa.table({**{name: target[name] for name in TARGET}, "low": numbers[low], "high": numbers[high],
                     "total": total[low, high], "count": count[low, high]})


def consensus(blocks: DataFrame) -> DataFrame:
    """Per target, the mean map entry of every residue pair low < high, over the models that have both, as one sorted array.

    It has as many entries as the protein has residue pairs, however many models there are."""
    kinds = ", ".join(f"{name} string" for name in TARGET)
    return (blocks.groupBy(*BLOCK).applyInArrow(_block_sums, f"{kinds}, low int, high int, total double, count long")
            .groupBy(*TARGET, "low", "high").agg((F.sum("total") / F.sum("count")).alias("mean"))
            .groupBy(*TARGET).agg(F.sort_array(F.collect_list(F.struct("low", "high", "mean"))).alias("pairs")))


def _deviations(rows: pa.Table, means: pa.Table) -> pa.Table:
    if not len(rows):
        return pa.table({"path": pa.array([], pa.string()), "deviation": pa.array([], pa.float64())})
    pairs = means["pairs"].combine_chunks().values
    low, high, mean = (pairs.field(name).to_numpy() for name in ("low", "high", "mean"))
    numbers = np.unique(np.concatenate([low, high]))
    matrix = np.zeros((len(numbers),) * 2)
    matrix[np.searchsorted(numbers, low), np.searchsorted(numbers, high)] = mean
    found = []
    for number, xyz in structures(rows["residues"].combine_chunks()):
        at, upper = np.searchsorted(numbers, number), np.triu_indices(len(number), 1)
        found.append(np.abs(contact_weight(distances(xyz.T)) - matrix[np.ix_(at, at)])[upper].mean())
    return pa.table({"path": rows["path"], "deviation": pa.array(found, pa.float64())})


def rank_by_consensus(models: DataFrame, block_models: int = BLOCK_MODELS) -> DataFrame:
    """Each model's mean distance from its target's consensus map, and its rank, 1 for the smallest.

    Reads path, candidate_id, the target's candidate_source and protein_id, and
    residues (two at least).  Ties rank by path."""
    # Used three times: for the sums, the deviations and the result.
    blocks = stored(in_blocks(models, block_models), "model-blocks")
    means = blocks.select(*BLOCK).distinct().join(consensus(blocks), TARGET)
    # Fresh columns: both sides of the next step come from one table.
    means = means.select(*(F.col(name).alias(name) for name in means.columns))
    deviations = (blocks.groupBy(*BLOCK).cogroup(means.groupBy(*BLOCK))
                  .applyInArrow(_deviations, "path string, deviation double"))
    order = Window.partitionBy(*TARGET).orderBy("deviation", "path")
    return (blocks.drop("residues", "block").join(deviations, "path")
            .select("path", *TARGET, "candidate_id", "models", F.round("deviation", 6).alias("deviation"))
            .withColumn("rank", F.row_number().over(order)))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each model's difference from the pick beside it to the smallest one so far."""
    for batch in batches:
        found = []
        for model, pick, nearest in zip(structures(batch["residues"]), structures(batch["picked_residues"]), batch["nearest_difference"].to_pylist()):
            _, own, other = np.intersect1d(model[0], pick[0], assume_unique=True, return_indices=True)
            if len(own) > 1:
                apart = np.abs(contact_weight(distances(model[1][own].T)) - contact_weight(distances(pick[1][other].T)))
                apart = round(float(apart[np.triu_indices(len(own), 1)].mean()), 6)
                nearest = apart if nearest is None else min(nearest, apart)
            found.append(nearest)
        kept = [name for name in batch.schema.names if name not in ("picked_residues", "nearest_difference")]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(found, pa.float64())], [*kept, "nearest_difference"])


def shortlist(ranked: DataFrame, residues: DataFrame, k: int = 5, least_difference: float = 0.5) -> DataFrame:
    """Per target, up to `k` models by rank that differ by `least_difference` from every one picked before.

    There is a pass for each pick: all models of all targets are compared with
    their target's latest pick where they lie, and those too like it are dropped."""
    left = (ranked.select("path", *TARGET, "candidate_id", F.col("rank").alias("consensus_rank")).join(residues, "path")
            .withColumn("nearest_difference", F.lit(None).cast("double")))
    picks = []
    for pick in range(1, k + 1):
        left = stored(left, f"models-before-pick-{pick}")
        first = left.groupBy(*TARGET).agg(F.min("consensus_rank").alias("consensus_rank"))
        picked = left.join(first, [*TARGET, "consensus_rank"])
        picks.append(picked.select("path", *TARGET, "candidate_id", F.lit(pick).alias("pick"), "consensus_rank", "nearest_difference"))
        beside = picked.select(*(F.col(name).alias(name) for name in TARGET), F.col("consensus_rank").alias("picked_rank"),
                               F.col("residues").alias("picked_residues"))
        others = left.join(beside, TARGET).where(F.col("consensus_rank") > F.col("picked_rank")).select(*left.columns, "picked_residues")
        left = others.mapInArrow(_differences, left.schema).where(F.coalesce(F.col("nearest_difference") >= least_difference, F.lit(True)))
    return reduce(DataFrame.unionByName, picks)
