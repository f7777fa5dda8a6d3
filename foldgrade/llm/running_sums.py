"""Running sums along ordered groups of any length, also groups larger than a task.

Rows are dealt out by ranges of (key, order), so a long group lies in several
neighbouring partitions.  Each partition sums its own stretch; what a stretch
starts from follows from the totals of those before it, of which there are two
a partition at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldgrade.session import stored


def power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2**64; negative exponents count from the inverse."""
    left = np.abs(exponents).astype(np.uint64)
    factor = np.where(exponents < 0, np.uint64(pow(base, -1, 1 << 64)), np.uint64(base))
    result = np.ones(len(left), np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * factor, result)
        factor = factor * factor
        left >>= np.uint64(1)
    return result


def running_sums(rows: DataFrame, key: str, order: Sequence[Column], values: dict[str, int], keep: Sequence[str]) -> DataFrame:
    """Add each row's place in its group, from 0, and for each value the sum of the group's rows up to it.

    `rows` has a long `key`; `values` names its long columns and the base of each: a
    value at place i counts base**i times, and a base of 1 gives plain sums.  All
    arithmetic is modulo 2**64.  Returns key, `keep`, place, and for every value its
    sum with the row (name) and without it (name_before)."""
    names = list(values)

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, place, sums = TaskContext.get().partitionId(), None, 0, np.zeros(len(names), np.uint64)
        for batch in batches:
            keys = batch[key].to_numpy()
            if not len(keys):
                continue
            if keys[0] != last:
                place, sums = 0, np.zeros(len(names), np.uint64)
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            start = np.repeat(first, np.diff(np.append(first, len(keys))))
            places = np.arange(len(keys)) - start + np.where(start == 0, place, 0)
            columns, carried = [], []
            for name, earlier in zip(names, sums):
                terms = batch[name].to_numpy().view(np.uint64) * power(values[name], places)
                total = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
                total = total[1:] - total[start] + np.where(start == 0, earlier, np.uint64(0))
                columns += [total.view(np.int64), (total - terms).view(np.int64)]
                carried.append(total[-1])
            last, place, sums = keys[-1], places[-1] + 1, np.array(carried, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch[key], *(batch[name] for name in keep), pa.array(np.full(len(keys), part)), pa.array(places), *map(pa.array, columns)],
                [key, *keep, "part", "place", *sum_names])

    sum_names = [name + suffix for name in names for suffix in ("", "_before")]
    fields = [rows.schema[name] for name in (key, *keep)] + [T.StructField(name, T.LongType()) for name in ("part", "place", *sum_names)]
    # Rows that are equal in key and order may be any in number: a last, arbitrary column splits them.
    dealt = (rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(F.col(key), *order, F.col("row"))
             .sortWithinPartitions(F.col(key), *order, F.col("row")).select(key, *keep, *names))
    stretches = stored(dealt.mapInArrow(stretch, T.StructType(fields)), "stretches")

    ends = stretches.groupBy("part").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    totals = (stretches.join(F.broadcast(ends), "part").where(F.col(key).isin(F.col("low"), F.col("high")))
              .groupBy("part", key).agg(F.max(F.struct("place", *names)).alias("total")).orderBy("part", key).collect())
    starts: dict[int, tuple[int, int, list[int]]] = {}
    last, place, sums = None, 0, [0] * len(names)
    for part, group, total in totals:
        if group != last:
            last, place, sums = group, 0, [0] * len(names)
        else:
            starts[part] = (group, place, sums)
        sums = [(old + pow(values[name], place, 1 << 64) * total[name]) % (1 << 64) for old, name in zip(sums, names)]
        place += total["place"] + 1

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name] for name in (key, *keep, "place", *sum_names)}
            for part in np.unique(batch["part"].to_numpy()) if len(batch) else ():
                if part in starts:
                    group, place, sums = starts[part]
                    at = (batch["part"].to_numpy() == part) & (batch[key].to_numpy() == group)
                    for name, earlier in zip(names, sums):
                        factor = np.uint64(pow(values[name], place, 1 << 64))
                        for column in (name, name + "_before"):
                            old = np.asarray(columns[column]).view(np.uint64)
                            columns[column] = np.where(at, old * factor + np.uint64(earlier), old).view(np.int64)
                    columns["place"] = np.asarray(columns["place"]) + at * place
            yield pa.RecordBatch.from_pydict({name: pa.array(column) if isinstance(column, np.ndarray) else column for name, column in columns.items()})

    return stretches.mapInArrow(joined, T.StructType([field for field in fields if field.name != "part"]))
