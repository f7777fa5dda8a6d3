"""Read the raw input tables by name from a folder of parquet files."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from foldgrade import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Column pruning and filter pushdown reach the parquet scan, so callers
    select only what they need.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(tables_dir, name))


def tables_version(spark: SparkSession, tables_dir: str) -> str:
    """A name for the present content of the input tables: it changes when any of their files does."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seen = [files.makeQualified(root).toString()]
    for name in schemas.INPUTS:
        path = root.suffix(f"/{name}.parquet")
        found = files.listFiles(path, True) if files.exists(path) else None
        while found and found.hasNext():
            file = found.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:16]
