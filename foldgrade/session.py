"""Session settings and the shared work folder.

Jobs that store tables, images or models write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh folder of its own (as in tests); a cluster session without it is
an error, because a machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Rows in a row group of a table with maps.  Spark decodes up to 4,096 rows of a group at once, which
# would be gigabytes of maps in every task.
MAP_GROUP_ROWS = 16


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("foldgrade")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session that has none gets a fresh one."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="foldgrade-"))
    return spark.sparkContext.getCheckpointDir()


def qualified(spark: SparkSession, folder: str) -> str:
    """The full URI of a folder; without a scheme it belongs to the session's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", files.makeQualified(path).toString())


def new_folder(spark: SparkSession, folder: str) -> str:
    """Make a folder that the session's file system removes when the application ends; returns its full URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return qualified(spark, folder)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder, removed when the application ends."""
    return new_folder(spark, f"{checkpoint_dir(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back.

    The table cuts the lineage and survives lost executors; it is removed when the application ends."""
    spark = df.sparkSession
    folder = f"{work_dir(spark, name)}/table"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def maps_writer(df: DataFrame) -> DataFrameWriter:
    """A writer for parquet tables with maps, in row groups small enough to be read back whole by every task."""
    return df.write.option("parquet.block.row.count.limit", MAP_GROUP_ROWS)
