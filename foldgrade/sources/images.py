"""Gray image files: names that may be written, and folders read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bad_name(name: Column) -> Column:
    return (name.isNull() | (name == "") | (name == ".") | (name == "..")
            | name.contains("/"))


def decode_origin_name(origin: Column) -> Column:
    """File name of an image origin with percent-encoding undone ('+' kept)."""
    return F.url_decode(F.replace(F.substring_index(origin, "/", -1), F.lit("+"), F.lit("%2B")))


def read_images(spark: SparkSession, root: str, keep_invalid: bool = False) -> DataFrame:
    """Images under root, with folder partitions (split=, label=) as columns.

    Rows: file_name, height, width, n_channels, mode, data and any partition
    columns; with keep_invalid, files that do not decode stay as rows with
    ``valid`` false.
    """
    df = spark.read.format("image").option("dropInvalid", not keep_invalid).load(root)
    img = F.col("image")
    extra = [c for c in df.columns if c != "image"]
    return df.select(
        decode_origin_name(img["origin"]).alias("file_name"),
        img["height"].alias("height"), img["width"].alias("width"),
        img["nChannels"].alias("n_channels"), img["mode"].alias("mode"), img["data"].alias("data"),
        (img["height"] >= 0).alias("valid"), *extra)

