"""Tables stored as folders of part files, tables that change in place, and strict values."""

import os

from foldgrade.functions.codec import contact_maps_arrow
from foldgrade.functions.text import parse_decimal
from foldgrade.plans import catalog
from foldgrade.sources.images import bad_name
from foldgrade.sources.tables import tables_version
from foldgrade.streaming.report_scores import streaming_report_scores
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of


def write(spark, source, target, parts, names):
    for name in names:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(parts).write.mode("overwrite").parquet(str(target / f"{name}.parquet"))


def test_stream_reads_tables_stored_as_folders(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    write(spark, source, tmp_path, 3, ["gdt_reports"])
    batch = rows_of(catalog.report_scores(spark, source))
    assert batch
    streamed = streaming_report_scores(spark, str(tmp_path))
    assert_same_rows(rows_of(streamed.select(*catalog.report_scores(spark, source).columns)), batch)


def test_version_follows_the_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    write(spark, source, tmp_path, 1, ["native_keys"])
    before = tables_version(spark, str(tmp_path))
    assert tables_version(spark, str(tmp_path)) == before
    write(spark, source, tmp_path, 2, ["native_keys"])
    assert tables_version(spark, str(tmp_path)) != before


def test_signed_nan_is_no_number_and_backslash_is_a_plain_character(spark):
    values = spark.createDataFrame([("nan",), ("-nan",), ("+NaN",), ("-1.5",), ("a\\b",)], "v string")
    parsed = [r[0] for r in values.select(parse_decimal(F.col("v"))).collect()]
    assert parsed[0] != parsed[0] and parsed[1:] == [None, None, -1.5, None]
    assert not any(r[0] for r in values.select(bad_name(F.col("v"))).collect())
