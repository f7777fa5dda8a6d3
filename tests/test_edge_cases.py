"""Literal edge cases of each operator, on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldgrade.functions import codec
from foldgrade.functions.gray import gray_value
from foldgrade.operators import keys as K
from foldgrade.operators import labels as L
from foldgrade.operators import lookup as LK
from foldgrade.operators import maps as M
from foldgrade.operators import metrics as MT
from foldgrade.operators import reports as R


def test_candidate_keys(spark):
    lines = ["a/b/casp8/T0387/T0387TS001_1\t", "", "a/b/casp8/T0387", "a/b/c/casp8/T0387/X",
             "a/b/casp8/T0387/", " a//casp8/T0387/T0387TS002_1\r\n"]
    df = spark.createDataFrame([("casp8", k) for k in lines], "list_round string, key string")
    ok = sorted(tuple(r) for r in K.parse_candidate_keys(df).collect())
    assert ok == [("casp8", "a//casp8/T0387/T0387TS002_1", "casp8", "T0387", "T0387TS002_1"),
                  ("casp8", "a/b/casp8/T0387/T0387TS001_1", "casp8", "T0387", "T0387TS001_1")]
    natives = spark.createDataFrame([("a/b/casp8/T0387.pdb",)], "key string")
    rejects = sorted((r["key"], r["reason"]) for r in K.reject_keys(df, natives).collect())
    assert rejects == [("", "segments"), ("a/b/c/casp8/T0387/X", "segments"),
                       ("a/b/casp8/T0387", "segments"), ("a/b/casp8/T0387/", "empty_id")]


def test_native_keys(spark):
    df = spark.createDataFrame([("a/b/casp8/T0387.pdb ",), ("a/b/x/casp8/T0387.pdb",)], "key string")
    assert [tuple(r) for r in K.parse_native_keys(df).collect()] == [
        ("a/b/casp8/T0387.pdb", "T0387.pdb", "casp8", 100.0)]


SUMMARY = "SUMMARY(GDT)   97   97    4.0     84    2.05    72.165    66.493     3.905"


@pytest.mark.parametrize("path,body,cid,score,reason", [
    ("r/casp8/T/A_1.lga", SUMMARY + "\n", "A_1", 72.165, None),
    ("r/casp8/T/B.x.lga", SUMMARY + "\n" + SUMMARY.replace("72.165", "10.000") + "\n", "x", 72.165, None),
    ("r/casp8/T/nodot", SUMMARY + "\n", None, 72.165, "no_dot"),
    ("r/casp8/T/.hidden", SUMMARY + "\n", "", 72.165, None),
    ("r/casp8/T/C.lga", "no summary here", "C", None, "no_marker"),
    ("r/casp8/T/D.lga", "SUMMARY(GDT)", "D", None, "bad_score"),
    ("r/casp8/T/E.lga", SUMMARY.replace("72.165", "   nan"), "E", float("nan"), None),
    ("r/casp8/T/F.lga", SUMMARY.replace("72.165", " *****"), "F", None, "bad_score"),
    # A short summary line: the 75-character window reaches the next line's tokens.
    ("r/casp8/T/G.lga", "SUMMARY(GDT) 1 2 3\n4 5 6", "G", 4.0, None),
    ("r/casp8/T/H.lga", "SUMMARY(GDT) 1 2 3 4\nEND 5 6", "H", None, "bad_score"),
])
def test_report_fields(spark, path, body, cid, score, reason):
    df = spark.createDataFrame([(path, body, None)], "path string, body string, modified timestamp")
    row = R.with_report_fields(df).collect()[0]
    assert row["candidate_id"] == cid
    assert row["report_round"] == "casp8"
    if score is None:
        assert row["score"] is None
    elif math.isnan(score):
        assert math.isnan(row["score"])
    else:
        assert row["score"] == score
    assert row["reason"] == reason


def test_quality_labels_and_rounding(spark):
    scores = [-0.05, 0.0, 25.0, 25.001, 50.0, 75.0, 100.0, -1.0, -0.1, 100.001, float("nan"), None]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = [r[0] for r in df.select(L.quality_label(F.col("score"))).collect()]
    assert got == [4, 4, 4, 3, 3, 2, 1, None, None, None, None, None]
    better = [r[0] for r in df.select(L.quality_label(F.col("score"), True)).collect()]
    assert better == [1, 1, 1, 2, 2, 3, 4, None, None, None, None, None]
    hist = spark.createDataFrame([(24.5,), (25.5,), (0.5,)], "score double")
    assert sorted(tuple(r) for r in L.score_histogram(hist).collect()) == [(0.0, 1), (24.0, 1), (26.0, 1)]


def test_gray_values(spark):
    values = [-1.0, 0.0, 0.09, 0.29999999999, 1.27, 25.49, 25.5, 99.0, float("nan")]
    expected = [0, 0, 0, 3, 12, 254, 255, 255, 0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(gray_value(F.col("v"))).collect()] == expected
    assert codec.gray_values(np.array(values), 10.0).tolist() == expected


@pytest.mark.parametrize("text,n,matrix,reason", [
    ("0 1.5\n1.5 0\n", 2, [0.0, 1.5, 1.5, 0.0], None),
    ("", None, None, "empty"),
    (" \n", None, None, "empty"),
    ("1 x\n2 3\n", None, None, "bad_number"),
    ("1 2\n3\n", None, None, "not_square"),
    (None, None, None, "null"),
    ("7\n", 1, [7.0], None),
    ("1 2\n3 45", 2, [1.0, 2.0, 3.0, 4.0], None),
])
def test_matrix_text(spark, text, n, matrix, reason):
    df = spark.createDataFrame([("k", text)], "key string, text string")
    row = M.with_parsed_text(df).collect()[0]
    assert (row["n"], row["matrix"], row["reason"]) == (n, matrix, reason)


def test_target_split(spark):
    ids = ["T0387TS001_1", "T0390TS001_1", "T0450TS001_1", "T0950TS001_1", "t0950TS001_1", "T038",
           "T0391.pdb", "T0520TS1_1"]
    df = spark.createDataFrame([(i,) for i in ids], "candidate_id string")
    got = [r[0] for r in df.select(L.split_of(F.col("candidate_id"))).collect()]
    assert got == [None, "train", None, "test", None, "train", "train", None]


def test_lookup_is_a_literal_prefix(spark):
    preds = spark.createDataFrame(
        [("T0953s2TS001_1", 4, 4), ("T0962TS001_1", 4, 4), ("T0962s1TS001_1", 4, 4), ("T0950TS1_1", 3, 3)],
        "candidate_id string, prediction int, label int")
    assert [r[0] for r in LK.lookup(preds, "t0953S2", 4).collect()] == ["T0953s2TS001_1"]
    assert LK.lookup(preds, "T09%", 4).count() == 0
    assert LK.lookup(preds, "T0950", 4).count() == 0
    reqs = spark.createDataFrame([("T0962", 4), ("T0962s1", 4), ("T09%", 4)], "target string, class int")
    got = sorted(tuple(r) for r in LK.lookup_batch(preds, reqs).collect())
    assert got == [("T0962", 4, "T0962TS001_1", 4), ("T0962", 4, "T0962s1TS001_1", 4),
                   ("T0962s1", 4, "T0962s1TS001_1", 4)]


def test_metrics_example(spark):
    pairs = [(1, 1), (1, 2), (2, 2), (2, 2), (3, 2), (4, 4), (4, 1), (4, 4)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    w = MT.weighted(df).collect()[0]
    assert w["rows"] == 8
    assert w["accuracy"] == pytest.approx(0.625)
    assert w["weighted_precision"] == pytest.approx(0.625)
    assert w["weighted_recall"] == pytest.approx(0.625)
    assert w["weighted_f_measure"] == pytest.approx(0.591667, abs=1e-6)
    assert w["weighted_false_positive_rate"] == pytest.approx(0.125)
    per = {r["label"]: r for r in MT.per_label(df).collect()}
    assert per[3]["precision"] == 0.0 and per[3]["f_measure"] == 0.0
    acc = MT.accuracy(df).collect()[0]
    assert (acc["rows"], acc["correct"]) == (8, 5)


def test_pooling_laws(spark):
    df = spark.createDataFrame([(1, [255]), (3, [0, 51, 102, 153, 204, 255, 0, 0, 0]),
                                (10, list(range(100)))], "n int, pixels array<int>")
    rows = df.select("n", M.pooled_features("pixels", "n", 8).alias("f")).collect()
    for r in rows:
        assert len(r["f"]) == 64 and all(0.0 <= v <= 1.0 for v in r["f"])
    assert rows[0]["f"][0] == 1.0 and sum(rows[0]["f"][1:]) == 0.0
    # n = 10, g = 8: cell (0, 0) holds rows 0-1 and columns 0-1.
    assert rows[2]["f"][0] == pytest.approx((0 + 1 + 10 + 11) / 4 / 255)
