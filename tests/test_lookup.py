"""Bulk lookups answer as single lookups do."""

from foldgrade.operators.lookup import lookup, lookup_batch
from tests.helpers import assert_same_rows, rows_of


def test_batch_equals_single_lookups(spark):
    ids = ["T0955TS001_1", "t0955s1TS002_1", "T095", "T0", "", None, "T0955TS001_1"]
    predictions = spark.createDataFrame([(i, n % 2 + 1, n % 2 + 1) for n, i in enumerate(ids)],
                                        "candidate_id string, label int, prediction int")
    requests = [(target, k) for target in ("T0955", "T0955s1", "t09", "", "T%") for k in (1, 2)]
    expected = [(target, k, r["candidate_id"], r["label"]) for target, k in requests
                for r in lookup(predictions, target, k).collect()]
    asked = spark.createDataFrame(requests + [(None, 1)], "target string, class int")
    assert_same_rows(rows_of(lookup_batch(predictions, asked)), expected)
    assert lookup_batch(predictions, asked.limit(0)).count() == 0
