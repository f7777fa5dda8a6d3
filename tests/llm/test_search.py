"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from foldgrade.llm import search

DOCS = "doc_id long, text string, score long"
ITEMS = "item_id long, text string, rank int"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top=10):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    number, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    result = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result, key=str)


def found(docs, items, **settings):
    return sorted(map(tuple, search.search(docs, items, **settings).collect()), key=str)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts of common and rare words, with ties, copies, nulls and one text above 1 MB."""
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}" for a in ("ba", "kö", "SHI", "t4", "日本") for b in range(40)])
    share = 1 / np.arange(1, len(words) + 1)
    rows = [(int(i), " ".join(rng.choice(words, rng.integers(1, 60), p=share / share.sum())), None) for i in rng.permutation(600)]
    rows += [(1000 + i, rows[i % 3][1], 1) for i in range(40)]
    return rows + [(2000, None, 1), (2001, "", 1), (2002, " .,-\n", 1), (None, rows[5][1], 1), (2003, "ba1, ba2. x" * 130_000, 1), rows[9]]


@pytest.fixture(scope="module")
def items(docs):
    texts = ["ba0", "BA0 ba0 ba1", "unknown", "", None, "t439 t439 日本39", "ba-39 kö7_kö8", *(row[1] for row in docs[:30])]
    return [(i % 33, text, 0) for i, text in enumerate(texts)]


@pytest.mark.parametrize("postings", [search.SEGMENT_POSTINGS, 500])
def test_ranks_equal_brute_force(spark, docs, items, postings):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    got = found(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), segment_postings=postings)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(docs, items)


def test_several_blocks_of_items(spark, docs, items, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 3000)
    assert found(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)) == brute_force(docs, items)


def test_empty_tables(spark, docs, items):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(docs[:3], DOCS)
    assert found(none, spark.createDataFrame(items, ITEMS)) == []
    assert found(some, spark.createDataFrame([], ITEMS)) == []
