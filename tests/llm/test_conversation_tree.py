"""The tree of shared openings against one built from whole conversations."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldgrade.llm import conversation_tree
from foldgrade.llm.running_sums import power, running_sums

SCHEMA = "conv_id long, turn int, role string, text string, model string"


def brute_force(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole[c] = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    result = []
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = 0 if children[node] else 1
        below[node] = (leaves + sum(below[x][0] for x in children[node]), saved + sum(below[x][1] for x in children[node]))
        ends = ",".join(str(c) for c in members[node] if len(whole[c]) == len(node))
        result.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                       *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def tree(frame):
    conv_id = F.col("conv_id")
    found = conversation_tree.opening_tree(frame, conv_id - conv_id % 20, F.crc32(conv_id.cast("string").cast("binary")) % 4)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: common openings, equal conversations, one that holds a third of all rows, nulls, ties and repeats."""
    rng = np.random.default_rng(5)
    texts = ["hello there", "", None, "a  b\tc", "é", "how are you", "hello there friend"]
    made = [(c, t, str(rng.choice(["user", "assistant"])), texts[rng.integers(7)], "m")
            for c in [*range(0, 70), *range(81, 99)] for t in range(rng.integers(1, 6))]
    made += [(c, t, "user", "same", None) for c in range(200, 280) for t in range(5)]
    made += [(300, t, None, f"turn {t % 11}", None) for t in range(400)]
    made += [(301, None, "user", "x", None), (301, 2, "user", "b", None), (301, 2, "user", "a", None), (301, 2, "user", "a", None)]
    return made + [made[7]] * 3 + [(None, 1, "user", "lost", None)]


def test_tree_of_openings(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert tree(frame) == brute_force(rows)
    assert tree(frame.limit(0)) == []


def test_given_tables(spark, odd):
    frame = spark.read.parquet(f"{odd}/conversations.parquet")
    rows = [(*row, None) for row in frame.select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, conversation_tree.conversation_tree(spark, odd).collect()), key=str) == brute_force(rows)


def test_running_sums_of_groups_in_many_partitions(spark):
    rows = [(k, i, i * i - 3) for k, n in ((1, 3), (2, 500), (5, 1), (6, 40)) for i in range(n)]
    frame = spark.createDataFrame(rows, "k long, i long, v long").withColumn("w", F.col("v")).repartition(3)
    found = running_sums(frame, "k", [F.col("i")], {"v": 1, "w": 3}, ["i"]).collect()
    assert len(found) == len(rows)
    for r in found:
        values = [i * i - 3 for i in range(r.i + 1)]
        assert (r.place, r.v, r.v_before) == (r.i, sum(values), sum(values[:-1]))
        assert r.w % 2**64 == sum(v * 3**i for i, v in enumerate(values)) % 2**64
    assert power(3, np.array([-2, 0, 5])).tolist() == [pow(3, -2, 2**64), 1, 243]
