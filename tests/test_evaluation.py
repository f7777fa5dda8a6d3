"""Judging models against natives, against each other and by reports, checked by brute force on small built structures."""

import itertools
import math
import statistics
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldgrade.operators import consensus as C
from foldgrade.operators import evaluation as E
from foldgrade.operators import networks as N

RESIDUES = "array<struct<residue_no:int,x:double,y:double,z:double>>"


def chain(seed, n=40, first=1):
    """A made-up chain of C-alpha atoms, 3.8 A apart."""
    steps = np.random.default_rng(seed).normal(size=(n, 3))
    xyz = np.cumsum(3.8 * steps / np.linalg.norm(steps, axis=1)[:, None], axis=0)
    return [(first + i, *map(float, p)) for i, p in enumerate(xyz)]


def moved(residues, mirror=False, noise=0.0, seed=0):
    rng = np.random.default_rng(seed)
    turn, _ = np.linalg.qr(rng.normal(size=(3, 3)))
    turn[:, 0] *= np.linalg.det(turn) * (-1 if mirror else 1)
    xyz = np.array([r[1:] for r in residues]) @ turn + [100.0, -7.0, 3.0] + noise * rng.normal(size=(len(residues), 3))
    return [(r[0], *map(float, p)) for r, p in zip(residues, xyz)]


@pytest.fixture(scope="module")
def pairs(spark):
    native = chain(1)
    models = {"copy": moved(native), "mirrored": moved(native, mirror=True), "rough": moved(native, noise=1.5),
              "part": moved(native)[5:25], "two": moved(native)[:2], "other numbers": chain(2, first=500)}
    rows = [(path, "n", path, model, native) for path, model in models.items()]
    return spark.createDataFrame(rows, f"path string, native_path string, candidate_id string, residues {RESIDUES}, native_residues {RESIDUES}")


def test_scores_against_natives(pairs):
    found = {r.path: r for r in E.score_against_natives(pairs).collect()}
    assert set(found) == {"copy", "mirrored", "rough", "part"}
    assert (found["copy"].gdt_ts, found["copy"].rmsd, found["copy"].common_residues) == (100.0, 0.0, 40)
    assert (found["part"].gdt_ts, found["part"].rmsd, found["part"].common_residues) == (50.0, 0.0, 20)
    assert found["mirrored"].gdt_ts < 60 and found["mirrored"].rmsd > 2
    assert 1.5 < found["rough"].rmsd < 1.5 * math.sqrt(3) * 1.3


def test_local_scores_equal_brute_force(pairs):
    native = chain(1)
    found = {(r.path, r.residue_no): r for r in E.score_residues(pairs).collect()}
    models = {r.path: r.residues for r in pairs.collect()}
    expected = 0
    for path, model in models.items():
        at = {r[0]: r[1:] for r in model}
        for number, *here in native:
            if number not in at:
                continue
            near = [(other, math.dist(here, there)) for other, *there in native if other != number and math.dist(here, there) <= 15]
            met = [sum(other in at and abs(math.dist(at[number], at[other]) - apart) <= limit for other, apart in near) / len(near)
                   for limit in (0.5, 1, 2, 4)]
            row = found[path, number]
            assert row.neighbours == len(near) and row.local_score == pytest.approx(statistics.mean(met), abs=1e-9)
            expected += 1
    assert expected == len(found)
    assert all(found["mirrored", r[0]].local_score == 1.0 for r in native)


@pytest.mark.parametrize("block_models", [256, 3])
def test_consensus_equals_brute_force(spark, block_models):
    base = chain(3, 20)
    models = [("t1", f"m{i}", moved(base, noise=0.3 * i, seed=i)[i % 3:20 - i % 4]) for i in range(9)]
    models += [("t1", "m-copy", models[2][2]), ("t2", "alone", chain(4, 5))]
    frame = spark.createDataFrame([(path, path.upper(), "r", target, residues) for target, path, residues in models],
                                  f"path string, candidate_id string, candidate_source string, protein_id string, residues {RESIDUES}")
    weights = {}
    for target, path, residues in models:
        weights[target, path] = {(a[0], b[0]): max(0.0, 25.5 - math.dist(a[1:], b[1:])) for a, b in itertools.combinations(residues, 2)}
    expected = []
    for target in ("t1", "t2"):
        own = {path: w for (t, path), w in weights.items() if t == target}
        every = {pair for w in own.values() for pair in w}
        mean = {pair: statistics.mean(w[pair] for w in own.values() if pair in w) for pair in every}
        off = sorted((round(statistics.mean(abs(w[pair] - mean[pair]) for pair in w), 6), path) for path, w in own.items())
        expected += [(path, target, len(own), rank, deviation) for rank, (deviation, path) in enumerate(off, 1)]
    found = [(r.path, r.protein_id, r.models, r["rank"], r.deviation) for r in C.rank_by_consensus(frame, block_models).collect()]
    assert [r[:4] for r in sorted(found)] == [r[:4] for r in sorted(expected)]
    assert [r[4] for r in sorted(found)] == pytest.approx([r[4] for r in sorted(expected)], abs=2e-6)


def test_residue_errors(spark):
    body = "HEAD\nLGA M 12 M 12 0.5\r\nLGA M 12 M 13 1.5 \n LGA\tM -1 M 13 .25\nLGA M 12 M 13 1.5 9\nLGA M 12 M x 1.5\nLGA MM 1 M 13 1\nlga M 1 M 13 1\nLGA M 1 M 13 -1"
    rows = [("r/casp8/T1/a.lga", body), ("r/casp8/T1/a.lga", body), ("r/casp8/T1/b.lga", "LGA A 1 B 13 4"), ("r/casp8/T1", body), ("r/casp9/T1/c", "")]
    found = sorted(map(tuple, E.residue_errors(spark.createDataFrame(rows, "path string, body string")).collect()))
    assert found == [("casp8", "T1", 12, 1, 0.5, 0.5), ("casp8", "T1", 13, 3, pytest.approx(5.75 / 3), 1.5)]


def test_network_features_do_not_depend_on_the_batch(spark, sf001):
    from onnxruntime import InferenceSession
    network = bytes(spark.read.parquet(f"{sf001}/image_networks.parquet").first()["model"])
    rng = np.random.default_rng(1)
    images = [(i, n, rng.integers(0, 256, n * n, np.uint8).tobytes()) for i, n in enumerate([1, 7, 30, 7, 30, 64, 7])]
    frame = spark.createDataFrame(images, "i int, height int, data binary").coalesce(1)
    session = InferenceSession(network, providers=["CPUExecutionProvider"])
    for row in N.with_network_features(frame, network).collect():
        _, n, data = images[row.i]
        alone = session.run(None, {"image": np.frombuffer(data, np.uint8).reshape(1, 1, n, n).astype(np.float32)})[0][0]
        assert len(row.features) == 64 and row.features == pytest.approx(alone, rel=1e-4, abs=1e-5)
    assert N.with_network_features(frame.limit(0), network).count() == 0


def straight(length):
    return [{"residue_no": i, "x": 3.8 * i, "y": 0.0, "z": 0.0} for i in range(length)]


def test_local_scores_do_not_repeat_the_structures():
    pair = {"path": "m", "native_path": "n", "candidate_id": "m", "residues": straight(500), "native_residues": straight(500)}
    kind = pa.list_(pa.struct({"residue_no": pa.int32(), "x": pa.float64(), "y": pa.float64(), "z": pa.float64()}))
    schema = pa.schema({"path": pa.string(), "native_path": pa.string(), "candidate_id": pa.string(), "residues": kind, "native_residues": kind})
    batch = pa.RecordBatch.from_pylist([pair], schema)
    before = pa.total_allocated_bytes()
    found = E._residue_batches(iter([batch]))
    assert len(next(found)) == 500
    assert pa.total_allocated_bytes() - before < 1 << 20


def test_a_block_holds_one_map_at_a_time():
    rows = pa.Table.from_pylist([{"candidate_source": "casp8", "protein_id": "T1", "residues": straight(100)}] * 200)
    tracemalloc.start()
    found = C._block_sums(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["count"].to_pylist()) == {200}
    # 200 maps of 100 x 100 doubles would take 16 MB.
    assert peak < 8 << 20


def test_scoring_a_large_batch_converts_few_structures_at_a_time():
    rows, n = 2000, 200
    numbers = pa.array(np.tile(np.arange(n, dtype=np.int32), rows))
    atoms = pa.StructArray.from_arrays([numbers, *map(pa.array, np.random.default_rng(0).normal(size=(3, rows * n)))], ["residue_no", "x", "y", "z"])
    column = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * n), atoms)
    names = pa.array([f"made-up-{row}" for row in range(rows)])
    batch = pa.record_batch([names, names, names, column, column], [*E.PAIR, "residues", "native_residues"])
    tracemalloc.start()
    scored = pa.Table.from_batches(E._score_batches([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored["path"].to_pylist() == names.to_pylist() and set(scored["gdt_ts"].to_pylist()) == {100.0}
    assert peak < 5e6
