"""The table of current candidates, group ranks and shortlists against brute force."""

import itertools
import math
import statistics
from collections import defaultdict

from foldgrade.operators import consensus as C
from foldgrade.operators import reevaluation as R
from foldgrade.plans import candidates, catalog, common
from tests.test_evaluation import RESIDUES, chain, moved


def test_current_candidates_equal_brute_force(spark, odd):
    catalogued = {(r.candidate_id, r.candidate_source, r.is_native): r.n for r in catalog.build_candidate_catalog(spark, odd).collect()}
    rows = R.evaluated_rows(common.model_keys(spark, odd), common.scores(spark, odd)).collect()
    rows += R.native_rows(common.native_keys(spark, odd)).collect()
    every = defaultdict(list)
    for r in rows:
        if (r.candidate_id, r.candidate_source, r.is_native) in catalogued:
            every[r.candidate_id].append(r)
    expected = set()
    for candidate_id, some in every.items():
        best = max(some, key=lambda r: (not math.isnan(r.score), (r.modified is not None, r.modified.timestamp() if r.modified else 0),
                                        (r.report_path is not None, r.report_path or ""), r.stripped_key, r.score))
        expected.add((candidate_id, best.protein_id, best.candidate_source, repr(best.score), catalogued[candidate_id, best.candidate_source, best.is_native],
                      best.is_native, best.report_path, best.modified, len({r.report_path for r in some} - {None})))
    found = [(*r[:3], repr(r.score), *r[4:]) for r in candidates.update_reevaluated_scores(spark, odd).collect()]
    assert len(found) == len(expected) and set(found) == expected
    narrow = candidates.current_scores(spark, odd).select("candidate_id", "score", "report_path").collect()
    assert {(r[0], repr(r[1]), r[2]) for r in narrow} == {(r[0], r[3], r[6]) for r in expected}


def test_reports_in_any_order_and_twice(spark, tmp_path):
    made = [("c1", "t", "r", 40.0, False, "p1", None, "k1"), ("c1", "t", "r", float("nan"), False, "p3", None, "k1"), ("c1", "t", "r", 41.0, False, "p2", None, "k1"),
            ("c2", "t", "r", float("nan"), False, "p4", None, "k2"), ("c3", "t", "r", 9.0, False, "p5", None, "gone")]
    schema = "candidate_id string, protein_id string, candidate_source string, score double, is_native boolean, report_path string, modified timestamp, stripped_key string"
    residues = spark.createDataFrame([("k1", chain(1, 4)), ("k2", chain(2, 3))], f"path string, residues {RESIDUES}")
    for i, parts in enumerate([[made], [made[:1], made[1:], made[:1]], [made[2:], made[:2]]]):
        root = str(tmp_path / str(i))
        for part in parts:
            candidates.apply_rows(spark.createDataFrame(part, schema), residues, root)
        found = {r.candidate_id: (r.report_path, r.n, len(r.contact_map)) for r in candidates.current_rows(spark, root).collect()}
        assert found == {"c1": ("p2", 4, 16), "c2": ("p4", 3, 9)}


def test_group_ranks(spark):
    scores = {("a", "01"): 50.0, ("a", "1"): 70.0, ("a", "222"): 60.0, ("b", "01"): 80.0, ("b", "1"): 80.0, ("c", "222"): 5.0}
    rows = [(f"{t}TS{g}_1", t, "r", s) for (t, g), s in scores.items()]
    rows += [("aTS9_2", "a", "r", 99.0), ("aTS_1", "a", "r", 99.0), ("xaTS9_1", "a", "r", 99.0), ("aTS7_1", "a", "r", 101.0), ("aTS7_1\n", "a", "r", 1.0), ("a.pdb", None, "r", 100.0)]
    found = {r.group_id: r for r in R.rank_groups(spark.createDataFrame(rows, "candidate_id string, protein_id string, candidate_source string, score double")).collect()}
    z = 10 / statistics.pstdev([50, 70, 60])
    assert {g: (r.targets, r.mean_score, r.total_z, r["rank"]) for g, r in found.items()} == {
        "1": (2, 75.0, round(z, 6), 1), "01": (2, 65.0, 0.0, 2), "222": (2, 32.5, 0.0, 2)}


def test_shortlist_equals_brute_force(spark):
    base = chain(3, 20)
    models = {f"m{i}": ("t1", i, moved(base, noise=0.25 * (i % 5), seed=i)[i % 3:]) for i in range(1, 12)}
    models |= {"near": ("t2", 2, chain(5, 9)), "first": ("t2", 1, chain(5, 9)), "elsewhere": ("t2", 3, chain(5, 9, first=700))}

    def difference(a, b):
        shared = sorted({r[0] for r in a} & {r[0] for r in b})
        a, b = ({r[0]: r[1:] for r in x} for x in (a, b))
        apart = [abs(max(0, 25.5 - math.dist(a[i], a[j])) - max(0, 25.5 - math.dist(b[i], b[j]))) for i, j in itertools.combinations(shared, 2)]
        return round(statistics.mean(apart), 6) if apart else None

    expected = {}
    for target in ("t1", "t2"):
        picked = []
        for path, (_, rank, residues) in sorted(((p, m) for p, m in models.items() if m[0] == target), key=lambda x: x[1][1]):
            apart = [d for d in (difference(residues, models[other][2]) for other in picked) if d is not None]
            if len(picked) < 3 and all(d >= 0.5 for d in apart):
                picked.append(path)
                expected[path] = (len(picked), rank, min(apart, default=None))
    ranked = spark.createDataFrame([(p, "r", t, p, rank) for p, (t, rank, _) in models.items()],
                                   "path string, candidate_source string, protein_id string, candidate_id string, rank int")
    residues = spark.createDataFrame([(p, r) for p, (_, _, r) in models.items()], f"path string, residues {RESIDUES}")
    found = {r.path: (r.pick, r.consensus_rank, r.nearest_difference) for r in C.shortlist(ranked, residues, 3).collect()}
    assert {p: v[:2] for p, v in found.items()} == {p: v[:2] for p, v in expected.items()}
    for path, (*_, nearest) in expected.items():
        assert (nearest is None) == (found[path][2] is None) and (nearest is None or abs(nearest - found[path][2]) < 2e-6)
