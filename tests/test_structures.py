"""Structure scan against a brute-force reading of test-built structure files."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from foldgrade.functions import codec
from foldgrade.operators import structures as S
from foldgrade.session import maps_writer


def atom(serial, name, res, x, y, z, alt=" ", record="ATOM  "):
    return f"{record}{serial:5d} {name:<4s}{alt}ALA A{res:4d}    {x:8.3f}{y:8.3f}{z:8.3f}  1.00 10.00           C"


# Made-up structure files exercising the reading rules: alternate locations,
# a second model, water, a short line, CR endings, an unparseable coordinate.
FILES = {
    "m/casp8/T1/A": [
        "MODEL  1",
        atom(1, "N", 1, 9.0, 9.0, 9.0),
        atom(2, "CA", 1, 0.0, 0.0, 0.0),
        atom(3, "CA", 2, 3.8, 0.0, 0.0, alt="A"),
        atom(4, "CA", 2, 3.9, 0.1, 0.0, alt="B"),
        atom(5, "CA", 3, 7.6, 0.0, 0.0)[:50],
        atom(6, "CA", 4, 7.6, 1.0, 0.0) + "\r",
        atom(7, "CA", 5, 1.0, 2.0, 3.0).replace("   2.000", "  xx.xxx"),
        atom(8, "O", 6, 1.0, 1.0, 1.0, record="HETATM"),
        "ENDMDL",
        "MODEL  2",
        atom(9, "CA", 7, 5.0, 5.0, 5.0),
        "ENDMDL",
        "END",
    ],
    "m/casp8/T1/B": ["HEADER none", "END"],
}


def brute_force(lines):
    end = next((i for i, ln in enumerate(lines, 1) if ln.rstrip("\r").startswith("ENDMDL")), None)
    best = {}
    for no, raw in enumerate(lines, 1):
        ln = raw[:-1] if raw.endswith("\r") else raw
        if not ln.startswith("ATOM  ") or ln[12:16].strip() != "CA" or len(ln) < 54:
            continue
        if end is not None and no >= end:
            continue
        try:
            res = int(ln[22:26].strip())
            xyz = tuple(float(ln[a:b].strip()) for a, b in ((30, 38), (38, 46), (46, 54)))
        except ValueError:
            continue
        if res not in best:
            best[res] = xyz
    return sorted((r, *xyz) for r, xyz in best.items())


def lines_frame(spark):
    rows = [(p, i, ln) for p, lines in FILES.items() for i, ln in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_scan_matches_brute_force(spark):
    arrays = {r["path"]: [tuple(a) for a in r["residues"]]
              for r in S.residue_arrays(lines_frame(spark)).collect()}
    for path, lines in FILES.items():
        assert arrays.get(path, []) == brute_force(lines)
    assert [a[0] for a in arrays["m/casp8/T1/A"]] == [1, 2, 4]
    assert arrays["m/casp8/T1/A"][1][1] == 3.8


def test_rejects_reason(spark):
    accepted = spark.createDataFrame(
        [("m/casp8/T1/A", "model"), ("m/casp8/T1/B", "model"), ("m/casp8/T1/C", "model")],
        "stripped_key string, kind string")
    got = sorted(tuple(r) for r in S.structure_rejects(lines_frame(spark), accepted).collect())
    assert got == [("m/casp8/T1/B", "model", "no_ca"), ("m/casp8/T1/C", "model", "no_file")]


def test_tables_with_maps_are_read_a_few_rows_at_a_time(spark, tmp_path):
    maps_writer(spark.range(0, 40, 1, 1)).parquet(str(tmp_path / "maps"))
    [file] = (tmp_path / "maps").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert [stored.row_group(i).num_rows for i in range(stored.num_row_groups)] == [16, 16, 8]


def test_png_round_trip(spark, tmp_path):
    from foldgrade.sources import files, images as I
    df = spark.createDataFrame([("x+y", 2, [0, 12, 128, 255])], "name string, n int, pixels array<int>")
    files.write_files(df, str(tmp_path), F.concat(F.lit("split=test/label=4/"), "name"), codec.gray_png(F.col("n"), F.col("pixels")))
    row = I.read_images(spark, str(tmp_path)).collect()[0]
    assert (row["file_name"], row["height"], row["width"], row["n_channels"], row["mode"]) == ("x+y", 2, 2, 1, 0)
    assert bytes(row["data"]) == bytes([0, 12, 128, 255])
    assert (row["split"], row["label"]) == ("test", 4)


def test_atoms_are_sorted_once_below_a_filter(spark):
    lines = spark.createDataFrame([("a", 1, "ENDMDL")], "path string, line_no int, line string")
    found = S.residue_arrays(lines).where("size(residues) > 0")
    assert "element_at(array_sort" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_part_of_a_batch_converts_only_its_own_atoms():
    atom = {"residue_no": 1, "x": 1.0, "y": 2.0, "z": 3.0}
    part = pa.array([[{**atom, "x": float(row)}] * 4 for row in range(100)]).slice(50, 2)
    found = codec.coordinates(part)
    assert [xyz.tolist() for xyz in found] == [[[row] * 4, [2.0] * 4, [3.0] * 4] for row in (50.0, 51.0)]
    assert found[0].base.size == 2 * 4 * 3
