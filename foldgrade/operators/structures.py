"""Structure files (as lines) to one C-alpha atom per residue.

A line counts when it is an ``ATOM`` record named ``CA``, at least 54
characters long (after dropping a trailing CR), with parseable residue number
and coordinates, and lies before the file's first ``ENDMDL``.  Per residue the
counted line with the smallest line number wins, so alternate location A
beats B.

Plan: keep only ``ATOM`` lines named ``CA`` and ``ENDMDL`` lines (cheap
prefix and column tests), parse the fixed columns once in a projection, and gather each file's
valid C-alpha atoms with one hash aggregation (partial aggregation runs
map-side).  The first ``ENDMDL``, the order by residue number and the
smallest-line rule are applied inside each file's array, so the lines are
shuffled once.  A group holds one file's C-alpha lines, bounded by the size
of that file, never by a target or a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import pdb
from foldgrade.operators.maps import bind

MIN_ATOM_LINE = 54


def _atom_rows(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    ca_record = line.startswith("ATOM  ") & (pdb.atom_name(line) == "CA")
    df = lines.select("path", "line_no", "line").where(ca_record | line.startswith("ENDMDL"))
    has_cr = line.endswith("\r")
    length = F.length(line) - F.when(has_cr, 1).otherwise(0)
    body = F.when(has_cr, F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    df = df.select("path", "line_no", body.alias("line"), length.alias("length"))
    is_ca = pdb.is_atom(F.col("line")) & (pdb.atom_name(F.col("line")) == "CA") & (F.col("length") >= MIN_ATOM_LINE)
    return df.select(
        "path", "line_no",
        F.col("line").startswith("ENDMDL").alias("is_end"),
        is_ca.alias("is_ca"),
        pdb.residue_no(F.col("line")).alias("residue_no"),
        pdb.coordinate(F.col("line"), "x").alias("x"),
        pdb.coordinate(F.col("line"), "y").alias("y"),
        pdb.coordinate(F.col("line"), "z").alias("z"),
    )


def _counted() -> Column:
    return (F.col("is_ca") & F.col("residue_no").isNotNull() & F.col("x").isNotNull()
            & F.col("y").isNotNull() & F.col("z").isNotNull())


def paths_with_residues(lines: DataFrame) -> DataFrame:
    """Paths of the files with a counted atom before their first ``ENDMDL``.

    Two minima a file, merged map-side, decide this: no residue is gathered."""
    first_atom = F.min(F.when(_counted(), F.col("line_no")))
    first_endmdl = F.min(F.when(F.col("is_end"), F.col("line_no")))
    return (_atom_rows(lines).groupBy("path").agg(first_atom.alias("first_atom"), first_endmdl.alias("first_endmdl"))
            .where(F.col("first_atom").isNotNull() & F.coalesce(F.col("first_atom") < F.col("first_endmdl"), F.lit(True)))
            .select("path"))


def residue_arrays(lines: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """One row per path with ``residues``: first-model CA atoms sorted by residue_no.

    With ``paths`` (column path), lines of other files are dropped before they are gathered.

    A file with no C-alpha or ENDMDL line has no row; a file whose C-alpha
    lines are all refused has an empty array.  Callers that must tell such a
    file from a missing one check the file's existence separately.
    """
    atoms = _atom_rows(lines)
    if paths is not None:
        atoms = atoms.join(paths, "path", "left_semi")
    atom = F.struct("residue_no", "line_no", "x", "y", "z")
    per_path = atoms.groupBy("path").agg(
        F.min(F.when(F.col("is_end"), F.col("line_no"))).alias("first_endmdl"),
        F.collect_list(F.when(_counted(), atom)).alias("atoms"),
    )
    first_model = F.filter(
        "atoms", lambda a: F.col("first_endmdl").isNull() | (a["line_no"] < F.col("first_endmdl")))

    def residues(ordered: Column) -> Column:
        # Sorted by (residue_no, line_no): the first entry of each residue is its smallest line.
        firsts = F.filter(ordered, lambda a, i: (i == 0) | (F.element_at(ordered, i)["residue_no"] != a["residue_no"]))
        return F.transform(firsts, lambda a: F.struct(*(a[name].alias(name) for name in ("residue_no", "x", "y", "z"))))

    # Bound: a filter on the result moves below this step, and would sort the atoms anew for each of them.
    return per_path.select("path", bind(F.array_sort(first_model), residues).alias("residues"))


def candidate_id_of(path_col):
    return F.substring_index(path_col, "/", -1)


def scan_residues(lines: DataFrame, listed_paths: DataFrame) -> DataFrame:
    """The residue table of every listed file: path, candidate_id, residue_no, x, y, z."""
    arrays = residue_arrays(lines, listed_paths)
    return arrays.select(
        "path", candidate_id_of(F.col("path")).alias("candidate_id"),
        F.inline("residues"))


def structure_rejects(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted keys whose file is missing ('no_file') or has no counted atom ('no_ca').

    ``accepted`` has columns stripped_key and kind.
    """
    keys = accepted.select("stripped_key", "kind").distinct()
    with_atoms = paths_with_residues(lines).withColumnRenamed("path", "stripped_key")
    present = lines.select(F.col("path").alias("stripped_key")).distinct()
    missing = keys.join(with_atoms, "stripped_key", "left_anti")
    return (missing.join(present.withColumn("_present", F.lit(True)), "stripped_key", "left")
            .select("stripped_key", "kind",
                    F.when(F.col("_present"), F.lit("no_ca")).otherwise(F.lit("no_file")).alias("reason")))
