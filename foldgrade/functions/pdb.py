"""Fixed-column fields of PDB ATOM records (1-based columns)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\\r$", "")


def field(line: Column, first: int, last: int) -> Column:
    """Columns first..last of a line, spaces trimmed."""
    return F.btrim(F.substring(line, first, last - first + 1), F.lit(" "))


def is_atom(line: Column) -> Column:
    return line.startswith("ATOM  ")


def atom_name(line: Column) -> Column:
    return field(line, 13, 16)


def residue_no(line: Column) -> Column:
    return field(line, 23, 26).try_cast("int")


def coordinate(line: Column, axis: str) -> Column:
    first = {"x": 31, "y": 39, "z": 47}[axis]
    return field(line, first, first + 7).try_cast("double")
