"""Contact maps and matrices: compute, parse, pack, unpack, gray, pool.

Maps are flat row-major ``array<double>`` columns with their side ``n``.  The
map of a structure is computed inside its row from the sorted residue array
(nested ``transform``), so only residues are shuffled, never residue pairs.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import codec
from foldgrade.functions.codec import CONTACT_CUTOFF
from foldgrade.functions.gray import gray_pixels
from foldgrade.functions.text import is_decimal, parse_decimal



def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def default_weight(d: Column) -> Column:
    """25.5 A minus the C-alpha distance, at least 0: times 10 this fills the 8-bit gray range exactly."""
    return F.greatest(F.lit(0.0), F.lit(CONTACT_CUTOFF) - d)


def distance(a: Column, b: Column) -> Column:
    dx = a["x"] - b["x"]
    dy = a["y"] - b["y"]
    dz = a["z"] - b["z"]
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def contact_map_column(residues: Column,
                       weight: Callable[[Column], Column] = default_weight) -> Column:
    """Row-major n x n weights of all residue pairs of one structure."""
    return bind(residues, lambda rs: F.flatten(F.transform(
        rs, lambda a: F.transform(rs, lambda b: weight(distance(a, b))))))


def with_contact_map(df: DataFrame, residues: str = "residues",
                     weight: Callable[[Column], Column] | None = None,
                     columns: Sequence[str] = ("contact_map",)) -> DataFrame:
    """Add ``n`` and the named ones of contact_map, pixels, pixel_sum and png, and drop the residue array.

    The default weight runs as one vectorized kernel per structure in Arrow
    batches; a custom ``Column -> Column`` weight runs as built-in nested
    ``transform`` expressions.  Both give identical values for the default.
    """
    if weight is None or weight is default_weight:
        return codec.contact_maps_arrow(df, residues, columns=columns)
    out = with_contact_map_sql(df, residues, weight).drop(residues)
    made = {"pixels": gray_pixels(F.col("contact_map")), "pixel_sum": pixel_sum(gray_pixels(F.col("contact_map"))),
            "png": codec.gray_png(F.col("n"), gray_pixels(F.col("contact_map")))}
    return out.select(*(c for c in out.columns if c != "contact_map"),
                      *(made.get(name, F.col(name)).alias(name) for name in columns))


def with_contact_map_sql(df: DataFrame, residues: str = "residues",
                         weight: Callable[[Column], Column] = default_weight) -> DataFrame:
    """The built-in expression form of ``with_contact_map`` (keeps the residues)."""
    return df.withColumns({
        "n": F.size(residues).cast("int"),
        "contact_map": contact_map_column(F.col(residues), weight),
    })


def pixel_sum(pixels: Column) -> Column:
    return F.aggregate(pixels, F.lit(0).cast("bigint"), lambda acc, v: acc + v)


# --- maps printed by the external tool -------------------------------------

def _text_parts(text: Column) -> dict[str, Column]:
    body = F.substring(text, F.lit(1), F.length(text) - 1)
    lines = F.split(body, "\n", -1)
    rows = F.transform(lines, lambda ln: F.split(F.btrim(ln, F.lit(" \t\r\n\u000b\f")), "[ \\t\\r\\n\\x0B\\f]+", -1))
    rows = F.transform(rows, lambda r: F.filter(r, lambda t: t != ""))
    return {"body": body, "rows": rows}


def with_parsed_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n``, ``matrix`` and ``reason`` for text of n lines of n numbers.

    The last character is dropped first (the tool ends with a newline; when it
    does not, its last digit is lost).
    """
    parts = _text_parts(F.col(text))
    df = df.withColumns({"_body": parts["body"], "_rows": parts["rows"]})
    n = F.size("_rows")
    tokens = F.flatten(F.col("_rows"))
    bad_number = F.exists(tokens, lambda t: ~is_decimal(t))
    not_square = F.exists("_rows", lambda r: F.size(r) != n)
    reason = (F.when(F.col(text).isNull(), F.lit("null"))
              .when(F.btrim(F.col("_body"), F.lit(" \t\r\n\u000b\f")) == "", F.lit("empty"))
              .when(bad_number, F.lit("bad_number"))
              .when(not_square, F.lit("not_square")))
    return (df.withColumn("reason", reason)
            .withColumn("n", F.when(F.col("reason").isNull(), n.cast("int")))
            .withColumn("matrix", F.when(F.col("reason").isNull(),
                                         F.transform(tokens, parse_decimal)))
            .drop("_body", "_rows"))


# --- grid mean pooling -----------------------------------------------------

def pooled_features_sql(pixels: str, side: str, g: int) -> str:
    """SQL for the g*g grid means of an n x n pixel array, divided by 255.

    Pixel (i, j) falls in cell (floor(i*g/n), floor(j*g/n)), so cell c spans
    indices ceil(c*n/g) .. ceil((c+1)*n/g) - 1 along each axis.  Per image
    row, the sums of each column cell are taken first (slices of the row);
    then each cell sums its rows' partial sums, so the work is linear in the
    pixel count.  The row sums are bound once through a one-element
    ``transform`` so they are not recomputed inside the per-cell lambdas.
    Empty cells (n < g) give 0.
    """
    def start(c: str) -> str:
        return f"CAST(({c} * {side} + {g - 1}) div {g} AS INT)"

    def length(c: str) -> str:
        return f"({start(f'({c} + 1)')} - {start(c)})"

    row_sums = (
        f"transform(sequence(0, {side} - 1), i -> transform(sequence(0, {g - 1}), b -> "
        f"aggregate(slice({pixels}, i * {side} + {start('b')} + 1, {length('b')}), 0L, (s, v) -> s + v)))"
    )
    cells = (
        f"flatten(transform(sequence(0, {g - 1}), a -> transform(sequence(0, {g - 1}), b -> "
        f"IF({length('a')} * {length('b')} = 0, 0D, "
        f"aggregate(slice(rc, {start('a')} + 1, {length('a')}), 0L, (s, r) -> s + element_at(r, b + 1)) "
        f"/ ({length('a')} * {length('b')}) / 255D))))"
    )
    return f"element_at(transform(array({row_sums}), rc -> {cells}), 1)"


def pooled_features(pixels: str = "pixels", side: str = "n", g: int = 8) -> Column:
    """g*g grid mean pooling of the named pixel and side columns."""
    return F.expr(pooled_features_sql(pixels, side, g))
