"""Byte formats that Spark has no built-in for: packed float64 maps and PNG.

Each function is an Arrow-batched UDF: a whole batch of rows crosses into
Python at once and is converted with NumPy/zlib, never row by row through
pickling.  Everything else about these columns (lengths, validity, reasons)
is decided by built-in expressions before or after the UDF.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldgrade.functions.gray import GRAY_SCALE

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Map entries computed at a time: 4 MB of doubles.
MAP_CELLS = 1 << 19

# The default weight of a contact is this many A minus the C-alpha distance; the image conversion multiplies it by GRAY_SCALE.
CONTACT_CUTOFF = 25.5


def _list_values(arr: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = arr.offsets.to_numpy()
    values = arr.values.to_numpy(zero_copy_only=False)
    return offsets, values


def _pack_list_array(maps: pa.Array) -> pa.Array:
    offsets, values = _list_values(maps)
    raw = np.ascontiguousarray(values, dtype="<f8")
    valid = maps.is_valid().to_numpy(zero_copy_only=False)
    # Views of the values: the bytes are copied once, into the result.
    out = [memoryview(raw[offsets[i]:offsets[i + 1]]).cast("B") if valid[i] else None
           for i in range(len(maps))]
    return pa.array(out, type=pa.binary())


def _unpack_array(blobs: pa.Array) -> pa.Array:
    out = []
    for b in (blob.as_buffer() for blob in blobs):
        ok = b is not None and b.size % 8 == 0
        out.append(np.frombuffer(b, dtype="<f8") if ok else None)
    return pa.array(out, type=pa.list_(pa.float64()))


def by_size(batch: pa.RecordBatch, sizes: np.ndarray, most: int = MAP_CELLS) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose rows have about `most` map entries in all; a larger row is alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    first, base = 0, 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, base + most, "right")))
        yield batch.slice(first, last - first)
        first, base = last, int(ends[last - 1])


def _converted(df: DataFrame, column: str, out: T.StructField, sizes: Callable[[pa.Array], np.ndarray],
               convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Replace a column of maps by another form of it, a few maps at a time."""
    keep = [c for c in df.columns if c != column]
    schema = T.StructType([*(df.schema[c] for c in keep), out])

    def run(batches):
        for batch in batches:
            for part in by_size(batch, sizes(batch.column(column))):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), convert(part.column(column))], names=schema.names)

    return df.select(*keep, column).mapInArrow(run, schema)


def pack_maps(df: DataFrame, matrix: str = "contact_map", out: str = "packed") -> DataFrame:
    """Replace an array<double> column by its little-endian float64 bytes, row-major.

    Runs as ``mapInArrow`` (an opaque plan node), so the map expression that
    feeds it is computed once by Spark and handed over in Arrow batches.
    """
    return _converted(df, matrix, T.StructField(out, T.BinaryType()), lambda maps: np.diff(maps.offsets.to_numpy()), _pack_list_array)


def unpack_maps(df: DataFrame, blob: str = "packed", out: str = "matrix") -> DataFrame:
    """Replace a column of little-endian float64 bytes by array<double>; NULL for a length that is no whole value count."""
    return _converted(df, blob, T.StructField(out, T.ArrayType(T.DoubleType())),
                      lambda blobs: np.array([0 if b is None else b.size // 8 for b in (blob.as_buffer() for blob in blobs)], np.int64), _unpack_array)


def contact_weight(distance: np.ndarray) -> np.ndarray:
    """The default weight of C-alpha distances in A: 25.5 minus the distance, at least 0."""
    return np.maximum(0.0, CONTACT_CUTOFF - distance)


def distances(xyz: np.ndarray) -> np.ndarray:
    """n x n distances of n points (3 x n); same operation order as the SQL form."""
    total = np.zeros((xyz.shape[1],) * 2)
    for axis in xyz:
        apart = axis[:, None] - axis[None, :]
        total += apart * apart
    return np.sqrt(total)


def coordinates(residues: pa.ListArray) -> list[np.ndarray]:
    """The coordinates (3 x n) of each row of a residue array column.

    A part of a longer column shares its values, so only those of the part's own rows are converted."""
    offsets = residues.offsets.to_numpy()
    atoms = residues.values[offsets[0]:offsets[-1]]
    xyz = np.stack([atoms.field(axis).to_numpy(zero_copy_only=False) for axis in "xyz"])
    return [xyz[:, a:b] for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])]


def gray_values(values: np.ndarray, scale: float = GRAY_SCALE) -> np.ndarray:
    """v * scale in double, narrowed to float32, clamped to 0..255, truncated; NaN -> 0."""
    narrowed = (values * scale).astype(np.float32)
    clipped = np.clip(np.nan_to_num(narrowed, nan=0.0), 0.0, 255.0)
    return np.trunc(clipped).astype(np.int32)


def list_array(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per array, of its values in row-major order."""
    offsets = np.cumsum([0, *(array.size for array in arrays)]).astype(np.int32)
    values = np.concatenate([array.ravel() for array in arrays]) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


# What can be made of a batch of maps: name, Spark type and function.
MAP_COLUMNS = {
    "contact_map": (T.ArrayType(T.DoubleType()), lambda maps: list_array(maps, pa.float64())),
    "pixels": (T.ArrayType(T.IntegerType()), lambda maps: list_array([gray_values(m) for m in maps], pa.int32())),
    "pixel_bytes": (T.BinaryType(), lambda maps: pa.array([gray_values(m).astype(np.uint8).tobytes() for m in maps], pa.binary())),
    "pixel_sum": (T.LongType(), lambda maps: pa.array([int(gray_values(m).sum(dtype=np.int64)) for m in maps], pa.int64())),
    "png": (T.BinaryType(), lambda maps: pa.array([encode_gray_png(len(m), gray_values(m)) for m in maps], pa.binary())),
}


def from_maps(df: DataFrame, columns: dict[str, tuple[T.DataType, Callable[[list[np.ndarray]], pa.Array]]],
              residues: str = "residues", weight: Callable[[np.ndarray], np.ndarray] = contact_weight) -> DataFrame:
    """Replace the residue array by n and by columns computed from the structures' contact maps.

    Each column is a Spark type and a function from a list of n x n maps to an
    Arrow array.  Batches are split by the size of their maps, so a task's memory
    does not grow with the number of long proteins it holds, and maps that are
    not asked for never leave the task."""
    keep = [c for c in df.columns if c != residues]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField("n", T.IntegerType())]
                          + [T.StructField(name, kind) for name, (kind, _) in columns.items()])

    def run(batches):
        for batch in batches:
            for part in by_size(batch, np.diff(batch.column(residues).offsets.to_numpy()).astype(np.int64) ** 2):
                maps = [weight(distances(xyz)) for xyz in coordinates(part.column(residues))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array([len(m) for m in maps], pa.int32()), *(make(maps) for _, make in columns.values())],
                    names=schema.names)

    return df.mapInArrow(run, schema)


def contact_maps_arrow(df: DataFrame, residues: str = "residues", weight: Callable[[np.ndarray], np.ndarray] = contact_weight,
                       columns: Sequence[str] = ("contact_map",)) -> DataFrame:
    """Replace the residue array by n and the named ones of MAP_COLUMNS.

    The result equals the built-in ``transform`` form bit for bit."""
    return from_maps(df, {name: MAP_COLUMNS[name] for name in columns}, residues, weight)


def _png_chunk(kind: bytes, payload: bytes) -> bytes:
    body = kind + payload
    return struct.pack(">I", len(payload)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)


def encode_gray_png(side: int, pixels: np.ndarray) -> bytes:
    """A side x side, 8-bit, one-channel PNG of row-major pixel values."""
    rows = np.asarray(pixels, dtype=np.uint8).reshape(side, side)
    scanlines = np.hstack([np.zeros((side, 1), dtype=np.uint8), rows]).tobytes()
    header = struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0)
    return (PNG_SIGNATURE + _png_chunk(b"IHDR", header)
            + _png_chunk(b"IDAT", zlib.compress(scanlines, 6)) + _png_chunk(b"IEND", b""))


@F.arrow_udf(T.BinaryType())
def gray_png(sides: pa.Array, pixels: pa.Array) -> pa.Array:
    """PNG file bytes for each (n, pixels) row."""
    offsets, values = _list_values(pixels)
    n = sides.to_numpy(zero_copy_only=False)
    out = [encode_gray_png(int(n[i]), values[offsets[i]:offsets[i + 1]])
           for i in range(len(sides))]
    return pa.array(out, type=pa.binary())


@F.arrow_udf(T.LongType())
def byte_sum(blobs: pa.Array) -> pa.Array:
    """Sum of the unsigned byte values of each binary value (an image pixel sum)."""
    out = [None if b is None else int(np.frombuffer(b, dtype=np.uint8).sum(dtype=np.int64))
           for b in blobs.to_pylist()]
    return pa.array(out, type=pa.int64())


def unpack_reason(blob: Column) -> Column:
    """Why packed bytes cannot be a square float64 matrix, or NULL if they can."""
    count = F.length(blob) / 8
    side = F.floor(F.sqrt(count))
    return (F.when(F.length(blob) == 0, F.lit("empty"))
            .when(F.length(blob) % 8 != 0, F.lit("partial_double"))
            .when(side * side != count, F.lit("not_square")))


# Functions of this module run inside Spark tasks; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
