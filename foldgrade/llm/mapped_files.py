"""Arrays in files of the shared work folder, mapped into memory where they are read.

Tasks write the files and return their names, so the driver never holds the
arrays; a file left by a lost task is named nowhere and goes with the folder.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.elias_fano import EliasFano
from foldgrade.sources.files import open_folder


def save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file in the shared folder: a line that describes them, then their bytes, aligned."""
    parts, places, at = [], {}, 0
    for name, array in arrays.items():
        places[name] = (array.dtype.str, len(array), at)
        parts.append(array.tobytes() + bytes(-array.nbytes % 8))
        at += len(parts[-1])
    head = json.dumps(places).encode()
    head += b" " * (-(len(head) + 1) % 8) + b"\n"
    files, path = open_folder(folder)
    name = f"{uuid.uuid4().hex}.trie"
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(head)
        for part in parts:
            out.write(part)
    return f"{folder}/{name}"


@cache
def mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory; a file of a remote store is copied to an unnamed local file first."""
    files, name = open_folder(path)
    if isinstance(files, fs.LocalFileSystem):
        data = np.memmap(name, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as local, files.open_input_stream(name) as source:
            while block := source.read(1 << 24):
                local.write(block)
            local.flush()
            data = np.memmap(local, np.uint8, "r")
    head = data[:1 << 16].tobytes().split(b"\n", 1)[0]
    return {key: np.frombuffer(data, kind, size, len(head) + 1 + at) for key, (kind, size, at) in json.loads(head).items()}


def sequence_arrays(sequence: EliasFano) -> dict[str, np.ndarray]:
    return {"low": sequence.low, "high": sequence.high, "zeros": sequence.zeros, "shape": np.array([sequence.width, sequence.size])}


def mapped_sequence(path: str) -> EliasFano:
    a = mapped(path)
    return EliasFano(a["low"], a["high"], a["zeros"], int(a["shape"][0]), int(a["shape"][1]))


def key_marks(keys: np.ndarray) -> np.ndarray:
    """A bit for the lower bits of each key, among 16 bits a key at least."""
    marks = np.zeros(max(8, 1 << (16 * len(keys)).bit_length()), np.uint8)
    marks[(keys & np.uint64(len(marks) - 1)).astype(np.int64)] = 1
    return np.packbits(marks, bitorder="little")


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys that may be in a table with these marks: all that are, and few others."""
    bit = keys & np.uint64(8 * len(marks) - 1)
    return np.flatnonzero((marks[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)


@dataclass(frozen=True)
class KeyTable:
    """A map from 64-bit keys to numbers, in files by the keys' upper bits."""

    bits: int
    paths: tuple[str | None, ...]

    def look_up(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The number of each key, or `missing`."""
        found = np.full(len(keys), missing, np.int64)
        shards = keys >> np.uint64(64 - self.bits)
        order = np.argsort(shards.astype(np.min_scalar_type(1 << self.bits)), kind="stable")
        firsts = np.flatnonzero(np.diff(shards[order].view(np.int64), prepend=-1))
        for first, last in zip(firsts, np.append(firsts[1:], len(keys))):
            if path := self.paths[int(shards[order[first]])]:
                table = mapped(path)
                likely = order[first:last][marked(table["marks"], keys[order[first:last]])]
                at = np.minimum(np.searchsorted(table["keys"], keys[likely]), len(table["keys"]) - 1)
                same = table["keys"][at] == keys[likely]
                found[likely[same]] = table["values"][at[same]]
        return found


def key_table(rows: DataFrame, folder: str, bits: int) -> KeyTable:
    """Store distinct keys (column key) with their value (column value) in 2**bits files."""

    def build(part: pa.Table) -> pa.Table:
        keys = part["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        path = save(folder, {"keys": keys[order], "values": part["value"].to_numpy()[order], "marks": key_marks(keys)})
        return pa.table({"shard": part["shard"][:1], "path": [path]})

    files = dict(rows.withColumn("shard", F.shiftrightunsigned("key", 64 - bits)).groupBy("shard")
                 .applyInArrow(build, "shard long, path string").toPandas().itertuples(index=False, name=None))
    return KeyTable(bits, tuple(files.get(i) for i in range(1 << bits)))
