"""Comparing two structures residue by residue: rigid superposition and local distances."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Distances in A at which residues count as placed right, for whole structures and for surroundings.
GDT_CUTOFFS = (1.0, 2.0, 4.0, 8.0)
LOCAL_CUTOFFS = (0.5, 1.0, 2.0, 4.0)
SURROUNDINGS = 15.0


def structures(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Residue numbers and coordinates (n x 3) of each row of a residue array column.

    A part of a longer column shares its values, so only those of the part's own rows are converted."""
    offsets = column.offsets.to_numpy()
    atoms, offsets = column.values[offsets[0]:offsets[-1]], offsets - offsets[0]
    numbers = atoms.field("residue_no").to_numpy()
    xyz = np.stack([atoms.field(axis).to_numpy(zero_copy_only=False) for axis in "xyz"], axis=1)
    return [(numbers[a:b], xyz[a:b]) for a, b in zip(offsets, offsets[1:])]


def superposed_distances(model: np.ndarray, native: np.ndarray) -> np.ndarray:
    """Distance of each point of `model` to the same one of `native` after the rotation and shift of least squared distance."""
    model, native = model - model.mean(axis=0), native - native.mean(axis=0)
    u, _, vt = np.linalg.svd(model.T @ native)
    # A determinant of -1 would mirror the model.
    u[:, -1] *= np.sign(np.linalg.det(u) * np.linalg.det(vt))
    return np.sqrt((((model @ (u @ vt)) - native) ** 2).sum(axis=1))


def pairwise(xyz: np.ndarray) -> np.ndarray:
    return np.sqrt(((xyz[:, None] - xyz[None]) ** 2).sum(axis=2))


def local_scores(model: tuple[np.ndarray, np.ndarray], native: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each residue that both have: its number, its neighbours in the native, and the mean share of them at the
    right distance (NaN without neighbours)."""
    shared, in_model, in_native = np.intersect1d(model[0], native[0], assume_unique=True, return_indices=True)
    apart = pairwise(native[1])
    near = apart <= SURROUNDINGS
    np.fill_diagonal(near, False)
    neighbours = near.sum(axis=1)[in_native]
    change = np.abs(pairwise(model[1][in_model]) - apart[np.ix_(in_native, in_native)])
    change[~near[np.ix_(in_native, in_native)]] = np.inf
    met = sum((change <= cutoff).sum(axis=1) for cutoff in LOCAL_CUTOFFS)
    with np.errstate(invalid="ignore"):
        return shared, neighbours, met / (neighbours * len(LOCAL_CUTOFFS))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
