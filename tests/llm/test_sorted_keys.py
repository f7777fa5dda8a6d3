"""Sorted sequences and keys of the language model, against plain Python."""

import numpy as np

from foldgrade.llm.elias_fano import EliasFano
from foldgrade.llm.ngram_model import distinct_keys


def test_find_among_dense_and_sparse_values():
    # Made up: a dense run, wide gaps that leave whole words of zeros, and a run of equal high bits.
    values = np.unique(np.concatenate([np.arange(300), np.arange(1 << 40, (1 << 40) + 500, 3), np.arange(1, 40) << 44])).astype(np.uint64)
    keys = np.unique(np.concatenate([values, values + np.uint64(1), np.array([1 << 60], np.uint64)]))
    places = {int(value): i for i, value in enumerate(values)}
    assert EliasFano.encode(values).find(keys).tolist() == [places.get(int(key), -1) for key in keys]


def test_distinct_keys_of_any_size():
    for top in (5, 1 << 62):
        keys = np.array([[2, -1, 2, 0, 2, -1], [top, 0, 1, top, top, 0]])
        distinct, n, inverse = distinct_keys(keys)
        assert distinct.T.tolist() == [[-1, 0], [0, top], [2, 1], [2, top]]
        assert n.tolist() == [2, 1, 1, 2]
        assert (distinct[:, inverse] == keys).all()
    assert [len(part) for part in distinct_keys(np.zeros((2, 0), np.int64))[1:]] == [0, 0]
