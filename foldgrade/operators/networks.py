"""Run stored image networks (ONNX) over contact-map images."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Pixels that go through the network at a time: its inner layers need a multiple of them.
BATCH_PIXELS = 1 << 20


def stacked(sides: np.ndarray, pixels: int = BATCH_PIXELS) -> Iterator[np.ndarray]:
    """Rows whose images have the same side, in batches of about `pixels`."""
    for side in np.unique(sides):
        rows = np.flatnonzero(sides == side)
        size = max(1, pixels // int(side * side))
        yield from (rows[i:i + size] for i in range(0, len(rows), size))


def with_network_features(images: DataFrame, network: bytes, side: str = "height", data: str = "data") -> DataFrame:
    """Replace gray images (side, and side * side bytes in `data`) by `features`, the network's output for each.

    The network takes any side, but one side at a time, so images are grouped by
    side within each Arrow batch.  It travels with the task; networks are far
    smaller than the images of a partition."""
    keep = [name for name in images.columns if name != data]
    schema = T.StructType([images.schema[name] for name in keep] + [T.StructField("features", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from onnxruntime import InferenceSession, SessionOptions

        options = SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = InferenceSession(network, options, providers=["CPUExecutionProvider"])
        taken, given = session.get_inputs()[0].name, session.get_outputs()[0].name
        for batch in batches:
            sides, features = batch[side].to_numpy(), [None] * len(batch)
            for rows in stacked(sides):
                n = int(sides[rows[0]])
                gray = np.stack([np.frombuffer(batch[data][int(row)].as_buffer(), np.uint8).reshape(1, n, n) for row in rows])
                for row, found in zip(rows, session.run([given], {taken: gray.astype(np.float32)})[0]):
                    features[row] = found
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(features, pa.list_(pa.float32()))], names=schema.names)

    return images.mapInArrow(run, schema)
