"""Vectors of a column as the rows of a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def dense(vectors: pa.Array, width: int) -> np.ndarray:
    """The first ``width`` components of each vector; shorter vectors end in zeros."""
    offsets, values = vectors.offsets.to_numpy().astype(np.int64), vectors.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    if len(sizes) and (sizes == width).all():
        return values[offsets[0]:offsets[-1]].reshape(-1, width)
    out = np.zeros((len(vectors), width))
    held = np.arange(width) < sizes[:, None]
    out[held] = values[(offsets[:-1, None] + np.arange(width))[held]]
    return out


def widest(vectors: pa.Array) -> int:
    return int(np.diff(vectors.offsets.to_numpy()).max(initial=0))
