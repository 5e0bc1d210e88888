"""Conversions between Arrow columns and NumPy matrices, for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """A column of equally long arrays of doubles as a matrix with one row each."""
    whole = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = whole.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(whole), width or len(values) // max(len(whole), 1))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A column whose row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of `to_matrix`."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct label with the positions that hold it."""
    order = np.argsort(labels, kind="stable")
    distinct, firsts = np.unique(labels[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, firsts[1:]))
