"""Vector column helpers: aggregation, and Arrow/NumPy conversions for linear algebra on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array


def vector_sum(vectors: Column, dim: int, weight: Column | float = 1.0) -> Column:
    """Aggregate vectors of length `dim` into an element-wise weighted sum, with map-side partial aggregation."""
    return array(*(F.sum(vectors[i] * weight) for i in range(dim)))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert equal-length, non-null lists to matrix rows. `dim` is required if the input may be empty."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1 if dim is None else dim)
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lists)), list_sizes(lists))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero, so their cosine similarity with any vector is 0."""
    norms = np.sqrt(row_dot_products(matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise dot products of two matrices."""
    return np.einsum("ij,ij->i", left, right)
