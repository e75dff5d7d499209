"""Between Arrow list columns and NumPy, for work inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list per row of the matrix."""
    rows, size = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * size, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The reverse of `as_lists`; every list has `size` numbers."""
    return flatten_to_numpy(lists).reshape(len(lists), size)


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of all lists, laid end to end."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def get_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, each element's list."""
    return np.repeat(np.arange(len(counts)), counts)


def get_element_positions(counts: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, each element's place in its list."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
