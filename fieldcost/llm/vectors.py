"""Integer quantization of embeddings, and exact arithmetic on the quantized vectors in a task.

Vectors are stored as doubles, which represent the floor of any finite value exactly. Only products
and sums can lose precision, so those are computed in a dtype chosen by their magnitude.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

Batches = Iterator[pa.RecordBatch]
ListColumn = pa.Array | pa.ChunkedArray

INT64_INFO = np.iinfo(np.int64)
# The magnitude below which integer multiplication and addition are exact in each dtype.
EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}


def is_finite(scale: int) -> Column:
    """Check that `embedding` is non-null and every component is non-null and finite once scaled."""
    return forall("embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf)


def quantize_embeddings(embeddings: ListColumn, scale: int) -> np.ndarray:
    """Return a matrix with one row per embedding, mapping each component x to floor(`scale` * x)."""
    return np.floor(to_matrix(embeddings).astype(float) * scale)


def to_matrix(lists: ListColumn) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """Zero-pad the matrices to the width of the widest one."""
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def cast_to_exact_dtype(
    max_magnitude: float, vectors: np.ndarray, dtypes=tuple(EXACT_INTEGER_LIMITS)
) -> np.ndarray:
    """Cast to the first of `dtypes` that is exact up to `max_magnitude`, or else to Python ints."""
    dtype = next(
        (dtype for dtype in dtypes if max_magnitude < EXACT_INTEGER_LIMITS[dtype]), None
    )
    return vectors.astype(dtype) if dtype else np.frompyfunc(int, 1, 1)(vectors)


def clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Cast exact integers to int64, clipping any that are out of range."""
    return np.clip(values, INT64_INFO.min, INT64_INFO.max).astype(np.int64)


def slice_batches(batches: Batches, max_rows: int) -> Batches:
    """Split record batches into slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
