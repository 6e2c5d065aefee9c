"""Helpers for the few modules that run Python code inside Spark tasks."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def rebatch(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow batches into batches of at least `min_rows` rows; only the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def to_numpy_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(values: pa.Array | np.ndarray, list_size: int) -> pa.ListArray:
    """Convert a flat array to an Arrow column of lists with `list_size` elements each."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )
