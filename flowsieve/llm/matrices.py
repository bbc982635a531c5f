"""Distributed summation of fixed-shape, per-partition matrices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MATRIX_ROW_SCHEMA = "row long, cells binary"

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sum_matrices(df: DataFrame, task: Task, shape: tuple[int, int]) -> np.ndarray:
    """Run `task` on each partition and sum the integer matrices it yields via `matrix_rows`.

    Matrix rows are repartitioned by row index and summed on the executors, so the driver collects
    each row only once regardless of the number of tasks.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            np.add.at(
                total,
                batch["row"].to_numpy(),
                deserialize_rows(batch["cells"], np.int64, shape[1]),
            )
        return total

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield matrix_rows(sum_batches(batches))

    sums_df = (
        df.mapInArrow(task, _MATRIX_ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
    )
    return sum_batches(sums_df.toArrow().to_batches())


def matrix_rows(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert a matrix to a record batch of indexed rows, omitting all-zero rows."""
    row_ids = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch(
        {"row": row_ids, "cells": serialize_rows(matrix[row_ids].astype(np.int64))}
    )


def serialize_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a single binary value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def deserialize_rows(rows: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Rebuild a matrix from the binary values produced by `serialize_rows`."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), width)
