"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from slice_by_bytes(values[:mid], max_bytes)
        yield from slice_by_bytes(values[mid:], max_bytes)
    elif len(values):
        yield values


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = 2**21
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies `function` to slices of up to `max_bytes`."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, slice_by_bytes(batch, max_bytes))

    return arrow_udf(evaluate, return_type)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a zero-copy view of the data buffer, and the start offsets plus the final end offset."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return memoryview(data_buffer or b"").cast("B"), offsets


def sliding_uint64(data: bytes | memoryview, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset from 0 through `len(data)`, zero-padding past the end."""
    padded = bytes(data) + bytes(8)
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array, preserving order."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy()


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing `values` between consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)
