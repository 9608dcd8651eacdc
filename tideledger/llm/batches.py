"""Helpers for running NumPy code on Arrow batches, sliced by data size rather than row count."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_SIZE = 2 * 2**20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def apply_batched_udf(
    input_col: Column,
    return_type: str,
    init_task: Callable[[], Callable],
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply an Arrow UDF to slices of ``input_col``, a string, binary or array column.

    ``init_task`` runs once per task and returns a function that maps an Arrow array to its results.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = init_task()
        for values in batches:
            for start, end in slice_bounds(values, slice_size):
                yield process_slice(values[start:end])
        _release_memory()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each use of its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()(input_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def slice_bounds(
    values: pa.Array, slice_size: int = SLICE_SIZE
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``slice_size`` bytes or list elements. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    return pairwise([*run_starts(starts // slice_size).tolist(), len(values)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the data size of ``column``."""
    for batch in batches:
        for start, end in slice_bounds(batch[column]):
            yield batch.slice(start, end - start)
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
