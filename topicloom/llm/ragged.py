"""Helpers for ragged arrays: variable-length rows in one flat array. Row i is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: long, stop: long>>"


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros(len(bounds) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    result[non_empty_rows] = ufunc.reduceat(values, bounds[non_empty_rows])
    return result


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive entries that are equal on all keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def distinct_in_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts, and the new row bounds."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    return (
        values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, bounds),
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row. The result is sorted by row and start."""
    order = np.lexsort((starts, rows))
    rows = rows[order]
    starts = starts[order]
    stops = stops[order]
    row_offsets = rows * (stops.max(initial=0) + 1)
    running_max_stop = np.maximum.accumulate(stops + row_offsets)
    first_indices = np.flatnonzero(
        starts + row_offsets > np.concatenate([[-1], running_max_stop])[:-1]
    )
    return (
        rows[first_indices],
        starts[first_indices],
        np.maximum.reduceat(stops, first_indices),
    )


def struct_lists(num_rows: int, rows: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list of structs per row. Entries must be sorted by row."""
    entries = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)), entries
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap rows of bytes in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def bytes_of(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row bounds of an Arrow string or binary array. Nulls are treated as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
