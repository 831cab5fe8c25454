"""Helpers to flatten Arrow columns into NumPy arrays and resize batches to bound task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` in ``column``, at least one row each."""
    for batch in batches:
        row_sizes = np.diff(flatten_bytes(batch[column])[1]) + 1
        bounds = [
            *np.flatnonzero(
                is_run_start(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
            ),
            len(batch),
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_bytes`` without splitting a group.

    The caller must ensure that group sizes are bounded.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        chunk_rows = max(1, len(batch) * target_bytes // (4 * batch.nbytes + 1))
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            if buffered_bytes >= target_bytes:
                group_end = np.count_nonzero(
                    chunk[key].to_numpy() == buffer[-1][key][-1].as_py()
                )
                if group_end < len(chunk):
                    yield pa.concat_batches([*buffer, chunk.slice(0, group_end)])
                    buffer = []
                    buffered_bytes = 0
                    chunk = chunk.slice(group_end)
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
