"""Conversions between Arrow arrays and NumPy within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa

# Vectorised word-level processing uses tens of times the input size in memory, so cap the bytes per slice.
SLICE_BYTES = 1_250_000

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def iter_slices(rows: Rows) -> Iterator[Rows]:
    """Yield the rows in order, in slices of at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    if len(rows) < 2 or rows.nbytes <= SLICE_BYTES:
        yield rows
    else:
        yield from iter_slices(rows[: len(rows) // 2])
        yield from iter_slices(rows[len(rows) // 2 :])


def slice_by_slice(function: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``function`` to each slice and concatenate the results. It must be row-wise with a fixed return type."""
    batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
    return pa.concat_arrays(
        [function(*batch_slice.columns) for batch_slice in iter_slices(batch)]
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def iter_lists(lists: pa.Array) -> Iterator[pa.Array]:
    values, offsets = unnest(lists)
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list. Elements must be numeric and non-null."""
    values, offsets = unnest(lists)
    np_values = values.to_numpy()
    bounds = offsets.tolist()
    return [np_values[start:end] for start, end in zip(bounds, bounds[1:])]


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = (
        np.concatenate(arrays).astype(dtype, copy=False)
        if len(arrays)
        else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]).astype(np.int32), values
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between consecutive offsets as binary, which Spark copies in bulk rather than per element."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack_binary(packed: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Unpack the output of :func:`pack_binary` into a flat NumPy array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def field(structs: pa.StructArray, name: str) -> np.ndarray:
    return structs.field(name).to_numpy(zero_copy_only=False)
