"""Flat-array utilities that let a task vectorize over thousands of texts or other variable-length segments.

``offsets`` always has one more entry than there are segments: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# The constants of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Remove duplicates from a sorted array."""
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if len(sorted_values) == 0:
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FACTORS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_FACTORS[1]
    return values ^ (values >> np.uint64(31))


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one row per window of ``width`` consecutive values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each row of unsigned integers."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= GOLDEN_RATIO
        hashes += column
    return hashes


def slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or list array into slices of at most ``limit`` bytes or elements. An oversized value gets its own slice."""
    lengths = (
        pc.list_value_length(array)
        if pa.types.is_nested(array.type)
        else pc.binary_length(array)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(array):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield array.slice(start, stop - start)
        start = stop


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array, missing: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty; null elements become ``missing``."""
    return lists.flatten().fill_null(missing).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
