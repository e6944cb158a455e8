"""Vectorized operations on the texts in an Arrow batch, using flat NumPy arrays.

Ragged data is represented as a pair: the concatenated values of all rows, and an array of each
row's start offset followed by the final end offset.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhall.shipping import ship_library

# Text is processed in slices of this size to bound the size of a task's intermediate arrays.
SLICE_BYTES = 2 << 20

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a function that maps a slice of texts to one result per text."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield function(texts[row_slice])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``slice_bytes`` of text. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        release_memory()
        start = stop


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(ctypes.c_size_t(0))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ragged values as one binary value per row, without copying them."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the start index of each run of equal values, splitting at row ``offsets`` if given."""
    is_start = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:-1])
    if offsets is not None:
        is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def find_true_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of true values, split at row boundaries."""
    run_starts = find_run_starts(mask, offsets)
    true_runs = np.flatnonzero(mask[run_starts])
    return run_starts[true_runs], np.diff(run_starts, append=len(mask))[true_runs]


def in_byte_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between the characters ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_byte_range(data, "\t", "\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = lanes[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(content + bytes_left.astype(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_spans] - 1) // 8
    lane_offsets = 8 * ragged_range(1, extra_lanes)
    tail_hashes = hash_lanes(
        np.repeat(starts[long_spans], extra_lanes) + lane_offsets,
        np.repeat(lengths[long_spans], extra_lanes) - lane_offsets,
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(extra_lanes)[:-1])
    )
    return hashes


def lookup_hashes(
    known: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up many ``hashes`` in the small, sorted ``known`` array; return the match indices in each."""
    occupied = np.zeros(1 << 20, bool)
    occupied[(known >> 44).view(np.int64)] = True
    candidates = np.flatnonzero(occupied[(hashes >> 44).view(np.int64)])
    positions = np.minimum(np.searchsorted(known, hashes[candidates]), len(known) - 1)
    is_match = known[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]
