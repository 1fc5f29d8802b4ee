"""Utilities for hashing, ragged arrays and size-bounded batching."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_list_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of ``(start, end)`` structs."""
    fields = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return to_list_array(offsets, pa.StructArray.from_arrays(fields, ["start", "end"]))


def chunk_slices(sizes: Iterable[int], max_size: int) -> Iterator[slice]:
    """Yield slices of total size at most ``max_size``. An oversized element gets its own slice."""
    start = end = chunk_size = 0
    for size in sizes:
        if end > start and chunk_size + size > max_size:
            yield slice(start, end)
            start, chunk_size = end, 0
        end, chunk_size = end + 1, chunk_size + size
    if end > start:
        yield slice(start, end)
