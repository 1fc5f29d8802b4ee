"""Segment texts by minimizer, so identical windows get the same key regardless of position.

A window's key, or minimizer, is the minimum hash of its *anchors*: shorter fixed-length substrings
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Adjacent windows usually share a key, and a segment is a run of windows with the same key.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    sliding_uint64,
    chunk_slices,
    concat_ranges,
)

_CHUNK_BYTES = 1 << 16
_MAX_WINDOWS = 512


class Segments(NamedTuple):
    """Runs of ``count`` windows from ``start`` in text ``text``. ``recurs`` flags a repeated minimizer."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    recurs: np.ndarray


def iter_segments(
    texts: Sequence[bytes], window: int, anchor_len: int
) -> Iterator[Segments]:
    """Yield segments that together cover every window of the texts exactly once."""
    chunks = [
        (text_id, start)
        for text_id, text in enumerate(texts)
        for start in range(0, len(text) - window + 1, _CHUNK_BYTES)
    ]
    chunk_len = _CHUNK_BYTES + window - 1
    for batch in chunk_slices(
        (min(len(texts[i]) - start, chunk_len) for i, start in chunks), chunk_len
    ):
        segments = _segment_chunks(
            [texts[i][start : start + chunk_len] for i, start in chunks[batch]],
            window,
            anchor_len,
        )
        text_ids, starts = np.array(chunks[batch]).T
        yield segments._replace(
            text=text_ids[segments.text], start=starts[segments.text] + segments.start
        )


def _segment_chunks(chunks: Sequence[bytes], window: int, anchor_len: int) -> Segments:
    prefix_len = min(anchor_len, 8)
    anchors_per_window = window - anchor_len + 1
    hashes = (sliding_uint64(b"".join(chunks)) << 8 * (8 - prefix_len)) * GOLDEN_GAMMA
    hashes = _widen_window(
        hashes, prefix_len, anchor_len, lambda a, b: (a ^ a >> 29) * GOLDEN_GAMMA + b
    )
    keys = _widen_window(hashes, 1, anchors_per_window, np.minimum)

    offsets = counts_to_offsets([len(chunk) for chunk in chunks])
    window_ends = offsets[1:] - window + 1
    is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    edges = np.flatnonzero(is_boundary)
    # Cap the segment length, since periodic text can keep the same key indefinitely.
    segments_per_run = -(-np.diff(edges) // _MAX_WINDOWS)
    starts = np.repeat(edges[:-1], segments_per_run) + _MAX_WINDOWS * concat_ranges(
        0, segments_per_run
    )
    counts = np.diff(starts, append=len(keys))

    has_repeat = np.zeros(len(starts), bool)
    repeat_positions = 1 + np.flatnonzero(hashes[anchors_per_window:] == keys[:-1])
    has_repeat[np.searchsorted(starts, repeat_positions, "right") - 1] = True
    chunk_ids = np.searchsorted(offsets, starts, "right") - 1
    columns = (
        chunk_ids,
        starts - offsets[chunk_ids],
        counts,
        keys[starts].view(np.int64),
        has_repeat,
    )
    within_chunk = starts < window_ends[chunk_ids]
    return Segments(*(column[within_chunk] for column in columns))


def _widen_window(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a sliding-window aggregate from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
