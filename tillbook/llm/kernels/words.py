"""Vectorized word tokenization for batches of texts.

A word is a maximal run of digits, ASCII letters and non-ASCII characters. Only A-Z are
lowercased, so results do not depend on the locale or Unicode version.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillbook.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    sliding_uint64,
    concat_ranges,
    mix64,
    find_true_runs,
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_SEPARATORS = bytes(byte for byte in range(0x100) if byte not in _WORD_BYTES)
_IS_WORD_BYTE = bytes(byte in _WORD_BYTES for byte in range(0x100))
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """Tokenized UTF-8 texts in flat arrays. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b" ".join(texts).lower()
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self._joined.translate(_IS_WORD_BYTE), bool)
        )
        self.lengths = self.ends - self.starts
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> pa.LargeBinaryArray:
        word_bytes = self._joined.translate(None, _SEPARATORS)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes. ``length`` must be at most 8."""
        masks = _PREFIX_MASKS[np.minimum(self.lengths, length)]
        return mix64(sliding_uint64(self._joined)[self.starts] & masks)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = self.prefix_hashes(8)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        masks = _PREFIX_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        chunks = (
            sliding_uint64(self._joined)[self.starts[word_indices] + offsets] & masks
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes
