"""FM-index search and LCP array construction over a shard's Burrows-Wheeler transform (BWT).

A shard is an array of positive symbols in which ``SENTINEL`` terminates each text. Every sentinel
is treated as a distinct symbol, so matches never cross text boundaries. A *row* is an index into
the suffix array.
"""

import numpy as np

SENTINEL = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the rows that are still tied."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    position_bits = size.bit_length()
    prefix_len = (63 - position_bits) // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_len, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    in_text = np.ones(size, bool)
    for offset in range(prefix_len):
        next_symbols = padded[offset : offset + size] * in_text
        keys <<= symbol_bits
        keys |= next_symbols
        in_text = next_symbols != SENTINEL

    rows = np.arange(size)
    rank = np.empty(size, np.int32)
    keys, suffixes = _sort_by_key(keys, rows, position_bits)
    positions = suffixes
    is_group_start = (np.diff(keys, prepend=-1) != 0) | (
        keys & ((1 << symbol_bits) - 1) == SENTINEL
    )
    while True:
        group_starts = np.maximum.accumulate(rows * is_group_start)
        rank[positions] = group_starts
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return suffixes
        rows, positions = rows[tied], positions[tied]
        keys = group_starts[tied] << position_bits | rank[positions + prefix_len]
        keys, positions = _sort_by_key(keys, positions, position_bits)
        suffixes[rows] = positions
        is_group_start = np.diff(keys, prepend=-1) != 0
        prefix_len = 2 * prefix_len


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    # A plain sort is several times faster than argsort, so pack key and value into an int64 if they fit.
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


class BitVector:
    """Packed bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, the layout known as a wavelet matrix.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A
    traversal therefore yields the count of smaller symbols plus the rank: one backward search step.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the row at which each suffix would sort with the given symbol prepended."""
        for bit, level in enumerate(self._levels):
            ranks = level.rank(rows)
            rows = np.where(symbols >> bit & 1, level.zeros + ranks, rows - ranks)
        return rows

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """Return the rows of the suffixes that start one position earlier (the LF mapping)."""
        for level in self._levels:
            ranks = level.rank(rows)
            rows = np.where(level.at(rows), level.zeros + ranks, rows - ranks)
        return rows

    def extensions(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each row interval backwards by every symbol that occurs in it."""
        for level in self._levels:
            rank_low = level.rank(low)
            rank_high = level.rank(high)
            low = np.concatenate([low - rank_low, level.zeros + rank_low])
            high = np.concatenate([high - rank_high, level.zeros + rank_high])
            non_empty = np.flatnonzero(low < high)
            low, high = low[non_empty], high[non_empty]
        return low, high


class FmIndex:
    """Index that counts and locates phrases without storing the text or its full suffix array.

    Based on Ferragina and Manzini, "Opportunistic data structures with applications" (FOCS 2000).
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        # Also sample the start of every text so that locate() never steps across a sentinel.
        is_sampled = (suffixes % sample_every == 0) | (bwt == SENTINEL)
        self._size = len(symbols)
        self._tree = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase ``symbols[start:start + length]``.

        ``SENTINEL`` in a phrase represents an out-of-vocabulary symbol and never matches.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for offset in reversed(range(lengths.max(initial=0))):
            active = np.flatnonzero((low < high) & (offset < lengths))
            symbol = symbols[starts[active] + offset]
            low[active] = self._tree.prepend(symbol, low[active])
            ends = self._tree.prepend(symbol, high[active])
            high[active] = np.where(symbol == SENTINEL, low[active], ends)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the shard by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.step_back(rows[~is_sampled])
            steps += 1
        return positions


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, up to ``max_lcp``.

    Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
    based on the Burrows-Wheeler transform" (2013). Intervals of equal-length strings are extended
    backwards together. The first time an interval ends at a row, that row's LCP is the length
    before extension, and only such intervals need to be extended again.
    """
    size = len(bwt)
    n_texts = np.count_nonzero(bwt == SENTINEL)
    tree = WaveletTree(bwt)
    run_ids = np.cumsum(np.diff(bwt, prepend=bwt[:1]) != 0, dtype=np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)

    # Start with the intervals of length-one strings: one per sentinel, then one per symbol.
    edges = np.unique(np.concatenate([np.arange(n_texts), np.cumsum(np.bincount(bwt))]))
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[edges] = 0
    low, high = edges[:-1], edges[1:]
    for length in range(1, max_lcp):
        # An interval within a single BWT run is LF-mapped directly, bypassing the wavelet tree.
        in_one_run = run_ids[low] == run_ids[high - 1]
        single_run = np.flatnonzero(in_one_run)
        multi_run = np.flatnonzero(~in_one_run)
        mapped_low = lf_mapping[low[single_run]]
        widths = (high - low)[single_run]
        low, high = tree.extensions(low[multi_run], high[multi_run])
        low = np.concatenate([low, mapped_low])
        high = np.concatenate([high, mapped_low + widths])
        unvisited = np.flatnonzero(lcp[high] == max_lcp)
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:size]
