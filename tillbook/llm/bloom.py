"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with Spark.

A key sets one bit in each of the eight words of one 64-byte block, so a probe reads a single cache
line.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# 16 bits per key gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: int
    words: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, num_keys: int, max_bytes: int
    ) -> "BlockedBloomFilter":
        """Build a filter sized for ``num_keys``. Past the ``max_bytes`` cap, false positives increase."""
        num_blocks = max(
            min(num_keys // _KEYS_PER_BLOCK + 1, max_bytes // _BLOCK_BYTES), 1
        )
        block_index, bit_hash = _hashes(key, num_blocks)
        mask_exprs = (
            f"bit_or(shiftleft(1L, int(bits >> {6 * word_index} & 63)))"
            for word_index in range(_WORDS_PER_BLOCK)
        )
        hashed_df = df.select(block_index.alias("block"), bit_hash.alias("bits"))
        # Collects at most one row per block, regardless of the number of keys.
        block_columns = (
            hashed_df.groupBy("block").agg(*map(expr, mask_exprs)).toArrow().columns
        )
        words = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
        words[block_columns[0].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in block_columns[1:]]
        )
        return cls(num_blocks, df.sparkSession.sparkContext.broadcast(words))

    def might_contain(self, key: Column) -> Column:
        """Test a key for membership. False positives are possible; false negatives are not."""
        words = self.words

        @arrow_udf("boolean")
        def bloom_probe(block_indices: pa.Array, bit_hashes: pa.Array) -> pa.Array:
            bit_positions = (
                bit_hashes.to_numpy()[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK) & 63
            )
            return pa.array(
                (words.value[block_indices.to_numpy()] >> bit_positions & 1).all(axis=1)
            )

        return bloom_probe(*_hashes(key, self.blocks))


def _hashes(key: Column, num_blocks: int) -> tuple[Column, Column]:
    """Return a key's block index and a hash whose 6-bit groups give its bit position in each word."""
    return pmod(xxhash64(key), num_blocks), xxhash64(lit("bits"), key)
