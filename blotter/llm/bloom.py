"""A blocked Bloom filter built and probed using only DataFrame functions.

Each key hashes to one block of eight 64-bit words and sets one bit in each word (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is a table with one row
per block, so a probe is a single lookup in a broadcast join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.storage import cut_lineage

BLOCK_WORDS = 8

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Caps the filter at 32 MB. Beyond 16 million keys, the false positive rate rises instead.
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    blocks: int
    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
    ) -> BloomFilter:
        """Build a filter from the values in the ``key`` column."""
        num_blocks = min(
            MAX_BLOCKS,
            max(1, math.ceil(df.count() * bits_per_key / (64 * BLOCK_WORDS))),
        )
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(key, i)}) AS bloom_word_{i}")
            for i in range(BLOCK_WORDS)
        )
        return cls(
            num_blocks,
            cut_lineage(
                df.groupBy(F.expr(_block(key, num_blocks)).alias("bloom_block")).agg(
                    *word_aggs
                )
            ),
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives, without a shuffle."""
        bit_checks = (
            f"(bloom_word_{i} & {_bit_mask_sql(key, i)}) <> 0"
            for i in range(BLOCK_WORDS)
        )
        join_condition = " AND ".join(
            [f"bloom_block = {_block(key, self.blocks)}", *bit_checks]
        )
        return df.join(F.broadcast(self.table), F.expr(join_condition), "left_semi")


def _block(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {num_blocks})"


def _bit_mask_sql(key: str, word_index: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(xxhash64({key}, 1), {6 * word_index}) & 63 AS int))"
