"""A blocked Bloom filter, stored as a DataFrame with one row per block.

Each key hashes to one 512-bit block, the size of a cache line, and sets one bit in each of the
block's eight words. The filter is built with one aggregation and probed with one broadcast join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.sql import aggregate, with_columns
from barsignals.session import MAX_BROADCAST_BYTES, checkpoint

_WORDS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)
# Size of one block in a broadcast table: its words, its index and the row overhead.
_BLOCK_BYTES = _BLOCK_BITS // 8 + 32


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, n_keys: int, bits_per_key: float
    ) -> "BlockedBloomFilter":
        """Build a filter on the column ``key``, sized for about ``n_keys`` distinct values.

        The size is capped at the broadcast limit; extra keys only raise the false positive rate.
        """
        max_blocks = MAX_BROADCAST_BYTES.of(df.sparkSession) // _BLOCK_BYTES
        n_blocks = max(
            min(math.ceil(n_keys * bits_per_key / _BLOCK_BITS), max_blocks), 1
        )
        word_aggregates = {
            word: f"bit_or({mask})" for word, mask in _bit_masks(key).items()
        }
        blocks = aggregate(
            df, [f"{_block_index(key, n_blocks)} AS _block"], **word_aggregates
        )
        return cls(checkpoint(blocks), n_blocks)

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``possible_hit`` membership flag, with rare false positives and no false negatives."""
        join_condition = F.expr(f"{_block_index(key, self.n_blocks)} = _block")
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _bit_masks(key).items()
        )
        return with_columns(
            df.join(F.broadcast(self.blocks), join_condition, "left"),
            possible_hit=f"{key} IS NOT NULL AND coalesce({all_bits_set}, false)",
        ).drop("_block", *_WORDS)


def _block_index(key: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {n_blocks}L)"


def _bit_masks(key: str) -> dict[str, str]:
    """Return the key's single-bit mask for each word, using six bits of a second hash per word."""
    return {
        word: f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * i}) & 63))"
        for i, word in enumerate(_WORDS)
    }
