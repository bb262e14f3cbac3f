"""A split-block Bloom filter stored as a table and implemented entirely with DataFrame operations.

A 64-bit hash selects one block and sets a bit in each of its eight lanes. The number of blocks is fixed, so the
table can be broadcast regardless of how many hashes are inserted. There are no false negatives. The false
positive rate is about 0.1% at 10 million members and 4% at 20 million.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
)

from skyledger.llm.tables import BROADCAST_BYTES, KEY_ROW_BYTES, ScratchSpace

_LANES = [f"bloom_lane_{lane}" for lane in range(8)]
_BLOCK_COLUMN = "bloom_block"
NUM_BLOCKS = BROADCAST_BYTES // (KEY_ROW_BYTES + 8 * len(_LANES))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with `n_blocks` blocks. `table` has one row per non-empty block."""

    table: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hash_col: str,
        scratch: ScratchSpace,
        n_blocks: int = NUM_BLOCKS,
    ) -> "BloomFilter":
        """Build a filter from a column of hashes and materialize it in `scratch`."""
        one = lit(1).cast("long")
        hashes = col(hash_col)
        lanes = (
            bit_or(call_function("shiftleft", one, bit)).alias(lane)
            for lane, bit in _bits(hashes)
        )
        return cls(
            scratch.write(
                df.groupBy(pmod(hashes, n_blocks).alias(_BLOCK_COLUMN)).agg(*lanes)
            ),
            n_blocks,
        )

    def screen(
        self, df: DataFrame, hash_col: str, exempt: Column | bool = False
    ) -> DataFrame:
        """Keep rows that are `exempt` or whose hash may be in the filter. A broadcast join avoids a shuffle."""
        hashes = col(hash_col)
        might_contain = reduce(
            operator.and_, (getbit(lane, bit) == 1 for lane, bit in _bits(hashes))
        )
        joined_df = df.join(
            broadcast(self.table),
            pmod(hashes, self.n_blocks) == col(_BLOCK_COLUMN),
            "left",
        )
        return joined_df.filter(might_contain | exempt).drop(_BLOCK_COLUMN, *_LANES)


def _bits(hashes: Column) -> list[tuple[str, Column]]:
    """Return the (lane name, bit position) pairs for a hash column."""
    return [
        (lane, shiftright(hashes, 6 * index).bitwiseAND(63).cast("int"))
        for index, lane in enumerate(_LANES)
    ]
