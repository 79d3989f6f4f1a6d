"""Bloom filter pre-filtering for joins: separates rows that cannot match, without shuffling them.

The other side's join keys are hashed into a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a
few bits in one 64-bit word. The table of words has a bounded size, so it can be broadcast at any key cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The filter stays sparse with millions of keys. With tens of millions it saturates and prunes few rows.
_WORD_BITS = 19
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on ``join_keys`` and rows that cannot. Null keys match too."""
    word_index, mask = _bloom_word_and_mask(
        [col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    )
    bloom_filter = broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_word_and_mask(key_cols: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_BITS), mask
