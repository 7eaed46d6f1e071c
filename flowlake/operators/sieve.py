"""Split rows with a Bloom filter on their keys, so that only candidate matches need a shuffle.

The filter is a table of at most `BLOCKS` rows, so it can be broadcast regardless of the key count.
The false positive rate is about 0.5% with 10 million keys and 25% with 40 million. False positives
only add work; they never affect results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir

BLOCKS = 1 << 19

# A key sets one bit per word of its block. Low hash bits select the block, high bits the positions.
_BLOOM_BIT_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))"
    for n in range(40, 64, 6)
}


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_hash")


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key_hash` may be in `hashes` and definite non-matches.

    Each output rescans `rows` without a shuffle. `hashes` must be computed from keys with the same
    data types as in `rows`.
    """
    block_id = F.pmod("_hash", F.lit(BLOCKS))
    word_exprs = (
        F.expr(f"bit_or({bit}) AS {word}") for word, bit in _BLOOM_BIT_EXPRS.items()
    )
    bloom_filter = scratch.stage(
        hashes.groupBy(block_id.alias("_block")).agg(*word_exprs)
    )
    joined = rows.select("*", key_hash(keys)).join(
        F.broadcast(bloom_filter), block_id == F.col("_block"), "left"
    )
    all_bits_set = " AND ".join(
        f"({word} & {bit}) != 0" for word, bit in _BLOOM_BIT_EXPRS.items()
    )
    is_candidate = F.expr(f"({all_bits_set}) IS TRUE")
    return joined.filter(is_candidate).select(*rows.columns), joined.filter(
        ~is_candidate
    ).select(*rows.columns)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate duplicates and rows whose key is guaranteed to be unique."""
    return split_by_bloom_filter(
        rows, keys, rows.groupBy(key_hash(keys)).count().filter("count > 1"), scratch
    )
