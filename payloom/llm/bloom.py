"""A blocked Bloom filter (Putze, Sanders and Singler, WEA 2007) for pre-filtering rows before a shuffle.

The filter is a table of 64-bit blocks. Each hash maps to one block and a few bits within it, so the filter is
built with an aggregation and probed with a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each non-empty block is a broadcast row of about 64 bytes, which caps the filter at roughly 130 MB.
_BLOCKS = 2**21
_BITS_PER_HASH = 4


def apply_bloom_filter(rows: DataFrame, build_side: DataFrame) -> DataFrame:
    """Return all ``rows`` whose 64-bit ``hash`` appears in ``build_side``, plus some false positives.

    ``rows`` is not shuffled. The false positive rate is about 0.1% with up to four million build-side
    hashes, and 1% with ten million. Null hashes never match.
    """
    block_index = F.shiftrightunsigned("hash", 6 * _BITS_PER_HASH) % _BLOCKS
    bloom_filter = build_side.groupBy(block_index.alias("block")).agg(
        F.bit_or(_block_bitmask()).alias("bits")
    )
    has_all_bits = bloom_filter["bits"].bitwiseAND(_block_bitmask()) == _block_bitmask()
    return rows.join(
        F.broadcast(bloom_filter),
        (block_index == bloom_filter["block"]) & has_all_bits,
        "left_semi",
    )


def _block_bitmask() -> Column:
    """Build the block bitmask for ``hash``. Each bit position comes from six of the hash's low-order bits."""
    bit_positions = (
        F.shiftright("hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
