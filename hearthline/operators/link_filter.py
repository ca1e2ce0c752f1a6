"""A Bloom filter of links, stored as a table so that both building and probing it are distributed.

Each link sets eight bits in one block of four 64-bit words. With 14 links per block, the filter uses under
three bytes per link and has a false positive rate of about 0.1%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.sources.folders import children

_WORDS_PER_BLOCK = 4
_LINKS_PER_BLOCK = 14
_BLOCKS_PER_FILE = 100_000


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("link"), F.lit(num_blocks))


def _bit_masks() -> list[Column]:
    """Return one mask per word of the block, holding the two bits that the row's link sets."""
    link_hash = F.xxhash64(F.lit("bits"), "link")

    def build_bit_mask(hash_index: int) -> Column:
        bit_position = (
            F.shiftright(link_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return [
        build_bit_mask(2 * word).bitwiseOR(build_bit_mask(2 * word + 1))
        for word in range(_WORDS_PER_BLOCK)
    ]


def save_link_filter(links: DataFrame, path: str) -> None:
    """Build and save a Bloom filter of the ``link`` column. The directory name records the number of blocks."""
    num_blocks = max(1, math.ceil(links.count() / _LINKS_PER_BLOCK))
    words = F.array(*[F.bit_or(mask) for mask in _bit_masks()])
    bloom_filter = links.groupBy(_block_index(num_blocks).alias("block")).agg(
        words.alias("words")
    )
    bloom_filter.coalesce(math.ceil(num_blocks / _BLOCKS_PER_FILE)).write.parquet(
        f"{path}/blocks={num_blocks}"
    )


def with_maybe_stored_flag(df: DataFrame, path: str) -> DataFrame:
    """Add ``maybe_stored``, which is true for every ``link`` in the saved filter and for rare false positives."""
    (folder,) = children(df.sparkSession, path)
    bloom_filter = df.sparkSession.read.schema(
        "block bigint, words array<bigint>"
    ).parquet(f"{path}/{folder}")
    probed = df.withColumn(
        "block", _block_index(int(folder.removeprefix("blocks=")))
    ).join(bloom_filter, "block", "left")
    matched_bits = F.array(
        *[
            F.col("words")[word].bitwiseAND(mask)
            for word, mask in enumerate(_bit_masks())
        ]
    )
    return probed.select(
        *df.columns,
        matched_bits.eqNullSafe(F.array(*_bit_masks())).alias("maybe_stored"),
    )
