"""Bloom and bitmap pre-filters that avoid shuffling non-matching rows in large joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the Bloom filter's broadcast size, at 64 bits per row. More keys only add false positives for the join to drop.
SIEVE_BITS = 1 << 26
# Caps the exact bitmap's broadcast size, at under 200 bytes per non-empty block of 1,024 consecutive ids.
ID_BLOCKS = 1 << 19

# Sentinel block for null keys, outside the block range of any real id.
_NULL_BLOCK = 1 << 62


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches of `build_side` on `key`, without shuffling them.

    Each key in `build_side` is hashed to a single bit. Key types must match on both sides; null keys are allowed.
    """
    bit_index = f"pmod(xxhash64({', '.join(key)}), {SIEVE_BITS})"
    word_index = F.expr(f"{bit_index} DIV 64")
    mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def split_by_exact_bitmap(
    rows: DataFrame, build_side: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Like `split_by_bloom_filter`, but with no false positives, since each id has its own bit.

    Return None unless the key is one integer column and `build_side` (scanned eagerly) fits in about ID_BLOCKS blocks.
    """
    if [dtype for _, dtype in build_side.select(*key).dtypes] not in (
        ["bigint"],
        ["int"],
    ):
        return None
    block = F.expr(f"coalesce(shiftright({key[0]}, 10), {_NULL_BLOCK})")
    offset = f"int(coalesce({key[0]}, 0) & 1023)"
    if build_side.agg(F.approx_count_distinct(block)).first()[0] > ID_BLOCKS:
        return None
    word_index = F.expr(f"shiftright({offset}, 6)")
    mask = F.expr(f"shiftleft(1L, {offset} % 64)")
    words = F.array(
        *(F.bit_or(F.when(word_index == n, mask).otherwise(0)) for n in range(16))
    )
    bitmap = F.broadcast(
        build_side.groupBy(block.alias("_block")).agg(words.alias("_words"))
    )
    join_condition = (block == F.col("_block")) & (
        F.get("_words", word_index).bitwiseAND(mask) != 0
    )
    return rows.join(bitmap, join_condition, "left_semi"), rows.join(
        bitmap, join_condition, "left_anti"
    )
