"""Map-side Bloom filtering of rows that cannot match a large set of join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from tidebook.functions.logic import is_true

_WORD_BITS = 21
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``build_side`` and the rest.

    Each build-side key sets a few bits in one of the Bloom filter's roughly two million 64-bit
    words. Only non-empty words are broadcast, so the size is bounded for any number of keys.
    Matching is null-safe and has no false negatives. The false positive rate grows with the number
    of keys, but rows with the same key always end up in the same output.
    """
    common_types = df.select(*keys).union(build_side.select(*keys)).dtypes
    key_hash = xxhash64(*[col(key).cast(dtype) for key, dtype in common_types])
    word_index = shiftrightunsigned("_hash", 64 - _WORD_BITS)
    bit_positions = [
        f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    ]
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bloom_filter = (
        build_side.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    joined = df.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    may_match = is_true(col("_bits").bitwiseAND(mask) == mask)
    temp_columns = ("_hash", "_word", "_bits")
    return joined.filter(may_match).drop(*temp_columns), joined.filter(~may_match).drop(
        *temp_columns
    )
