"""Integer sets stored as bitmaps with one 64-bit word per row, so nearby values share a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Caps the prefilter's broadcast size. Extra keys add false positives, but never false negatives.
MAX_PREFILTER_WORDS = 2**20
_KEYS_PER_WORD = 4


def bitmap_word_index(value: Column) -> Column:
    """Return the index of the bitmap word that holds an integer."""
    return shiftright(value, 6)


def count_distinct_in_word(value: Column) -> Column:
    """Return an aggregate that counts the distinct integers within one bitmap word."""
    return bit_count(bit_or(_bit_mask(value)))


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` on ``keys`` and rows that cannot.

    Broadcasts a single-hash Bloom filter of ``lookup_df``, which should be materialized. ``df``
    is not shuffled, so a subsequent exact join only has to shuffle the possible matches.
    """
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, MAX_PREFILTER_WORDS)
    # Cast keys to a common type, because equal values of different types hash differently.
    key_types = df.select(*keys).union(lookup_df.select(*keys)).dtypes
    bit_index = pmod(
        xxhash64(*(col(key).cast(dtype) for key, dtype in key_types)),
        lit(64 * num_words),
    )
    mask = _bit_mask(bit_index)
    word_index = bitmap_word_index(bit_index)
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    might_match = zeroifnull("_bits").bitwiseAND(mask) != 0
    return joined.where(might_match).select(df.columns), joined.where(
        ~might_match
    ).select(df.columns)


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
