"""Fuzzy-match strings within edit distance 1, without pairwise comparisons.

Two strings are one edit apart if they share the prefix and suffix around one position. Each
position therefore yields a join key: a hash of that prefix and suffix. Reference strings are
counted per key, and a query's match count is the sum over its keys, because each match shares
exactly one key with it. A key shared by a million strings is still a single row.

A key is the XOR of one 128-bit hash per code point, indexed from the start for the prefix and
from the end for the suffix. Computing all keys of a string thus takes time linear in its length.

Spark estimates the size of the keys from the compressed input strings and would broadcast them.
To prevent this, strings and keys use sort-merge joins, with partitions sized by the key count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.sizing import num_partitions_for
from tallyhouse.sources.storage import materialize

_HASH_COLUMNS = ("high", "low")
_JOIN_KEY = ["growth", *_HASH_COLUMNS]
_KEYS_PER_POSITION = 3


def find_nearest_matches(
    queries: DataFrame, reference: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Match each distinct ``text`` in ``queries`` against ``reference`` within ``max_distance``.

    Returns the minimum Levenshtein ``distance`` in code points, the number of ``matches`` at that
    distance, and their highest ``id`` in ``reference``. Unmatched queries are omitted.
    """
    if max_distance not in (0, 1):
        raise ValueError("The distance is 0 or 1.")
    aggs = [F.sum("matches").alias("matches"), F.max("id").alias("id")]
    reference = materialize(
        reference.withColumn("matches", lit(1)).groupBy("text").agg(*aggs)
    )
    queries = materialize(
        queries.select("text").distinct().join(reference.hint("merge"), "text", "left")
    )
    exact_matches = queries.where(isnotnull("matches")).withColumn("distance", lit(0))
    if max_distance == 0:
        return exact_matches

    unmatched = queries.where(isnull("matches"))
    lengths = explode(sequence(length("text") - 1, length("text") + 1)).alias("length")
    length_matches = length("text") == col("length")
    candidate_lengths = unmatched.select(lengths).distinct().hint("rebalance")
    candidates = reference.join(candidate_lengths, length_matches, "left_semi")
    texts = candidates.select("text").union(unmatched.select("text"))
    num_positions = texts.agg(zeroifnull(F.sum(length("text") + 1))).first()[0]
    num_partitions = num_partitions_for(
        reference.sparkSession, _KEYS_PER_POSITION * num_positions
    )
    index = (
        _keys(candidates, 1, num_partitions, "matches", "id")
        .groupBy(_JOIN_KEY)
        .agg(*aggs)
    )
    matches = (
        _keys(unmatched, -1, num_partitions)
        .join(index.hint("merge"), _JOIN_KEY)
        .groupBy("digest")
        .agg(*aggs)
    )
    fuzzy_matches = (
        unmatched.select("text", _digest())
        .join(matches.hint("merge"), "digest")
        .drop("digest")
    )
    return exact_matches.unionByName(fuzzy_matches.withColumn("distance", lit(1)))


def _keys(
    texts: DataFrame, sign: int, num_partitions: int, *extra_cols: str
) -> DataFrame:
    """Generate each string's join keys. ``growth`` is the reference length minus the query length.

    ``sign`` is the ``growth`` when these strings are the longer side. Deleting any code point in
    a run of repeats gives the same string, so only the first emits a deletion key. Distinct
    strings that share a key differ in one code point, so the alphabet size bounds key skew.
    """
    terminated_chars = concat(array_remove(split("text", ""), ""), array(lit(None)))
    positions = (
        texts.select("text", _digest(), length("text").alias("length"), *extra_cols)
        .repartition(num_partitions, "digest")
        .select(
            "digest",
            "length",
            *extra_cols,
            posexplode(terminated_chars).alias("place", "letter")
        )
    )
    char, position = col("letter"), col("place")
    end_offset = position - col("length")
    text_window = Window.partitionBy("digest").orderBy(position)
    prefix_frame = text_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    insertion_hashes, deletion_hashes = [], []
    for hash_col in _HASH_COLUMNS:
        forward_hash, backward_hash = (
            xxhash64(lit(hash_col), char, offset) for offset in (position, end_offset)
        )
        prefix_xor = zeroifnull(
            bit_xor(forward_hash.bitwiseXOR(backward_hash)).over(prefix_frame)
        )
        positions = positions.withColumn(
            hash_col, bit_xor(backward_hash).over(full_frame).bitwiseXOR(prefix_xor)
        )
        insertion_hashes.append(col(hash_col))
        deletion_hashes.append(col(hash_col).bitwiseXOR(backward_hash).alias(hash_col))

    def build_key(length_diff: int, hashes: list[Column]) -> Column:
        return struct(lit(length_diff).alias("growth"), *hashes)

    positions = positions.withColumn(
        "starts_run", ~char.eqNullSafe(lag(char).over(text_window))
    )
    keys = array(
        build_key(-sign, insertion_hashes),
        when(char.isNotNull(), build_key(0, deletion_hashes)),
        when(char.isNotNull() & col("starts_run"), build_key(sign, deletion_hashes)),
    )
    keyed = positions.select("digest", *extra_cols, inline(keys)).dropna(
        subset="growth"
    )
    return keyed.repartition(num_partitions, *_JOIN_KEY)


def _digest() -> Column:
    return unhex(md5("text")).alias("digest")
