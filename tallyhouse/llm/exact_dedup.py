"""Exact deduplication that avoids shuffling large groups of duplicates.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
A Misra-Gries sketch finds candidate heavy-hitter digests. These are counted exactly and their
canonical rows are broadcast, so their duplicates are resolved map-side. All other digests are
aggregated and joined back with a shuffle. Only built-in functions are used.

Null text is treated as empty. The row with the smallest ``doc_id`` in a group is canonical, with
null ids sorted last. Long texts are not truncated. Other input columns cannot cause name
collisions. Empty input returns an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import (
    carry,
    first_of_each,
    checkpoint_to_storage,
    text_or_empty,
)
from tallyhouse.operators.lookups import join_lookup

DEFAULT_SKETCH_SIZE = 8192
BITMAP_WORDS = 2**20

_MERGE_GROUPS = 64
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def find_duplicates(docs: DataFrame, counters: int = DEFAULT_SKETCH_SIZE) -> DataFrame:
    """Map each row to the canonical id, ``keep_id``, of its duplicate group.

    The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row per group is ``kept``, even if several rows share the canonical id.
    """
    digests = _compute_digests(docs)
    joined_df = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    unmatched_df = joined_df.where(isnull("group_size")).select(digests.columns)
    shuffled_df = join_lookup(
        unmatched_df, _select_canonical_rows(unmatched_df), "digest"
    )
    return (
        joined_df.where(isnotnull("group_size"))
        .unionByName(shuffled_df)
        .select(
            "doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("row_no") == col("winner.row_no")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame, counters: int = DEFAULT_SKETCH_SIZE) -> DataFrame:
    """Return one row per group of duplicate texts, preserving all columns of ``docs``.

    The ids of all duplicated texts are flagged in a size-bounded bitmap. Unflagged rows are
    neither rehashed nor shuffled, and a false positive only costs that extra work.
    """
    digests = _compute_digests(docs)
    duplicate_digests = digests.groupBy("digest").count().where("count > 1")
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftright(id_hash, 6), lit(BITMAP_WORDS)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    duplicates = join_lookup(digests, duplicate_digests, "digest", "left_semi")
    bitmap = checkpoint_to_storage(
        duplicates.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    joined_df = carry(docs, "doc_id", "text", word_index).join(
        broadcast(bitmap), "word", "left"
    )
    is_candidate = zeroifnull("bits").bitwiseAND(bit_mask) != 0

    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    candidates = joined_df.where(is_candidate).select(
        "row", "doc_id", _normalized_text_digest()
    )
    candidates = candidates.join(heavy_hitters, "digest", "left")
    is_known_duplicate = isnotnull("group_size") & ~col("doc_id").eqNullSafe(
        col("winner.doc_id")
    )
    deduplicated_df = first_of_each(candidates.where(~is_known_duplicate), ["digest"])
    return (
        joined_df.where(~is_candidate)
        .select("row")
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` frequent digests with their exact ``winner`` and ``group_size``.

    Spark's top-k sketch is a mergeable Misra-Gries summary. It finds every digest that accounts
    for more than ``6 / counters`` of all rows. The per-task sketches are merged in two stages.
    """
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {counters}), {counters})"
    )
    candidates = (
        digests.select(
            F.hex("digest").alias("item"), spark_partition_id().alias("task")
        )
        .groupBy((col("task") % _MERGE_GROUPS).alias("tasks"))
        .agg(expr(f"approx_top_k_accumulate(item, {counters})").alias("summary"))
        # Group by a constant key because a global aggregate fails when there is nothing to merge.
        .groupBy(col("tasks") >= 0)
        .agg(expr(top_k_sql).alias("top"))
        .select(explode("top.item").alias("item"))
        .select(unhex("item").alias("digest"))
    )
    frequent_digests = digests.join(broadcast(candidates), "digest", "left_semi")
    return checkpoint_to_storage(
        _select_canonical_rows(frequent_digests).where("group_size > 1")
    )


def _select_canonical_rows(digests: DataFrame) -> DataFrame:
    """Return the canonical row and group size for each digest.

    Partial aggregation reduces a large group before the shuffle even if the sketch missed it.
    """
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row_no")
    canonical_row = F.min(sort_key).alias("winner")
    group_size = count("*").alias("group_size")
    return digests.groupBy("digest").agg(canonical_row, group_size)


def _normalized_text_digest() -> Column:
    normalized_text = regexp_replace(
        text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return unhex(sha2(normalized_text, 256)).alias("digest")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return checkpoint_to_storage(
        docs.select(
            "doc_id",
            _normalized_text_digest(),
            monotonically_increasing_id().alias("row_no"),
        )
    )
