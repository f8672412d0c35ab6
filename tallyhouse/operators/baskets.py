"""Exact co-occurrence counts over ``buyer``, ``basket`` and ``item`` rows.

``basket`` is a low-cardinality column, such as a date, that distinguishes a buyer's baskets.
"""

from fractions import Fraction
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.reshaping import union_all
from tallyhouse.sources.storage import materialize

_BASKET_KEY = ["buyer", "basket"]
_PAIR_KEY = ["item_a", "item_b"]

BLOCK_SIZE = 100


def find_frequent_pairs(
    purchases: DataFrame, min_buyers: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that at least ``min_buyers`` ``buyers`` had in one basket.

    ``buyers_a`` and ``buyers_b`` are each item's total distinct buyers. Three optimizations avoid
    expanding a large basket into all of its pairs, without changing the result:

    - Items with too few buyers cannot be in a frequent pair and are pruned.
    - Prefix filtering: for each item, the ``min_buyers - 1`` buyers with the largest baskets are
      deferred. A frequent pair still has another buyer to generate it as a candidate, so deferred
      buyers are only used for verification.
    - The rest of each basket is split into blocks of about ``block_size`` items, which are
      joined in separate tasks.
    """
    basket_items = materialize(purchases.select(*_BASKET_KEY, "item").distinct())
    buyer_counts = basket_items.groupBy("item").agg(
        count_distinct("buyer").alias("buyers")
    )
    buyer_counts = materialize(buyer_counts.where(col("buyers") >= min_buyers))
    large_baskets = materialize(
        basket_items.groupBy(*_BASKET_KEY).count().where(col("count") > block_size)
    )
    basket_items = basket_items.join(buyer_counts, "item", "left_semi")

    if large_baskets.isEmpty():
        pair_counts = _count_pairs(basket_items, large_baskets, block_size)
    else:
        histories = materialize(
            _find_large_basket_buyers(basket_items, large_baskets, min_buyers - 1)
        )
        prefix_items = basket_items.join(
            histories.where("held_back"), ["buyer", "item"], "left_anti"
        )
        candidate_pairs = materialize(
            _count_pairs(prefix_items, large_baskets, block_size)
        )
        pair_counts = _add_deferred_counts(candidate_pairs, histories)
    return (
        pair_counts.where(col("buyers") >= min_buyers)
        .join(buyer_counts.toDF("item_a", "buyers_a"), "item_a")
        .join(buyer_counts.toDF("item_b", "buyers_b"), "item_b")
    )


def find_frequent_itemsets(
    purchases: DataFrame, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return frequent itemsets of two or more ``items``, with ``baskets`` count and ``support``.

    Each pass extends only the frequent itemsets by one item. Each occurrence of an itemset keeps
    its basket's suffix in ``later``; identical occurrences are merged and weighted. Unlike an
    FP-tree, which must fit in one task's memory, all state is rows that Spark can shuffle and spill.
    """
    basket_items = materialize(purchases.select(*_BASKET_KEY, "item").distinct())
    num_baskets = basket_items.select(*_BASKET_KEY).distinct().count()
    min_count = max(ceil(num_baskets * min_support), min_baskets)

    # At most (mean basket size / min_support) items are frequent, which bounds the arrays below.
    frequent_items = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    baskets = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy(*_BASKET_KEY)
        .agg(sort_array(collect_list("item")).alias("later"))
        .select(F.slice("later", 1, 0).alias("items"), "later", lit(1).alias("baskets"))
    )
    occurrences = _extend_itemsets(materialize(_merge_extensible(baskets)))
    levels = []
    for size in count(2):
        itemsets = (
            _extend_itemsets(occurrences)
            .groupBy("items")
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(materialize(itemsets.where(col("baskets") >= min_count)))
        # Apriori property: a frequent itemset with one more item needs size + 1 subsets at this level.
        if levels[-1].count() <= size:
            break
        occurrences = materialize(
            _merge_extensible(
                _extend_itemsets(_prune_extensions(levels[-1], occurrences))
            )
        )
    return union_all(levels).withColumn(
        "support", try_divide("baskets", lit(num_baskets))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Emit one row per ``later`` item, with that item appended to the itemset."""
    return occurrences.select(
        "*", posexplode("later").alias("position", "item")
    ).select(
        array_append("items", col("item")).alias("items"),
        F.slice("later", col("position") + 2, F.size("later")).alias("later"),
        "baskets",
    )


def _prune_extensions(itemsets: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Keep only the ``later`` items that extend an occurrence to one of ``itemsets``."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("items")
    extensions = itemsets.groupBy(prefix).agg(
        collect_list(array_max("items")).alias("endings")
    )
    extensible = join_lookup(occurrences, extensions, "items")
    return extensible.withColumn(
        "later", sort_array(array_intersect("later", "endings"))
    )


def _merge_extensible(occurrences: DataFrame) -> DataFrame:
    extensible = occurrences.where(F.size("later") > 0)
    return extensible.groupBy("items", "later").agg(F.sum("baskets").alias("baskets"))


def _find_large_basket_buyers(
    basket_items: DataFrame, large_baskets: DataFrame, max_deferred: int
) -> DataFrame:
    """Collect the ``baskets`` per buyer and item, for buyers who have a large basket.

    ``held_back`` flags each item's ``max_deferred`` buyers with the largest baskets.
    """
    max_basket_sizes = large_baskets.groupBy("buyer").agg(F.max("count").alias("width"))
    histories = (
        materialize(join_lookup(basket_items, max_basket_sizes, "buyer"))
        .groupBy("buyer", "item", "width")
        .agg(collect_set("basket").alias("baskets"))
    )
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("width"), "buyer"))
    deferred = histories.select("buyer", "item", rank.alias("place")).where(
        col("place") <= max_deferred
    )
    return histories.join(deferred, ["buyer", "item"], "left").select(
        "buyer", "item", "baskets", col("place").isNotNull().alias("held_back")
    )


def _count_pairs(
    basket_items: DataFrame, large_baskets: DataFrame, block_size: int
) -> DataFrame:
    """Count buyers per item pair with a blocked self-join. Most baskets have a single block."""
    num_blocks = coalesce(F.ceil(col("count") / block_size), lit(1))
    blocked_items = basket_items.join(large_baskets, _BASKET_KEY, "left").select(
        *_BASKET_KEY,
        "item",
        pmod(xxhash64("item"), num_blocks).alias("own_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_block"),
    )
    left = blocked_items.toDF(*_BASKET_KEY, "item_a", "block_a", "block_b")
    right = blocked_items.toDF(*_BASKET_KEY, "item_b", "block_b", "block_a")
    pairs = left.join(right, [*_BASKET_KEY, "block_a", "block_b"]).where(
        "item_a < item_b"
    )
    return pairs.groupBy(*_PAIR_KEY).agg(count_distinct("buyer").alias("buyers"))


def _add_deferred_counts(pair_counts: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the deferred buyers who had both items in one basket to each candidate pair's count.

    Each item has few deferred buyers, so they are attached as an array column. Buyers deferred
    for both items are resolved within the row. Only the rest need a join, one lookup each.
    """

    def build_lookups(
        deferred: Column, other_deferred: Column, item_col: str
    ) -> Column:
        unresolved = F.filter(
            deferred,
            lambda entry: ~array_contains(other_deferred["buyer"], entry["buyer"]),
        )
        return transform(
            unresolved, lambda entry: entry.withField("item", col(item_col))
        )

    def has_shared_basket(entry: Column) -> Column:
        same_buyer = F.filter(
            deferred_b, lambda other: other["buyer"] == entry["buyer"]
        )
        return arrays_overlap(entry["baskets"], flatten(same_buyer["baskets"]))

    deferred_entries = collect_list(struct("buyer", "baskets")).alias("held")
    deferred_by_item = materialize(
        histories.where("held_back").groupBy("item").agg(deferred_entries)
    )
    for side in "ab":
        pair_counts = pair_counts.join(
            deferred_by_item.toDF(f"item_{side}", f"held_{side}"),
            f"item_{side}",
            "left",
        )
    deferred_a = coalesce("held_a", array())
    deferred_b = coalesce("held_b", array())

    buyer_count = (
        col("buyers") + F.size(F.filter(deferred_a, has_shared_basket))
    ).alias("buyers")
    lookups = concat(
        build_lookups(deferred_a, deferred_b, "item_b"),
        build_lookups(deferred_b, deferred_a, "item_a"),
    )
    other_baskets = histories.select(
        "buyer", "item", col("baskets").alias("other_baskets")
    )
    verified = (
        pair_counts.select(*_PAIR_KEY, inline(lookups))
        .join(other_baskets, ["buyer", "item"])
        .where(arrays_overlap("baskets", "other_baskets"))
        .select(*_PAIR_KEY, lit(1))
    )
    partial_counts = pair_counts.select(*_PAIR_KEY, buyer_count).union(verified)
    return partial_counts.groupBy(*_PAIR_KEY).agg(F.sum("buyers").alias("buyers"))
