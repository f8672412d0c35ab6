"""Tests for DataFrame operators against brute force, with a hot key spanning many partitions."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    nullif,
    spark_partition_id,
    struct,
)

from tallyhouse.operators import (
    baskets,
    graphs,
    lookups,
    medians,
    ordered,
    ranking,
    reshaping,
)
from tests.support import assert_same_rows, make_dataframe, plan, rows, settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

EVENT_SCHEMA = "key bigint, time bigint, value bigint"


@pytest.fixture(scope="module")
def events():
    rng = Random(1)
    keys = [5] * 300 + [6] * 90 + [rng.randrange(40) for _ in range(200)]
    times = rng.sample(range(-1000, 1000), len(keys))
    return [(key, time, rng.randint(-3, 9)) for key, time in zip(keys, times)]


def group_by_key(events):
    return [
        list(group) for _, group in groupby(sorted(events), key=lambda event: event[0])
    ]


def test_sequential_ids_have_no_gaps(spark, events):
    numbered_df = ordered.add_sequential_ids(
        make_dataframe(spark, EVENT_SCHEMA, events), ["key", "time"], "id", after=2**40
    )
    expected = [(*event, 2**40 + n) for n, event in enumerate(sorted(events), 1)]
    assert_same_rows(rows(numbered_df), expected)


def test_scans_carry_state_across_partitions(spark, events):
    nullable_value = nullif("value", lit(0))
    scanned = ordered.SortedGroups.of(
        make_dataframe(spark, EVENT_SCHEMA, events), ["key"], ["time"]
    ).scan(
        nth=ordered.row_number(),
        total=ordered.running_total(col("value")),
        peak=ordered.running_max(col("value") * col("time")),
        before=ordered.lag(nullable_value),
        after=ordered.lead(nullable_value),
    )
    expected = []
    for group in group_by_key(events):
        padded = [None, *(value or None for _, _, value in group), None]
        for n, event in enumerate(group, 1):
            running_total = sum(value for _, _, value in group[:n])
            running_max = max(value * time for _, time, value in group[:n])
            expected.append(
                (*event, n, running_total, running_max, padded[n - 1], padded[n + 1])
            )
    assert_same_rows(rows(scanned.rows), expected)


def test_scans_skip_empty_partitions_after_filter(spark, events):
    filtered = (
        ordered.SortedGroups.of(
            make_dataframe(spark, EVENT_SCHEMA, events), ["key"], ["time"]
        )
        .where(F.abs("time") > 900)
        .scan(nth=ordered.row_number(), before=ordered.lag(col("time")))
    )
    expected = [
        (*event, n + 1, group[n - 1][1] if n else None)
        for group in group_by_key(event for event in events if abs(event[1]) > 900)
        for n, event in enumerate(group)
    ]
    assert_same_rows(rows(filtered.rows), expected)


def test_partition_bounds_support_nulls_special_characters_and_extreme_timestamps(
    spark,
):
    starts = [datetime.min, datetime(1582, 10, 10), datetime(9999, 12, 31)]
    timestamps = [
        None,
        *(start + timedelta(microseconds=n) for start in starts for n in range(12)),
    ]
    keys = ["", 'a"\\\n', "\U0001f600"]
    expected = [
        (key, timestamp, n) for key in keys for n, timestamp in enumerate(timestamps, 1)
    ]
    shuffled = [row[:2] for row in Random(6).sample(expected, len(expected))]
    df = spark.createDataFrame(shuffled, "key string, moment timestamp_ntz")
    numbered = ordered.SortedGroups.of(df, ["key"], ["moment"]).scan(
        nth=ordered.row_number()
    )
    assert_same_rows(rows(numbered.rows), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_large_groups(spark, events, keys):
    expected = []
    for key, time, value in events:
        group_values = [
            other for group_key, _, other in events if group_key == key or not keys
        ]
        higher_count = sum(other > value for other in group_values)
        expected.append(
            (
                key,
                time,
                value,
                higher_count + 1,
                sum(v for v in group_values if v >= value),
            )
        )
    ranked_df = ranking.rank_large_groups(
        make_dataframe(spark, EVENT_SCHEMA, events), keys, "value"
    )
    assert_same_rows(
        rows(ranked_df.select("key", "time", "value", "rank", "cumulative")), expected
    )


def test_last_row_and_tied_maxima_per_key(spark, events):
    df = make_dataframe(spark, EVENT_SCHEMA, events)
    last_rows = [group[-1] for group in group_by_key(events)]
    max_rows = [
        e
        for group in group_by_key(events)
        for e in group
        if e[2] == max(g[2] for g in group)
    ]
    assert_same_rows(rows(lookups.get_last_per_key(df, ["key"], ["time"])), last_rows)
    assert_same_rows(rows(lookups.get_max_rows_per_key(df, ["key"], "value")), max_rows)


def test_medians_are_exact(spark, events):
    values_by_key = {
        group[0][0]: [time // 7 for _, time, _ in group]
        for group in group_by_key(events)
    }
    bins = [
        (key, *value_count, len(values))
        for key, values in values_by_key.items()
        for value_count in Counter(values).items()
    ]
    histogram_df = make_dataframe(
        spark, "key bigint, value decimal(20,0), count bigint, total bigint", bins
    )
    actual = dict(rows(medians.histogram_medians(histogram_df, ["key"], "value")))
    assert actual == {key: median(values) for key, values in values_by_key.items()}


def test_explode_parallel_lists(spark):
    df = make_dataframe(
        spark, "id int, a string, b string", [(1, "x; y;", "1;2"), (2, "", None)]
    )
    args = (df, ["id"], {"left": "a", "right": "b"}, ";")
    truncated = [(1, 1, "x", "1"), (1, 2, "y", "2")]
    assert rows(reshaping.explode_parallel_lists(*args)) == truncated
    padded = [*truncated, (1, 3, "", None), (2, 1, "", None)]
    assert rows(reshaping.explode_parallel_lists(*args, to_longest=True)) == padded


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [(0,), (1,), (10,), (205,)]
    repeated_df = reshaping.repeat_rows(
        make_dataframe(spark, "n bigint", counts), "n", "copy", block=10
    )
    assert_same_rows(
        rows(repeated_df), [(n, copy + 1) for (n,) in counts for copy in range(n)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert (
            len(set(rows(repeated_df.where("n = 205").select(spark_partition_id()))))
            > 1
        )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(-50, 150), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (999, 500),
        (700, 700),
    ]
    components_df = graphs.connected_components(
        make_dataframe(spark, "src bigint, dst bigint", edges)
    )
    expected = [(node, -50) for node in range(-49, 150)]
    expected += [(node, 500) for node in (*range(501, 600), 999)]
    assert_same_rows(rows(components_df), expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_dangling_and_isolated_nodes(spark, iterations):
    rng, nodes = Random(3), range(30)
    sources = [rng.choice([0, rng.randrange(15)]) for _ in range(150)]
    weights = Counter((src, rng.randrange(25)) for src in sources)
    out_weights = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / 30)
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / 30)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {node: 0.15 / 30 + 0.85 * mass for node, mass in contributions.items()}

    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_dataframe(
        spark, "src bigint, dst bigint, weight bigint", weighted_edges
    )
    scores_df = graphs.page_rank(
        spark.range(30).toDF("node"), edges_df, iterations, 0.85
    )
    assert dict(rows(scores_df)) == pytest.approx(scores, rel=1e-12)


@pytest.fixture(scope="module")
def purchases():
    """Return purchases for four bulk buyers and many small buyers, including duplicate rows."""
    rng = Random(4)
    bulk = [(rng.randrange(4), rng.randrange(2), rng.randrange(40)) for _ in range(110)]
    small = [
        (rng.randrange(4, 40), rng.randrange(2), rng.randrange(9)) for _ in range(200)
    ]
    return bulk + small


def group_by_basket(purchases):
    items_by_basket = defaultdict(set)
    for buyer, basket, item in purchases:
        items_by_basket[buyer, basket].add(item)
    return items_by_basket


@pytest.mark.parametrize(
    ("min_buyers", "block_size"), [(1, 3), (2, 5), (3, 2), (3, 100)]
)
def test_frequent_pairs_are_exact_for_any_block_size(
    spark, purchases, min_buyers, block_size
):
    buyers = defaultdict(set)
    for (buyer, _), items in group_by_basket(purchases).items():
        for item_or_pair in (*items, *combinations(sorted(items), 2)):
            buyers[item_or_pair].add(buyer)
    expected = [
        (*pair, len(pair_buyers), len(buyers[pair[0]]), len(buyers[pair[1]]))
        for pair, pair_buyers in buyers.items()
        if isinstance(pair, tuple) and len(pair_buyers) >= min_buyers
    ]
    df = make_dataframe(spark, "buyer int, basket int, item int", purchases)
    pairs_df = baskets.find_frequent_pairs(df, min_buyers, block_size)
    actual = rows(pairs_df.select("item_a", "item_b", "buyers", "buyers_a", "buyers_b"))
    assert_same_rows(actual, expected)


def test_large_baskets_avoid_pair_explosion(spark):
    """Avoid expanding two 100,000-item baskets into ten billion pairs. Each item has a third buyer."""
    items_df = spark.range(100_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    buyers = array(lit(-1), lit(-2), floor(col("item") / 2))
    pairs_df = baskets.find_frequent_pairs(
        items_df.withColumn("buyer", explode(buyers)), min_buyers=3
    )
    distance_counts_df = pairs_df.groupBy(
        col("item_b") - col("item_a"), "buyers"
    ).count()
    assert rows(distance_counts_df) == [(1, 3, 50_000)]


def test_finds_frequent_itemsets_of_every_size(spark, purchases):
    bundle = [(buyer, 7, item) for buyer in range(4) for item in range(100, 105)]
    items_by_basket = group_by_basket(purchases + bundle)
    counts = Counter(
        itemset
        for items in items_by_basket.values()
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), count, count / len(items_by_basket))
        for itemset, count in counts.items()
        if count >= len(items_by_basket) / 25
    ]
    df = make_dataframe(spark, "buyer int, basket int, item int", purchases + bundle)
    assert_same_rows(
        rows(baskets.find_frequent_itemsets(df, Fraction(1, 25), 1)), expected
    )
    assert max(len(itemset) for itemset, _, _ in expected) == 5


def test_sequential_ids_by_block_have_no_gaps_and_are_pruned_when_unused(spark, events):
    block = struct("key", floor(col("time") / 100).alias("part"))
    numbered_df = ordered.add_sequential_ids_by_block(
        make_dataframe(spark, EVENT_SCHEMA, events), block, ["time"], "nth"
    )
    assert_same_rows(
        rows(numbered_df), [(*event, n) for n, event in enumerate(sorted(events), 1)]
    )
    aggregate_plan = plan(numbered_df.agg(F.count("nth"), F.sum("value")))
    assert "Join" not in aggregate_plan and "Window" not in aggregate_plan
