"""Connected components and PageRank over edge tables with the columns ``src`` and ``dst``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    nvl,
    posexplode,
    when,
)

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.reshaping import union_all
from tallyhouse.sources.storage import materialize

# Iterations in the same query plan reuse one shuffle of the edges.
STEPS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length, and the
    number of edges never grows.
    """
    oriented_edges = materialize(_orient_edges(edges, col("src"), col("dst")))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the ``score`` of each ``node`` after ``iterations`` steps from a uniform distribution.

    ``edges`` has one row per pair of nodes, with a ``weight``. A dangling node (one with no
    outgoing edges) distributes its score evenly over all nodes.

    The uniform contribution from teleportation and dangling nodes is stored in a virtual node
    with a null id. A node's score is that value plus its own. Each iteration is then a single
    join and sum, with no total collected to the driver in between.
    """
    nodes = materialize(nodes)
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(nodes, edges, num_nodes))
    null_node = transitions.where(isnull("src") & isnull("dst"))
    ranks = null_node.select("dst", lit(1 / num_nodes)).toDF("node", "value")
    teleport = when(isnull("dst"), (1 - damping) / num_nodes).otherwise(0)
    for step in range(1, iterations + 1):
        ranks = (
            transitions.join(ranks, col("src").eqNullSafe(col("node")))
            .groupBy("dst")
            .agg(teleport + damping * F.sum(col("share") * col("value")))
            .toDF("node", "value")
        )
        if step % STEPS_PER_PLAN == 0 or step == iterations:
            ranks = materialize(ranks)
    base_score = ranks.where(isnull("node")).select("value").scalar()
    score = base_score + nvl("value", lit(0))
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def _build_transitions(nodes: DataFrame, edges: DataFrame, num_nodes: int) -> DataFrame:
    """Return the transition weight (``share``) from ``src`` to ``dst``, including the null node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    share = (col("weight") / col("outflow")).alias("share")
    edge_transitions = join_lookup(edges, out_weights, "src").select(
        "src", "dst", share
    )
    dangling_nodes = nodes.toDF("src").join(out_weights, "src", "left_anti")
    to_null = dangling_nodes.withColumn("share", lit(1 / num_nodes))
    # The null node's value is part of every score, so its transitions are the sum over all nodes.
    from_null = edge_transitions.groupBy("dst").agg(F.sum("share").alias("share"))
    null_to_null = dangling_nodes.agg((count("*") / num_nodes).alias("share"))
    return union_all([edge_transitions, to_null, from_null, null_to_null])


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return edges.where(src != dst).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, "low", "left")
    return _orient_edges(joined, col("high"), coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), "high")
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _orient_edges(joined, src, col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").isEmpty()
