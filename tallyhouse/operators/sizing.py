"""Partition sizing and join hints that keep per-task memory bounded as the input grows.

Spark sizes tasks by compressed bytes, but narrow rows take many times that in a sort or a hash map.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
# Below this row count, a separate task is not worth the overhead.
SMALL_TABLE_ROWS = 50_000
# Approximate row count up to which a dimension stays below Spark's default broadcast threshold.
BROADCAST_ROWS = 250_000
# Maximum lookup rows per shuffle partition, since a join's hash table cannot spill to disk.
MAX_HASHED_ROWS = 2_000_000


def num_partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows, with at most ``ROWS_PER_TASK`` in each."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // SMALL_TABLE_ROWS
    )
    return max(1, parallelism, ceil(row_count / ROWS_PER_TASK))


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the materialized ``lookup`` as the build side.

    The streamed side is never sorted, so its skewed keys need no extra memory. No hint is added
    if the lookup is small enough to broadcast or too large to hash in memory.
    """
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = BROADCAST_ROWS < lookup.count() <= num_partitions * MAX_HASHED_ROWS
    return lookup.hint("shuffle_hash") if use_hash_join else lookup
