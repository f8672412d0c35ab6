"""DataFrame helpers shared by the corpus operators.

Ids may be null or duplicated, so operators identify rows by a composite *row key*: the id and a
hash of the text. Rows with the same key are treated identically. Operators that preserve their
input columns pack them into one struct to avoid name collisions with intermediate columns.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.sources.storage import materialize, scratch_folder, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id long, text_hash long"

MAX_BROADCAST_ROWS = 1_000_000

_LOW_RESOURCE_CONF = {
    # Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held off-heap twice: in the executor and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_conf_lock = Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def row_key_columns() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def doc_id_nulls_last(name: str) -> Column:
    """Return ``doc_id`` aliased as ``name``, with nulls replaced by the maximum long value."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias(name)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and full ``text`` of every row."""
    return docs.select(*row_key_columns(), text_or_empty().alias("text"))


def carry(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns of ``docs`` into a ``row`` struct and select ``extra_cols`` alongside it."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    aliases = {name: f"other_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def first_of_each(carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``carry`` output by ``keys``, keeping the smallest id with a stable tiebreak.

    Spark applies the limit within each task before the shuffle, which limits skew from hot keys.
    """
    row = col("row")
    values = [row[name].cast("string") for name in carried.schema["row"].dataType.names]
    window = Window.partitionBy(*keys).orderBy(
        row["doc_id"].asc_nulls_last(), xxhash64(*values)
    )
    return (
        carried.withColumn("place", row_number().over(window))
        .where("place = 1")
        .drop("place")
    )


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session-wide ``settings``, restoring each when the last context using it exits."""
    with _conf_lock:
        for name, value in settings.items():
            if not _conf_ref_counts[spark, name]:
                _original_conf_values[spark, name] = spark.conf.get(name, None)
            _conf_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            for name in settings:
                _conf_ref_counts[spark, name] -= 1
                if not _conf_ref_counts[spark, name]:
                    _restore_conf(spark, name)


def use_low_resource_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces the local disk and off-heap memory used by jobs."""
    return with_settings(spark, _LOW_RESOURCE_CONF)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    with use_low_resource_conf(df.sparkSession):
        return materialize(df)


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute()``, then delete the intermediate data it wrote."""
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        df = compute()
        with use_low_resource_conf(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow ``df`` and broadcast it if it is small; otherwise leave it to be shuffled."""
    return broadcast(df) if _is_broadcastable(df) else df


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join narrow ``annotations`` on ``doc_id``, for a result that is read several times.

    If they are too large to broadcast, the join shuffles the texts. The result is then
    checkpointed so that the shuffle runs only once.
    """
    if _is_broadcastable(annotations):
        return docs.join(broadcast(annotations), "doc_id", "left")
    return checkpoint_to_storage(docs.join(annotations, "doc_id", "left"))


def is_top_frequent(df: DataFrame, count_col: str, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` rows with the highest ``count_col`` above 1.

    The threshold comes from a log-scale histogram, which has fewer than 3,000 bins for any input.
    """
    bin_index = floor(64 * log(count_col))
    histogram = (
        df.where(col(count_col) > 1)
        .groupBy(bin_index)
        .agg(F.max(count_col), count("*"))
        .collect()
    )
    for _, max_count, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return col(count_col) > max_count
    return col(count_col) > 1


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS


def _restore_conf(spark: SparkSession, name: str) -> None:
    del _conf_ref_counts[spark, name]
    if (value := _original_conf_values.pop((spark, name))) is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
