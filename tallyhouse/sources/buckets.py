"""Bucket order lines and products on the same key so they can be joined without a shuffle.

Spark reads each bucket in a single task that it cannot split, so a product with many lines would
cause a straggler. Lines for these *hot* products are stored separately in evenly sized files and
use a broadcast join. A product is hot if its lines exceed half the average bucket size, which
limits the number of hot products to twice the bucket count for any data distribution.

The first part of the order lines table is bucketed, and the second holds the hot lines. Parts
appended later use a regular join until compaction rebuckets the lines.
"""

from dataclasses import dataclass, replace
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyhouse.operators.reshaping import union_all
from tallyhouse.sources.schema import ORDER_DETAIL, PRODUCT, WRITE_OPTIONS, Table
from tallyhouse.sources.versions import Draft, ManifestEntry, Snapshot

LINES_PER_BUCKET = 2**24
PRODUCTS_PER_BUCKET = 2**19

_BUCKET_KEY = PRODUCT.key
_COUNT, _HOT_IDS = "buckets", "hot_products"


@dataclass(frozen=True)
class BucketedLines:
    """A snapshot's cold, hot and appended order lines, and the products to join them to."""

    cold: DataFrame
    hot: DataFrame
    appended: DataFrame | None
    hot_ids: DataFrame
    products: DataFrame

    def with_products(self) -> DataFrame:
        """Inner join all lines to their products. Only appended lines may be shuffled."""
        hot_products = self.products.join(
            broadcast(self.hot_ids), _BUCKET_KEY, "left_semi"
        )
        # A bucket of products fits in memory, so use a hash join to avoid sorting the lines.
        joined = [
            self.cold.join(self.products.hint("shuffle_hash"), _BUCKET_KEY),
            self.hot.join(broadcast(hot_products), _BUCKET_KEY),
        ]
        if self.appended is not None:
            joined.append(self.appended.join(self.products, _BUCKET_KEY))
        return union_all(joined)


def bucket_count(snapshot: Snapshot, table: Table = ORDER_DETAIL) -> int:
    """Return the number of buckets in ``table``, or 0 if it is not bucketed."""
    entry = snapshot.tables.get(table.name)
    return entry.facts.get(_COUNT, 0) if entry else 0


def count_bucketed_parts(snapshot: Snapshot, table: Table) -> int:
    """Return how many leading parts of ``table`` form its bucket layout, or 0 if not bucketed."""
    if not bucket_count(snapshot, table):
        return 0
    return 2 if table is ORDER_DETAIL else 1


def open_buckets(snapshot: Snapshot) -> BucketedLines | None:
    """Return the snapshot's bucketed lines, or None unless products are bucketed the same way."""
    buckets = bucket_count(snapshot)
    if not buckets or bucket_count(snapshot, PRODUCT) != buckets:
        return None
    lines_entry = snapshot.tables[ORDER_DETAIL.name]
    products_entry = snapshot.tables[PRODUCT.name]
    if len(products_entry.parts) > 1:
        return None
    cold_part, hot_part, *appended_parts = lines_entry.parts
    return BucketedLines(
        _read(snapshot, ORDER_DETAIL, cold_part, buckets),
        snapshot.read_parts([hot_part], ORDER_DETAIL.schema),
        (
            snapshot.read_parts(appended_parts, ORDER_DETAIL.schema)
            if appended_parts
            else None
        ),
        snapshot.read_parts([lines_entry.aids[_HOT_IDS]], f"{_BUCKET_KEY} bigint"),
        _read(snapshot, PRODUCT, products_entry.parts[0], buckets),
    )


def bucket_lines(draft: Draft, buckets: int | None = None) -> None:
    """Bucket the draft's lines and products. The bucket count is chosen automatically if unset."""
    lines, products = (
        draft.snapshot.read(t.name, t.schema) for t in (ORDER_DETAIL, PRODUCT)
    )
    n_lines = lines.count()
    buckets = buckets or _choose_bucket_count(draft, n_lines, products.count())
    cold_part, hot_part, hot_ids_part = (
        draft.new_part(ORDER_DETAIL.name) for _ in range(3)
    )

    counts = lines.groupBy(_BUCKET_KEY).count()
    counts.where(col("count") > n_lines / (2 * buckets)).select(
        _BUCKET_KEY
    ).write.parquet(draft.base.path(hot_ids_part))
    hot_ids = broadcast(draft.base.read_parts([hot_ids_part], f"{_BUCKET_KEY} bigint"))
    _write(
        lines.join(hot_ids, _BUCKET_KEY, "left_anti"),
        ORDER_DETAIL,
        draft.base.path(cold_part),
        buckets,
    )
    hot_lines = (
        lines.join(hot_ids, _BUCKET_KEY, "left_semi")
        .select(lines.columns)
        .hint("rebalance")
    )
    hot_lines.write.options(**WRITE_OPTIONS[ORDER_DETAIL]).parquet(
        draft.base.path(hot_part)
    )

    entry = _build_bucketed_entry(
        draft.snapshot, ORDER_DETAIL, [cold_part, hot_part], buckets
    )
    draft.put(
        ORDER_DETAIL.name, replace(entry, rows=n_lines, aids={_HOT_IDS: hot_ids_part})
    )
    bucket_products(draft)


def bucket_products(draft: Draft) -> None:
    """Bucket the draft's products to match its lines, without rewriting the lines."""
    snapshot = draft.snapshot
    part = draft.new_part(PRODUCT.name)
    buckets = bucket_count(snapshot)
    _write(
        snapshot.read(PRODUCT.name, PRODUCT.schema),
        PRODUCT,
        snapshot.path(part),
        buckets,
    )
    draft.put(PRODUCT.name, _build_bucketed_entry(snapshot, PRODUCT, [part], buckets))


def _build_bucketed_entry(
    snapshot: Snapshot, table: Table, parts: list[str], buckets: int
) -> ManifestEntry:
    entry = snapshot.tables.get(table.name, ManifestEntry(table.schema.toDDL(), []))
    return replace(entry.rewritten(entry.parts, parts), facts={_COUNT: buckets})


def _choose_bucket_count(draft: Draft, n_lines: int, n_products: int) -> int:
    required_buckets = ceil(
        max(n_lines / LINES_PER_BUCKET, n_products / PRODUCTS_PER_BUCKET)
    )
    max_buckets = int(draft.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(required_buckets, draft.spark.sparkContext.defaultParallelism), max_buckets
    )


def _write(df: DataFrame, table: Table, path: str, buckets: int) -> None:
    """Write bucketed Parquet. Partitions and buckets share a hash, so each task writes one file."""
    temp_table = _temp_table_name()
    writer = (
        df.select(table.columns)
        .repartition(buckets, _BUCKET_KEY)
        .write.bucketBy(buckets, _BUCKET_KEY)
    )
    writer.saveAsTable(temp_table, "parquet", path=path, **WRITE_OPTIONS.get(table, {}))
    df.sparkSession.sql(f"DROP TABLE {temp_table}")


def _read(snapshot: Snapshot, table: Table, part: str, buckets: int) -> DataFrame:
    spark = snapshot.spark
    temp_table = _temp_table_name()
    spark.sql(
        f"CREATE TABLE {temp_table} ({table.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({_BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION :path",
        {"path": snapshot.path(part)},
    )
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def _temp_table_name() -> str:
    """Generate a unique name for temporarily registering a part in the catalog.

    Spark only gets bucketing metadata from its catalog. The table is external, so dropping it
    does not delete any files.
    """
    return f"spark_catalog.default.tallyhouse_{uuid4().hex}"
