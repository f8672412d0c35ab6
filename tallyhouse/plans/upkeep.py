"""Database maintenance: quarantine orphaned rows and compare two loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from tallyhouse.operators.reshaping import union_all
from tallyhouse.operators.sizing import hint_hash_join, num_partitions_for
from tallyhouse.plans.publishing import Publication
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import (
    CUSTOMER,
    DIMENSIONS,
    ORDER_DETAIL,
    STORED_TABLES,
    Table,
)
from tallyhouse.sources.storage import materialize

KEPT = "kept"


def validate_references(db: Database) -> Database:
    """Check referential integrity, adding ``outcome`` and ``broken_column`` to all six tables.

    A row is kept if all of its foreign keys match kept rows. Otherwise its outcome is
    ``missing_parent``, which takes precedence, or ``quarantined_parent``. Rows are joined only to
    the broken ids, so they are not shuffled as long as there are few of those.
    """

    def validate_table(table: Table) -> DataFrame:
        df = db[table]
        missing_fk = lit(None).cast("string")
        quarantined_fk = lit(None).cast("string")
        for parent, parent_df in zip(table.parents, validated.load(*table.parents)):
            found_col = f"found_{parent.key}"
            broken_ids = _find_broken_foreign_keys(
                db[table], parent_df, parent.key
            ).toDF(parent.key, found_col)
            df = df.join(broken_ids, parent.key, "left")
            missing_fk = coalesce(
                missing_fk, when(isnull(parent.key) | ~F.col(found_col), parent.key)
            )
            quarantined_fk = coalesce(
                quarantined_fk, when(F.col(found_col), parent.key)
            )
        outcome = (
            when(missing_fk.isNotNull(), "missing_parent")
            .when(quarantined_fk.isNotNull(), "quarantined_parent")
            .otherwise(KEPT)
        )
        broken_column = coalesce(missing_fk, quarantined_fk).alias("broken_column")
        df = df.select(*table.columns, outcome.alias("outcome"), broken_column)
        return materialize(df) if table in DIMENSIONS else df

    validated = Database(db.spark, validate_table)
    return validated


def _find_broken_foreign_keys(
    df: DataFrame, validated_parents: DataFrame, key: str
) -> DataFrame:
    """Return the foreign keys in ``df`` with no kept parent, and whether the parent exists."""
    references = df.select(key).distinct().join(validated_parents, key, "left")
    broken = references.where(~F.col("outcome").eqNullSafe(KEPT))
    return materialize(broken.select(key, isnotnull("outcome").alias("found")))


def write_repaired_tables(
    db: Database, publication: Publication
) -> dict[Table, DataFrame]:
    """Write rows that pass ``validate_references`` as the six tables and verify their references.

    Rejected rows are written to ``<table>_quarantine`` tables, which are read back and returned.
    """
    validated = validate_references(db)
    is_valid = isnull("broken_column")
    publication.replace(
        Database(db.spark, lambda t: validated[t].where(is_valid)), references=True
    )

    def write_quarantine(table: Table) -> DataFrame:
        return publication.write(
            f"{table.name}_quarantine", validated[table].where(~is_valid)
        )

    return dict(
        zip(STORED_TABLES, run_concurrently(db.spark, write_quarantine, STORED_TABLES))
    )


def compare_loads(old: Database, new: Database) -> DataFrame:
    """Diff two loads by table and natural key: row counts, max ids and the effect of a reload."""
    return union_all(_compare_table(old, new, table) for table in STORED_TABLES)


def _compare_table(old: Database, new: Database, table: Table) -> DataFrame:
    if table is ORDER_DETAIL:
        comparison = _compare_order_lines(old, new)
        is_changed = expr("old_rows != new_rows")
    else:
        comparison = _aggregate_by_natural_key(old, table, "old").join(
            _aggregate_by_natural_key(new, table, "new"), "natural_key", "full"
        )
        is_changed = expr("old_rows != new_rows OR old.details != new.details")
    outcome = (
        when(isnull("old_rows"), "added")
        .when(isnull("new_rows"), "dropped")
        .when(is_changed, "changed")
        .when(F.col("old.id") != F.col("new.id"), "renumbered")
        .otherwise("same")
    )
    return comparison.select(
        lit(table.name).alias("table_name"),
        "natural_key",
        *(zeroifnull(f"{side}_rows").alias(f"{side}_rows") for side in ("old", "new")),
        *(F.col(f"{side}.id").alias(f"{side}_id") for side in ("old", "new")),
        outcome.alias("outcome"),
    )


def _aggregate_by_natural_key(db: Database, table: Table, side: str) -> DataFrame:
    """Return the count and highest-id row per key, with foreign keys resolved to natural keys."""
    df, attributes = _with_parent_natural_keys(db, table)
    max_id_row = F.max(
        struct(F.col(table.key).alias("id"), struct(*attributes).alias("details"))
    )
    aggregates = [count("*").alias(f"{side}_rows"), max_id_row.alias(side)]
    return df.groupBy(table.natural_key.alias("natural_key")).agg(*aggregates)


def _compare_order_lines(old: Database, new: Database) -> DataFrame:
    """Return each side's row count and max id per order line natural key, or null if absent.

    Keys are range-partitioned by ``tail``, which starts with the product name. This colocates
    each product's lines, so the name compresses well in both the shuffle and the output.
    """
    num_partitions = num_partitions_for(
        old.spark, old.lines.count() + new.lines.count()
    )
    lines = union_all(
        [
            _build_line_keys(old, "old", num_partitions),
            _build_line_keys(new, "new", num_partitions),
        ]
    )
    sides, keys = ("old", "new"), ["tail", "head"]
    aggregates = [F.sum(f"{side}_rows").alias(f"{side}_rows") for side in sides]
    aggregates += [F.max(f"{side}_id").alias(f"{side}_id") for side in sides]
    counts = (
        lines.repartitionByRange(num_partitions, *keys)
        .withColumns({f"{side}_rows": when(F.col("side") == side, 1) for side in sides})
        .withColumns(
            {f"{side}_id": when(F.col("side") == side, F.col("id")) for side in sides}
        )
        .groupBy(keys)
        .agg(*aggregates, count("tail").alias("keyed"))
    )
    # A filter on an aggregate cannot be pushed down, so both branches reuse the same shuffle.
    keyed = counts.where("keyed > 0").sortWithinPartitions(keys)
    orphans = counts.where("keyed = 0").groupBy("tail").agg(*aggregates)
    return union_all([keyed, orphans]).select(
        concat("head", lit("\t"), "tail").alias("natural_key"),
        *(f"{side}_rows" for side in sides),
        *(struct(F.col(f"{side}_id").alias("id")).alias(side) for side in sides),
    )


def _build_line_keys(db: Database, side: str, num_salts: int) -> DataFrame:
    """Split each line's natural key at the first tab. Orphans get a salt as ``head`` instead."""
    df, (first, *rest) = _with_parent_natural_keys(db, ORDER_DETAIL)
    natural_key = concat(
        first, *(concat(lit("\t"), col.cast("string")) for col in rest)
    )
    head = substring_index(first, "\t", 1)
    salt = pmod(F.hash(ORDER_DETAIL.key), lit(num_salts)).cast("string")
    return df.withColumn("tail", substr(natural_key, length(head) + 2)).select(
        F.col(ORDER_DETAIL.key).alias("id"),
        lit(side).alias("side"),
        "tail",
        when(isnull("tail"), salt).otherwise(head).alias("head"),
    )


def _with_parent_natural_keys(
    db: Database, table: Table
) -> tuple[DataFrame, list[Column]]:
    """Return the table's rows and attribute columns, with foreign keys resolved to natural keys."""
    df = db[table]
    attributes = {name: F.col(name) for name in table.attributes}
    for parent in table.parents:
        lookup = db[parent].select(parent.key, parent.natural_key.alias(parent.name))
        # Lines can be heavily skewed by customer; a hash join avoids sorting a hot key in one task.
        lookup = hint_hash_join(lookup) if parent is CUSTOMER else lookup
        df, attributes[parent.key] = df.join(lookup, parent.key, "left"), F.col(
            parent.name
        )
    return df, list(attributes.values())
