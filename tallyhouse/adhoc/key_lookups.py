"""Batch queries that differ only in their lookup keys into a single join.

A query ending in ``column = key`` or ``column IN (keys)`` is split after the column. Queries with
the same prefix form a *lookup group*, which is planned and scanned once and joined to all its keys.
Prefix matching only finds candidates. Spark's analyzed plan determines if the join is equivalent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from tallyhouse.adhoc.console import SqlConsole, is_row_wise_key_lookup
from tallyhouse.sources.storage import materialize

# An integer literal that fits in 64 bits, or a string literal without escapes.
_KEY_LITERAL_PATTERNS = (r"-?\d{1,18}+", r"'[^'\\]*+'")
_COMPARISON_PATTERN = "|".join(
    rf"=\s*+{literal}|IN\s*+\(\s*+{literal}(?:\s*+,\s*+{literal})*+\s*+\)"
    for literal in _KEY_LITERAL_PATTERNS
)
_IDENTIFIER_PATTERN = r"(?:\w++|`\w++`)"
_COLUMN_PATTERN = rf"{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})?+"
_LOOKUP_PATTERN = rf"(?is)\A\s*+SELECT\s(.*\b(?:WHERE|AND)\s++({_COLUMN_PATTERN}))\s*+({_COMPARISON_PATTERN})[\s;]*+\z"
# Keys could be commented out, and adding a column could change the other constructs' semantics.
_UNSUPPORTED_SYNTAX_PATTERN = (
    r"(?i)--|/\*|\|>|\bHAVING\b|\A\s*+SELECT\s++(?:DISTINCT|ALL)\b"
)
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_PARTITION_ID_MASK = -(2**33)


@dataclass(frozen=True)
class LookupGroup:
    """Queries sharing the prefix ``SELECT <beginning>``, which ends in the lookup ``column``."""

    beginning: str
    column: str
    quoted: bool
    members: DataFrame
    """The ``text_id`` and lookup ``keys`` of each query."""

    def look_up(self, console: SqlConsole) -> DataFrame | None:
        """Return each ``row`` with ``text_id`` and ``row_order``, or None if a join is unsafe."""
        base_df = console.query(f"SELECT {self.column}, {self.beginning} IS NOT NULL")
        if not (
            is_row_wise_key_lookup(base_df)
            and self._compares_plainly(base_df.schema[0])
        ):
            return None
        column_names = {
            f"column_{i}": name for i, name in enumerate(base_df.columns[1:])
        }
        rows = base_df.toDF("key", *column_names).withColumn(
            "place", monotonically_increasing_id()
        )
        keys = col("keys") if self.quoted else col("keys").try_cast("array<bigint>")
        lookup_keys = self.members.select(
            "text_id", explode(array_distinct(keys)).alias("key")
        )
        partition_offset = col("place").bitwiseAND(_PARTITION_ID_MASK)
        row_number = F.row_number().over(
            Window.partitionBy("text_id", partition_offset).orderBy("place")
        )
        return rows.join(lookup_keys, "key").select(
            "text_id",
            (partition_offset + row_number - 1).alias("row_order"),
            struct(
                *(
                    col(temp_name).alias(name)
                    for temp_name, name in column_names.items()
                )
            ).alias("row"),
        )

    def _compares_plainly(self, key_field: StructField) -> bool:
        """Return whether SQL compares the keys without type coercion, collation or padding."""
        if self.quoted:
            return key_field.dataType == StringType() and not key_field.metadata
        return isinstance(key_field.dataType, IntegralType)


def find_lookup_groups(queries: DataFrame, min_size: int) -> Iterator[LookupGroup]:
    """Yield groups of at least ``min_size`` queries without collecting their keys to the driver."""
    sql = col("sql")
    prefix, column, comparison = (
        regexp_extract(sql, _LOOKUP_PATTERN, i) for i in (1, 2, 3)
    )
    keys = regexp_extract_all(comparison, lit("|".join(_KEY_LITERAL_PATTERNS)), 0)
    lookups = queries.where(
        sql.rlike(_LOOKUP_PATTERN) & ~sql.rlike(_UNSUPPORTED_SYNTAX_PATTERN)
    ).select(
        "text_id",
        prefix.alias("beginning"),
        column.alias("column"),
        comparison.contains("'").alias("quoted"),
        transform(keys, lambda key: btrim(key, lit("'"))).alias("keys"),
    )
    # Materialize only if a group is found. Sorting enables data skipping when reading each group.
    materialize_once = cache(
        lambda: materialize(lookups.sortWithinPartitions("beginning"))
    )
    group_sizes = lookups.groupBy("beginning", "column", "quoted").count()
    for group in group_sizes.where(col("count") >= min_size).toLocalIterator():
        in_group = (col("beginning") == group.beginning) & (
            col("quoted") == group.quoted
        )
        yield LookupGroup(
            group.beginning,
            group.column,
            group.quoted,
            materialize_once().where(in_group),
        )
