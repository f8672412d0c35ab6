"""Denormalize the six tables into a wide sales mart or export records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    isnull,
    lit,
    month,
    nvl,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.dates import calendar_year, month_name, quarter_label
from tallyhouse.functions.text import replace_with_spaces
from tallyhouse.operators.ordered import SortedGroups, row_number
from tallyhouse.operators.reshaping import repeat_rows, union_all
from tallyhouse.operators.sizing import num_partitions_for
from tallyhouse.plans.sales import (
    enriched_lines,
    customers_with_names,
    with_category,
    with_region,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.export_files import FIELD_SEPARATOR, LIST_FIELDS, LIST_SEPARATOR
from tallyhouse.sources.schema import ORDER_DETAIL
from tallyhouse.sources.storage import materialize

_FIELD_DELIMITERS = FIELD_SEPARATOR + "\r\n"
_ENTRY_DELIMITERS = _FIELD_DELIMITERS + LIST_SEPARATOR


def build_sales_mart(db: Database) -> DataFrame:
    """Enrich every order line with calendar labels, dimension names and its unrounded amount.

    Left joins preserve all lines. Dimension columns are null where a foreign key has no match.
    """
    lines_with_region = with_region(db, enriched_lines(db, "left"), "left")
    return with_category(db, lines_with_region, "left").select(
        *ORDER_DETAIL.columns,
        calendar_year("order_date").alias("order_year"),
        quarter_label("order_date").alias("order_quarter"),
        month_name(month("order_date")).alias("month_name"),
        col("name").alias("customer_name"),
        "country_name",
        "region_name",
        "product_name",
        "category_name",
        "unit_price",
        "amount",
    )


def export_lines(db: Database, chunk_size: int) -> DataFrame:
    """Build one export record per customer and chunk of ``chunk_size`` lines, by ``order_id``.

    Chunking bounds the record length regardless of a customer's order volume. Lines without a
    product or category are excluded, and a customer without lines gets a record without lists.
    """
    products = materialize(_product_entries(db))
    lines, large_customer_lines = _assign_chunks(db, products, chunk_size)
    items = lines.join(products, "product_id")
    item = struct(
        "order_id",
        "products",
        "categories",
        "descriptions",
        col("unit_price").cast("string").alias("prices"),
        col("quantity").cast("string").alias("quantities"),
        replace(col("order_date").cast("string"), lit("-")).alias("dates"),
    )
    sorted_items = sort_array(collect_list(when(isnull("head"), item)))
    num_partitions = num_partitions_for(
        db.spark, db.lines.count() + db.customers.count()
    )
    # Union the customer fields as one extra row per chunk, so that text is shuffled only once.
    # Category text is joined, and numbers and dates are cast to strings, after the shuffle.
    chunks = (
        union_all([items, _build_chunk_headers(db, large_customer_lines, chunk_size)])
        .repartition(num_partitions, "customer_id", "chunk_no")
        .join(_category_entries(db), "category_id", "left")
        .groupBy("customer_id", "chunk_no")
        .agg(F.max("head").alias("head"), sorted_items.alias("items"))
    )
    list_columns = [
        when(size("items") > 0, array_join(col("items")[name], LIST_SEPARATOR))
        for name in LIST_FIELDS
    ]
    return chunks.where(col("head").isNotNull()).select(
        "customer_id",
        "chunk_no",
        concat_ws(FIELD_SEPARATOR, "head", *list_columns).alias("line_text"),
    )


def _assign_chunks(
    db: Database, products: DataFrame, chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the order lines with ``chunk_no``, and the subset that required row numbering.

    Only customers with more than ``chunk_size`` lines need row numbers.
    """
    lines = db.lines.dropna(subset="customer_id")
    large_customers = materialize(
        lines.groupBy("customer_id").count().where(col("count") > chunk_size)
    )
    small_customer_lines = lines.join(
        large_customers, "customer_id", "left_anti"
    ).withColumn("nth", lit(1))
    large_customer_lines = lines.join(large_customers, "customer_id", "left_semi").join(
        products, "product_id", "left_semi"
    )
    sorted_groups = SortedGroups.of(large_customer_lines, ["customer_id"], ["order_id"])
    numbered = small_customer_lines.unionByName(
        sorted_groups.scan(nth=row_number()).rows
    )
    return (
        numbered.withColumn("chunk_no", ceil(col("nth") / chunk_size)),
        sorted_groups.rows,
    )


def _product_entries(db: Database) -> DataFrame:
    return db.products.join(db.categories, "category_id", "left_semi").select(
        "product_id",
        replace_with_spaces("product_name", _ENTRY_DELIMITERS).alias("products"),
        "unit_price",
        "category_id",
    )


def _category_entries(db: Database) -> DataFrame:
    return db.categories.select(
        "category_id",
        replace_with_spaces("category_name", _ENTRY_DELIMITERS).alias("categories"),
        replace_with_spaces("category_description", _ENTRY_DELIMITERS).alias(
            "descriptions"
        ),
    )


def _build_chunk_headers(db: Database, lines: DataFrame, chunk_size: int) -> DataFrame:
    """Build each record's first five fields: one row per chunk, and at least one per customer."""
    columns = ("name", "address", "city", "country_name", "region_name")
    fields = [
        replace_with_spaces(nvl(column, lit("")), _FIELD_DELIMITERS)
        for column in columns
    ]
    headers = (
        with_region(db, customers_with_names(db), "left")
        .join(lines.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            concat_ws(FIELD_SEPARATOR, *fields).alias("head"),
            nvl(ceil(col("count") / chunk_size), lit(1)).alias("chunks"),
        )
    )
    return repeat_rows(headers, "chunks", "chunk_no").drop("chunks")
