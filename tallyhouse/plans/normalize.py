"""Normalize export records into the six tables.

Each table applies its own validation rules and zips only the list columns it needs. A record
with no valid customer can therefore still produce a country or a product, and a short price list
does not drop any order lines. Ids are consecutive, start at 1 and are deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallyhouse.functions.parsing import parse_date, parse_price, parse_quantity
from tallyhouse.functions.text import (
    first_word,
    has_multiple_words,
    later_words,
    single_spaced,
)
from tallyhouse.operators.lookups import join_lookup, get_last_per_key
from tallyhouse.operators.ordered import add_sequential_ids_by_block, add_sequential_ids
from tallyhouse.operators.reshaping import compute_once, explode_parallel_lists
from tallyhouse.sources.database import Database
from tallyhouse.sources.export_files import EXPORT_ORDER, LIST_SEPARATOR, RECORD_ORDER
from tallyhouse.sources.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from tallyhouse.sources.storage import materialize

# Maps each exploded column name to its source list column.
LIST_COLUMNS = {
    "product": "products",
    "category": "categories",
    "description": "descriptions",
    "price": "prices",
    "quantity": "quantities",
    "order_date": "dates",
}
_PARSERS = {"price": parse_price, "quantity": parse_quantity, "order_date": parse_date}
_RECORDS_PER_BLOCK = 256


def normalize(records: DataFrame) -> Database:
    """Return the six tables of an export. Each is built lazily, after its parent tables."""
    db = Database(records.sparkSession, lambda table: build_table(table, records, db))
    return db


def build_table(table: Table, records: DataFrame, parents: Database) -> DataFrame:
    """Build one table from an export, resolving its foreign keys against ``parents``."""
    builders = {
        REGION: build_regions,
        COUNTRY: build_countries,
        CUSTOMER: build_customers,
        CATEGORY: build_categories,
        PRODUCT: build_products,
        ORDER_DETAIL: build_order_lines,
    }
    return builders[table](records, *parents.load(*table.parents))


def build_regions(records: DataFrame) -> DataFrame:
    """Build one row per distinct non-empty region, with ids assigned in name order."""
    region_names = (
        extract_locations(records).select(col("region").alias("region_name")).distinct()
    )
    return with_ids(region_names, REGION, ["region_name"])


def build_countries(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Build one row per distinct country and region. A country in two regions gets two rows."""
    locations = resolve(
        records.select("country", "region").distinct(), "region", REGION, regions
    )
    renamed = locations.withColumnRenamed("country", "country_name")
    return with_ids(renamed, COUNTRY, ["country_name", "region"])


def build_customers(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Build one row per valid customer record, with ids assigned by name, then export order."""
    return with_ids(
        extract_customers(records, countries), CUSTOMER, ["name", *RECORD_ORDER]
    )


def build_categories(records: DataFrame) -> DataFrame:
    """Build one row per distinct non-empty category, with its last description in export order."""
    categories = get_last_per_key(
        listed_categories(records), ["category"], EXPORT_ORDER
    )
    renamed = categories.select(
        col("category").alias("category_name"),
        col("description").alias("category_description"),
    )
    return with_ids(renamed, CATEGORY, ["category_name"])


def build_products(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one row per distinct product name, with its last valid price and category."""
    return with_ids(get_latest_products(records, categories), PRODUCT, ["product_name"])


def build_order_lines(
    records: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one row per valid purchase, with ids in export order. Keeps returns and duplicates."""
    # Id assignment reads its input twice, and the explode is the most expensive step of the load.
    purchases = materialize(resolve_purchases(records, customers, products))
    block = struct("file_name", expr(f"line_no div {_RECORDS_PER_BLOCK}").alias("part"))
    numbered = add_sequential_ids_by_block(
        purchases, block, ["line_no", "item_no"], ORDER_DETAIL.key
    )
    return numbered.select(ORDER_DETAIL.columns)


def with_ids(
    rows: DataFrame, table: Table, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign sequential ids to ``rows`` in ``order`` and select the columns of ``table``."""
    projected = rows.select(*dict.fromkeys([*table.attributes, *order]))
    return add_sequential_ids(projected, order, table.key, after).select(table.columns)


def ids_by_name(table: Table, rows: DataFrame, name: str) -> DataFrame:
    """Map each natural key, aliased as ``name``, to its highest id."""
    return rows.groupBy(table.natural_key.alias(name)).agg(
        F.max(table.key).alias(table.key)
    )


def resolve(
    rows: DataFrame, name: str, table: Table, dimension: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up the ``dimension`` id by the natural key in column ``name``, without join fan-out."""
    return join_lookup(rows, ids_by_name(table, dimension, name), name, how)


def listed_items(
    records: DataFrame,
    *item_columns: str,
    keep: Sequence[str] = (),
    to_longest: bool = False,
) -> DataFrame:
    """Explode the lists for ``item_columns`` by position. Invalid numbers and dates become null."""
    list_columns = {column: LIST_COLUMNS[column] for column in item_columns}
    items = explode_parallel_lists(
        records, [*RECORD_ORDER, *keep], list_columns, LIST_SEPARATOR, to_longest
    )
    parsed = {
        column: _PARSERS[column](col(column))
        for column in item_columns
        if column in _PARSERS
    }
    return compute_once(items, **parsed) if parsed else items


def extract_locations(records: DataFrame) -> DataFrame:
    """Return the country and region of every record with a region. The country may be empty."""
    return records.where(col("region") != "").select("country", "region")


def with_full_name(records: DataFrame) -> DataFrame:
    """Normalize whitespace in ``name``, the join key for customers."""
    return records.withColumn("name", single_spaced("name"))


def parse_customer_names(records: DataFrame) -> DataFrame:
    """Keep records whose name has at least two words, and add ``first_name`` and ``last_name``."""
    return (
        with_full_name(records)
        .where(has_multiple_words("name"))
        .withColumns(
            {"first_name": first_word("name"), "last_name": later_words("name")}
        )
    )


def extract_customers(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return records with a valid name and a known country. The record's region is ignored."""
    matched = resolve(parse_customer_names(records), "country", COUNTRY, countries)
    return matched.select(*RECORD_ORDER, "name", *CUSTOMER.attributes)


def listed_categories(records: DataFrame) -> DataFrame:
    """Return every non-empty category entry that has a corresponding description."""
    return listed_items(records, "category", "description").where(col("category") != "")


def extract_prices(records: DataFrame) -> DataFrame:
    """Return every product entry that has a non-empty category and a valid price."""
    items = listed_items(records, "product", "category", "price")
    return items.where((col("category") != "") & col("price").isNotNull())


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each product's last ``extract_prices`` row in export order, which sets its price."""
    latest = get_last_per_key(listings, ["product"], EXPORT_ORDER)
    return latest.withColumnsRenamed({"product": "product_name", "price": "unit_price"})


def get_latest_products(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's last listing with a valid price and a category in ``categories``."""
    priced_items = listed_items(records, "product", "category", "price").dropna(
        subset="price"
    )
    listings = resolve(priced_items, "category", CATEGORY, categories)
    return get_latest_listings(listings.drop("category")).select(PRODUCT.attributes)


def resolve_purchases(
    records: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return purchases with a known customer and product and a valid quantity and date.

    Customers are resolved before the explode, so the lookup runs per record, not per purchase.
    """
    customer_records = resolve(
        parse_customer_names(records), "name", CUSTOMER, customers
    )
    items = listed_items(
        customer_records, "product", "quantity", "order_date", keep=["customer_id"]
    )
    valid_items = items.dropna(subset=["quantity", "order_date"])
    return resolve(valid_items, "product", PRODUCT, products).select(
        *EXPORT_ORDER, *ORDER_DETAIL.attributes
    )
