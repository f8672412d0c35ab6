"""Table definitions and schemas.

Six tables form the stored database::

    dim_region <- dim_country <- dim_customer <- order_detail -> dim_product -> dim_category

The others hold staged input, archived data, or usage records.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.money import PRICE_TYPE

_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, natural key, parent tables and nullable columns."""

    name: str
    types: Mapping[str, DataType]
    named_by: tuple[str, ...] = ()
    parents: tuple[Table, ...] = field(default=(), repr=False)
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        """The id column. Foreign keys in child tables use the same column name."""
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null in a published table."""
        return [column for column in self.columns if column not in self.optional]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def typed_columns(self) -> list[Column]:
        """Expressions that cast each column from its source type to the declared type."""
        return [col(name).cast(data_type) for name, data_type in self.types.items()]

    @property
    def natural_key(self) -> Column:
        """The natural key string that identifies a row in an export."""
        return concat_ws(" ", *self.named_by)


REGION = Table(
    "dim_region",
    {"region_id": _LONG, "region_name": _STRING},
    named_by=("region_name",),
)
COUNTRY = Table(
    "dim_country",
    {"country_id": _LONG, "country_name": _STRING, "region_id": _LONG},
    named_by=("country_name",),
    parents=(REGION,),
)
CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": _LONG,
        "first_name": _STRING,
        "last_name": _STRING,
        "address": _STRING,
        "city": _STRING,
        "country_id": _LONG,
    },
    named_by=("first_name", "last_name"),
    parents=(COUNTRY,),
)
CATEGORY = Table(
    "dim_category",
    {"category_id": _LONG, "category_name": _STRING, "category_description": _STRING},
    named_by=("category_name",),
)
PRODUCT = Table(
    "dim_product",
    {
        "product_id": _LONG,
        "product_name": _STRING,
        "unit_price": PRICE_TYPE,
        "category_id": _LONG,
    },
    named_by=("product_name",),
    parents=(CATEGORY,),
)
ORDER_DETAIL = Table(
    "order_detail",
    {
        "order_id": _LONG,
        "customer_id": _LONG,
        "product_id": _LONG,
        "order_date": DateType(),
        "quantity": _LONG,
    },
    parents=(CUSTOMER, PRODUCT),
)

ORDER_ARCHIVE = Table(
    "order_archive",
    {**ORDER_DETAIL.types, "unit_price": PRICE_TYPE, "country_id": _LONG},
    optional=("customer_id", "unit_price", "country_id"),
)
CUSTOMER_MERGES = Table("customer_merges", {"customer_id": _LONG, "survivor_id": _LONG})

STAGED_ORDERS = Table(
    "staged_orders",
    {**ORDER_DETAIL.types, "changed_at": _TIMESTAMP},
    parents=ORDER_DETAIL.parents,
)
STAGED_CUSTOMERS = Table(
    "staged_customers",
    {**CUSTOMER.types, "changed_at": _TIMESTAMP},
    parents=CUSTOMER.parents,
)
EXPORT_LINES = Table(
    "export_lines", {"file_name": _STRING, "line_no": _LONG, "line_text": _STRING}
)
SQL_REQUESTS = Table(
    "sql_requests",
    {
        "request_id": _LONG,
        "asked_at": _TIMESTAMP,
        "from_model": BooleanType(),
        "question": _STRING,
        "sql_text": _STRING,
    },
)
SAVED_QUERIES = Table(
    "saved_queries",
    {"query_id": _LONG, "from_model": BooleanType(), "sql_text": _STRING},
)

DIMENSIONS = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT)
STORED_TABLES = (*DIMENSIONS, ORDER_DETAIL)
STAGED_TABLES = (STAGED_ORDERS, STAGED_CUSTOMERS)

# Ids are assigned by name, so order lines are not clustered by customer. A Bloom filter per row
# group still lets single-customer reports skip most of the table.
WRITE_OPTIONS = {
    ORDER_DETAIL: {
        "parquet.bloom.filter.enabled#customer_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2 * 2**20),
    }
}

# Names of the six tables and their columns (in declared order) in reports and SQLite files.
BUSINESS_NAMES = {
    REGION: ("Region", ("RegionID", "Region")),
    COUNTRY: ("Country", ("CountryID", "Country", "RegionID")),
    CUSTOMER: (
        "Customer",
        ("CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"),
    ),
    CATEGORY: (
        "ProductCategory",
        ("ProductCategoryID", "ProductCategory", "ProductCategoryDescription"),
    ),
    PRODUCT: (
        "Product",
        ("ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"),
    ),
    ORDER_DETAIL: (
        "OrderDetail",
        ("OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered"),
    ),
}


def get_stored_table(name: str) -> Table:
    """Look up a stored table by ``name``."""
    tables = {table.name: table for table in STORED_TABLES}
    if name not in tables:
        raise ValueError(
            f"{name!r} is not one of the stored tables: {', '.join(tables)}"
        )
    return tables[name]


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def require_schema(table: Table, actual_schema: StructType) -> None:
    """Raise unless ``actual_schema`` has exactly the declared columns and types, in any order."""
    if {column.name: column.dataType for column in actual_schema} != table.types:
        raise SchemaMismatch(
            f"{table.name} should be {table.schema.simpleString()} but is {actual_schema.simpleString()}"
        )
