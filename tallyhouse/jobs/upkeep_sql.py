"""Expected results of the maintenance jobs with default arguments, in DuckDB SQL."""

import re

from tallyhouse.jobs.load_sql import CATEGORIES, COUNTRIES, REGIONS
from tallyhouse.jobs.reports_sql import CONTROL_TOTALS
from tallyhouse.jobs.transfer_sql import TABLE_SUMMARIES
from tallyhouse.jobs.updates_sql import (
    APPENDED_LINES,
    MERGED_CUSTOMERS,
    MERGED_PRODUCTS,
)
from tallyhouse.jobs.versions_sql import CHANGED_CUSTOMERS, CHANGED_LINES, as_text
from tallyhouse.sources.schema import (
    CUSTOMER,
    CUSTOMER_MERGES,
    ORDER_ARCHIVE,
    ORDER_DETAIL,
    STORED_TABLES,
)

CONSOLIDATED_ROWS = f"""
WITH folded AS (
    SELECT customer_id, country_id,
           [translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR x IN [first_name || ' ' || last_name, city]] AS person
    FROM dim_customer WHERE city <> ''
), merges AS (
    SELECT customer_id, max(customer_id) OVER (PARTITION BY person, country_id) AS survivor_id
    FROM folded QUALIFY customer_id < survivor_id
), survivors AS (
    SELECT * FROM dim_customer ANTI JOIN merges USING (customer_id)
), moved AS (
    SELECT order_detail.* REPLACE (coalesce(survivor_id, customer_id) AS customer_id)
    FROM order_detail LEFT JOIN merges USING (customer_id)
)
{as_text(CUSTOMER, "survivors")} UNION ALL {as_text(ORDER_DETAIL, "moved")}
UNION ALL {as_text(CUSTOMER_MERGES, "merges")}
"""

ARCHIVED_ROWS = f"""
WITH old AS (SELECT * FROM order_detail WHERE order_date < DATE '2022-01-01'),
recent AS (SELECT * FROM order_detail ANTI JOIN old USING (order_id)),
erased AS (
    SELECT customer_id FROM dim_customer
    SEMI JOIN old USING (customer_id) ANTI JOIN recent USING (customer_id)
), staying AS (
    SELECT * FROM dim_customer ANTI JOIN erased USING (customer_id)
), archived AS (
    SELECT * REPLACE (if(customer_id IN (FROM erased), NULL, customer_id) AS customer_id)
    FROM old LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_customer USING (customer_id)
)
{as_text(CUSTOMER, "staying")} UNION ALL {as_text(ORDER_DETAIL, "recent")}
UNION ALL {as_text(ORDER_ARCHIVE, "archived")}
"""


def _substitute_tables(sql: str, **tables: str) -> str:
    """Replace table names in ``sql`` according to the ``tables`` mapping."""
    return re.sub(
        rf"(?<!')\b({'|'.join(tables)})\b", lambda match: tables[match[0]], sql
    )


def _build_max_id_sql(key: str, *tables: str) -> str:
    ids_sql = " UNION ALL ".join(f"SELECT {key} FROM {table}" for table in tables)
    return f"(SELECT coalesce(max({key}), 0) FROM ({ids_sql}))"


def _offset_new_ids(merge_sql: str, key: str, table: str) -> str:
    """Build SQL that offsets the new ids in ``merge_sql`` past any referenced by order lines."""
    offset = f"{_build_max_id_sql(key, table, 'changed_lines')} - {_build_max_id_sql(key, table)}"
    new_key = f"{key} + if(action = 'inserted', {offset}, 0) AS {key}"
    return f"SELECT * EXCLUDE (action) REPLACE ({new_key}) FROM ({merge_sql})"


_REFRESH_STEPS = {
    "changed_customers": CHANGED_CUSTOMERS,
    "changed_lines": CHANGED_LINES,
    "listed_regions": REGIONS,
    "listed_categories": CATEGORIES,
    "merged_dim_region": f"""
        SELECT * FROM dim_region UNION ALL
        SELECT {_build_max_id_sql("region_id", "dim_region", "dim_country")}
                   + row_number() OVER (ORDER BY region_name), region_name
        FROM listed_regions ANTI JOIN dim_region USING (region_name)""",
    "merged_dim_country": f"""
        SELECT * FROM dim_country UNION ALL
        SELECT {_build_max_id_sql("country_id", "dim_country", "changed_customers")}
                   + row_number() OVER (ORDER BY country_id), country_name,
               (SELECT max(region_id) FROM merged_dim_region WHERE region_name = listed.region_name)
        FROM (FROM ({COUNTRIES}) JOIN listed_regions USING (region_id)) listed
        ANTI JOIN (FROM dim_country JOIN dim_region USING (region_id))
            USING (country_name, region_name)""",
    "merged_dim_category": f"""
        SELECT stored.* REPLACE (coalesce(
            if(stored.category_id = max(stored.category_id) OVER (PARTITION BY category_name),
               listed.category_description, NULL), stored.category_description
        ) AS category_description)
        FROM dim_category stored LEFT JOIN listed_categories listed USING (category_name)
        UNION ALL
        SELECT {_build_max_id_sql("category_id", "dim_category", "dim_product")}
                   + row_number() OVER (ORDER BY category_name), category_name, category_description
        FROM listed_categories ANTI JOIN dim_category USING (category_name)""",
    "merged_dim_customer": _offset_new_ids(
        _substitute_tables(
            MERGED_CUSTOMERS,
            dim_customer="changed_customers",
            dim_country="merged_dim_country",
        ),
        "customer_id",
        "changed_customers",
    ),
    "merged_dim_product": _offset_new_ids(
        _substitute_tables(MERGED_PRODUCTS, dim_category="merged_dim_category"),
        "product_id",
        "dim_product",
    ),
    "appended_lines": _substitute_tables(
        APPENDED_LINES,
        dim_customer="merged_dim_customer",
        dim_product="merged_dim_product",
        order_detail="changed_lines",
    ),
    "merged_order_detail": "FROM changed_lines UNION ALL FROM appended_lines",
    **{
        f"kept_{table.name}": f"FROM merged_{table.name}"
        + "".join(
            f" SEMI JOIN kept_{parent.name} USING ({parent.key})"
            for parent in table.parents
        )
        for table in STORED_TABLES
    },
}
_VALID_TABLE_NAMES = {table.name: f"kept_{table.name}" for table in STORED_TABLES}
_QUARANTINE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) - (SELECT count(*) FROM {valid_table}) AS n FROM merged_{name}"
    for name, valid_table in _VALID_TABLE_NAMES.items()
)

REFRESH_SUMMARY = f"""
WITH {", ".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in _REFRESH_STEPS.items())}
SELECT 'table' AS kind, table_name AS name, row_count, max_id, text_length,
       NULL::DOUBLE AS control_total
FROM ({_substitute_tables(TABLE_SUMMARIES, **_VALID_TABLE_NAMES)})
UNION ALL SELECT 'quarantine', name, n, NULL, NULL, NULL FROM ({_QUARANTINE_COUNTS})
UNION ALL SELECT 'report', report, row_count, NULL, NULL, control_total
FROM ({_substitute_tables(CONTROL_TOTALS, **_VALID_TABLE_NAMES)})
"""
