"""Expected results of the versioning jobs with default arguments, in DuckDB SQL."""

from tallyhouse.jobs.reports_sql import WITH_SALES
from tallyhouse.jobs.updates_sql import CUSTOMER_VERSIONS, LATEST_STAGED_LINES
from tallyhouse.sources.schema import CUSTOMER, ORDER_DETAIL, STORED_TABLES, Table


def as_text(table: Table, source: str | None = None) -> str:
    """Build SQL rendering ``table``, or a same-schema ``source``, as ids and tab-separated text."""
    values = ", ".join(
        f"coalesce({column}::VARCHAR, '')" for column in table.attributes
    )
    return (
        f"SELECT '{table.name}' AS table_name, {table.key} AS row_id, "
        f"concat_ws(chr(9), {values}) AS row_text FROM {source or table.name}"
    )


CHANGED_CUSTOMERS = f"""
SELECT {", ".join(CUSTOMER.columns)} FROM ({CUSTOMER_VERSIONS}) WHERE valid_to IS NULL
"""

CHANGED_LINES = f"""
WITH everyone AS ({CHANGED_CUSTOMERS}),
     winners AS ({LATEST_STAGED_LINES.replace("dim_customer", "everyone")})
SELECT * FROM order_detail ANTI JOIN winners USING (order_id)
UNION ALL SELECT * EXCLUDE (changed_at) FROM winners
"""

VERSION_CHANGES = f"""
WITH stored AS ({" UNION ALL ".join(map(as_text, STORED_TABLES))}),
changed AS (
    ({as_text(CUSTOMER, f"({CHANGED_CUSTOMERS})")}
     UNION ALL {as_text(ORDER_DETAIL, f"({CHANGED_LINES})")})
    EXCEPT SELECT * FROM stored
), compared AS (
    SELECT table_name, row_id, stored.row_text AS old_text, changed.row_text AS new_text
    FROM changed LEFT JOIN stored USING (table_name, row_id)
)
SELECT 1::BIGINT AS version, *, 'inserted' AS action FROM stored
UNION ALL
SELECT 2, table_name, row_id, new_text, if(old_text IS NULL, 'inserted', 'updated') FROM compared
UNION ALL
SELECT 3, table_name, row_id, coalesce(old_text, new_text),
       if(old_text IS NULL, 'deleted', 'updated')
FROM compared
"""

PRODUCT_SALES = f"""{WITH_SALES}
SELECT product_id, count(*) AS line_count, round(sum(amount), 2)::DOUBLE AS total
FROM sales GROUP BY ALL
"""

INDEXED_NAMES = f"{WITH_SALES} SELECT full_name AS name, customer_id FROM people"
