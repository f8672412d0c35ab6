"""DuckDB reference queries for the audit jobs with default arguments."""

from tallyhouse.jobs.load_sql import NATURAL_KEYS, WITH_EXPORT
from tallyhouse.jobs.updates_sql import CUSTOMER_VERSIONS, MERGED_LINES
from tallyhouse.sources.schema import STAGED_TABLES, STORED_TABLES

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_id, "
    f"count(*) AS orphan_rows FROM {child} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent}) "
    f"GROUP BY {column}"
    for child, column, parent in (
        ("dim_country", "region_id", "dim_region"),
        ("dim_customer", "country_id", "dim_country"),
        ("dim_product", "category_id", "dim_category"),
        ("order_detail", "customer_id", "dim_customer"),
        ("order_detail", "product_id", "dim_product"),
        ("staged_customers", "country_id", "dim_country"),
        ("staged_orders", "customer_id", "dim_customer"),
        ("staged_orders", "product_id", "dim_product"),
    )
)

KEY_AND_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
           (SELECT count(*) FROM {table.name}) AS row_count,
           (SELECT count(*) FROM {table.name} WHERE {column} IS NULL) AS null_rows,
           count(*) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT count({column}) AS copies FROM {table.name} GROUP BY {column})
    WHERE copies > 1 AND {column == table.key}
    """ for table in STORED_TABLES + STAGED_TABLES for column in table.columns)

EXPORT_ITEMS = f"""{WITH_EXPORT}
SELECT file_name, line_no, item_no, product, category, description, price, quantity, order_date
FROM items
"""

REJECTED_RECORDS = f"""{WITH_EXPORT}
SELECT file_name, line_no,
       CASE WHEN line_text = '' THEN 'blank'
            WHEN field_count < 4 THEN 'too_short'
            WHEN full_name NOT LIKE '% %' THEN 'one_word_name'
            ELSE 'unknown_country' END AS reason,
       line_text
FROM records ANTI JOIN new_customer USING (file_name, line_no)
"""

REJECTED_PURCHASES = f"""{WITH_EXPORT}
SELECT file_name, line_no, item_no, product,
       CASE WHEN field_count < 11 THEN 'short_record'
            WHEN full_name NOT IN (SELECT full_name FROM new_customer) THEN 'unknown_customer'
            WHEN quantity_text IS NULL OR date_text IS NULL THEN 'short_list'
            WHEN product NOT IN (SELECT product_name FROM new_product) THEN 'unknown_product'
            WHEN quantity IS NULL THEN 'bad_quantity'
            ELSE 'bad_date' END AS reason
FROM items ANTI JOIN new_line USING (file_name, line_no, item_no) WHERE product IS NOT NULL
"""

FILE_RECONCILIATION = f"""{WITH_EXPORT}
SELECT file_name,
       (SELECT count(*) FROM records WHERE file_name = files.file_name) AS records,
       (SELECT count(*) FROM new_customer WHERE file_name = files.file_name) AS customers,
       (SELECT count(product) FROM items WHERE file_name = files.file_name) AS listed_items,
       (SELECT count(*) FROM new_line WHERE file_name = files.file_name) AS order_lines,
       (SELECT coalesce(round(sum(unit_price::DECIMAL(38, 4) * quantity), 2), 0)::DOUBLE
        FROM new_line WHERE file_name = files.file_name) AS loaded_total
FROM (SELECT DISTINCT file_name FROM export_lines) files
"""

REPRICING_EFFECT = f"""{WITH_EXPORT}
SELECT product_name, count(*) AS line_count,
       count(*) FILTER (price <> unit_price) AS repriced_lines,
       round(sum(price::DECIMAL(38, 4) * quantity), 2)::DOUBLE AS listed_total,
       round(sum(unit_price::DECIMAL(38, 4) * quantity), 2)::DOUBLE AS loaded_total,
       round(sum((unit_price::DECIMAL(38, 4) - price) * quantity), 2)::DOUBLE AS difference
FROM new_line WHERE price IS NOT NULL GROUP BY ALL
"""

COUNTRY_REGION_CONFLICTS = f"""{WITH_EXPORT}
SELECT country AS country_name, region AS region_name, count(*) AS records,
       region = max(region) OVER (PARTITION BY country) AS gets_customers
FROM records WHERE region <> '' GROUP BY country, region
QUALIFY count(*) OVER (PARTITION BY country) > 1
"""

DUPLICATE_CUSTOMER_NAMES = """
SELECT customer_id, first_name || ' ' || last_name AS name, count(*) OVER same AS namesakes,
       max(customer_id) OVER same AS resolved_id,
       country_id <> arg_max(country_id, customer_id) OVER same AS other_country,
       (SELECT count(*) FROM order_detail WHERE customer_id = c.customer_id) AS line_count
FROM dim_customer c WINDOW same AS (PARTITION BY first_name || ' ' || last_name)
QUALIFY namesakes > 1
"""

DUPLICATE_ORDER_LINES = """
SELECT customer_id, product_id, order_date, quantity, count(*) AS copies,
       min(order_id) AS first_order_id,
       round(max(unit_price)::DECIMAL(38, 4) * quantity * (count(*) - 1), 2)::DOUBLE
           AS surplus_total
FROM order_detail LEFT JOIN dim_product USING (product_id)
GROUP BY customer_id, product_id, order_date, quantity HAVING count(*) > 1
"""

SALES_BY_MISSING_LINK = """
SELECT CASE WHEN p.product_id IS NULL THEN 'product' WHEN c.customer_id IS NULL THEN 'customer'
            WHEN n.country_id IS NULL THEN 'country' WHEN r.region_id IS NULL THEN 'region'
            ELSE 'nothing' END AS missing,
       count(*) AS line_count, round(sum(unit_price::DECIMAL(38, 4) * quantity), 2)::DOUBLE AS total
FROM order_detail
LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_country n USING (country_id) LEFT JOIN dim_region r USING (region_id)
GROUP BY 1
"""

LATE_ENTRIES = """
SELECT order_id, customer_id, product_id, order_date, quantity, changed_at AS entered_at,
       changed_at::DATE - order_date AS days_late,
       order_date < date_trunc('quarter', changed_at) AS restates_quarter
FROM staged_orders
SEMI JOIN dim_customer USING (customer_id) SEMI JOIN dim_product USING (product_id)
ANTI JOIN order_detail USING (order_id)
WHERE order_id IS NOT NULL AND quantity IS NOT NULL AND days_late IS NOT NULL
QUALIFY days_late > 7 AND row_number() OVER (
    PARTITION BY order_id ORDER BY changed_at, customer_id, product_id, order_date, quantity) = 1
"""

UNCOVERED_RETURNS = """
SELECT customer_id, product_id, order_date, sum(quantity)::BIGINT AS quantity, balance
FROM (SELECT *, (sum(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY order_date))
                ::BIGINT AS balance
      FROM order_detail)
WHERE balance < 0 GROUP BY ALL HAVING sum(quantity) < 0
"""

UNUSUAL_QUANTITIES = """
SELECT *, median(abs(quantity - median_quantity)) OVER (PARTITION BY product_id) AS spread
FROM (SELECT order_id, product_id, quantity,
             median(quantity) OVER (PARTITION BY product_id) AS median_quantity
      FROM order_detail QUALIFY count(*) OVER (PARTITION BY product_id) >= 20)
QUALIFY abs(quantity - median_quantity) > 50 * greatest(spread, 1)
"""

IDENTITY_GROUPS = """
WITH RECURSIVE folded AS (
    SELECT customer_id, country_id,
           translate(COLUMNS(['city', 'name', 'address']),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM (SELECT *, first_name || ' ' || last_name AS name FROM dim_customer) WHERE city <> ''
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM folded a JOIN folded b USING (country_id, city)
    WHERE a.name = b.name OR (a.address = b.address AND a.address <> '')
), reached AS (
    SELECT customer_id, customer_id AS member FROM dim_customer
    UNION SELECT customer_id, other FROM reached JOIN links ON member = one
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

RELOCATED_SALES = f"""
WITH history AS ({CUSTOMER_VERSIONS}), located AS (
    SELECT year(order_date) AS order_year, customer_id,
           unit_price::DECIMAL(38, 4) * quantity AS amount,
           arg_max(country_id, version) FILTER (version = 1 OR valid_from::DATE <= order_date)
               AS country_id_then,
           arg_max(country_id, version) AS country_id_now
    FROM ({MERGED_LINES}) JOIN dim_product USING (product_id) JOIN history USING (customer_id)
    GROUP BY order_id, order_year, customer_id, amount
)
SELECT order_year, country_id_then, country_id_now, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, round(sum(amount), 2)::DOUBLE AS total
FROM located GROUP BY ALL
"""

# DuckDB's levenshtein counts bytes, not characters, so it only prefilters candidate pairs.
SUGGESTED_NAMES = f"""{WITH_EXPORT}, stored AS ({NATURAL_KEYS}), unknown AS (
    (SELECT 'customer' AS dimension, full_name AS export_name FROM named WHERE field_count >= 4
     UNION SELECT 'product', product FROM items WHERE product <> '')
    EXCEPT SELECT dimension, natural_key FROM stored
), pairs AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, translate(export_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS a FROM unknown
    ) JOIN (
        SELECT *, translate(natural_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS b FROM stored
    ) USING (dimension)
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
), near AS (
    SELECT *, (a <> b)::BIGINT AS distance FROM pairs
    WHERE list_bool_or([
        left(a, n) = left(b, n)
        AND (substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2))
             OR substr(a, n + 1) = substr(b, n + 2))
        FOR n IN range(length(a) + 1)])
    QUALIFY distance = min(distance) OVER (PARTITION BY dimension, export_name)
)
SELECT dimension, export_name, distance, count(*) AS candidates, max(resolved_id) AS matched_id,
       arg_max(natural_key, resolved_id) AS matched_name
FROM near GROUP BY ALL
"""
