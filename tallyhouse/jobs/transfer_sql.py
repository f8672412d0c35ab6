"""DuckDB reference queries for the transfer jobs with default parameters."""

STORED_LINES = "SELECT * FROM order_detail"

TABLE_SUMMARIES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, min({key}) AS min_id, "
    f"max({key}) AS max_id, coalesce(sum(length({text_expr})), 0)::BIGINT AS text_length FROM {table}"
    for table, key, text_expr in (
        ("dim_region", "region_id", "region_name"),
        ("dim_country", "country_id", "country_name"),
        ("dim_customer", "customer_id", "first_name || last_name || address || city"),
        ("dim_category", "category_id", "category_name || category_description"),
        ("dim_product", "product_id", "product_name"),
        ("order_detail", "order_id", "''"),
    )
)

SALES_MART = """
SELECT order_id, customer_id, product_id, order_date, quantity, year(order_date) AS order_year,
       'Q' || quarter(order_date) AS order_quarter, monthname(order_date) AS month_name,
       first_name || ' ' || last_name AS customer_name, country_name, region_name,
       product_name, category_name, unit_price, unit_price::DECIMAL(38, 4) * quantity AS amount
FROM order_detail
LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_region USING (region_id)
LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_category USING (category_id)
"""

_SCALAR_FIELDS_SQL = ", ".join(
    rf"regexp_replace(coalesce({expr}, ''), '[\t\r\n]', ' ', 'g')"
    for expr in (
        "first_name || ' ' || last_name",
        "address",
        "city",
        "country_name",
        "region_name",
    )
)
_LIST_FIELDS_SQL = ", ".join(
    rf"string_agg(regexp_replace({expr}::VARCHAR, '[\t\r\n;]', ' ', 'g'), ';' ORDER BY order_id)"
    for expr in (
        "product_name",
        "category_name",
        "category_description",
        "unit_price",
        "quantity",
        "strftime(order_date, '%Y%m%d')",
    )
)

EXPORT_RECORDS = f"""
WITH chunks AS (
    SELECT customer_id, chunk_no, concat_ws(chr(9), {_LIST_FIELDS_SQL}) AS lists
    FROM (SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) + 999) // 1000
                    AS chunk_no
          FROM order_detail JOIN dim_product USING (product_id)
          JOIN dim_category USING (category_id))
    GROUP BY customer_id, chunk_no
)
SELECT customer_id, coalesce(chunk_no, 1) AS chunk_no,
       concat_ws(chr(9), {_SCALAR_FIELDS_SQL}, lists) AS line_text
FROM dim_customer LEFT JOIN dim_country USING (country_id) LEFT JOIN dim_region USING (region_id)
LEFT JOIN chunks USING (customer_id)
"""
