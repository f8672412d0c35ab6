"""DuckDB reference queries for the load jobs, over ``export_lines`` and the stored tables."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def build_trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _build_list_item_sql(field: str) -> str:
    return build_trim_sql(f"unnest(string_split({field}, ';'))")


# Common table expressions for the parsed export and the six normalized tables built from it.
WITH_EXPORT = rf"""
WITH split AS (
    SELECT file_name, line_no, {build_trim_sql("line_text")} AS line_text,
           [{build_trim_sql("x")} FOR x IN string_split({build_trim_sql("line_text")}, chr(9))] AS f
    FROM export_lines WHERE line_no > 1
), records AS (
    SELECT file_name, line_no, line_text, len(f) AS field_count,
           f[1] AS name, f[2] AS address, f[3] AS city, f[4] AS country, f[5] AS region,
           f[6] AS products, f[7] AS categories, f[8] AS descriptions,
           f[9] AS prices, f[10] AS quantities, f[11] AS dates,
           regexp_replace(f[1], '{WHITESPACE_PATTERN}+', ' ', 'g') AS full_name
    FROM split
), named AS (
    SELECT *, split_part(full_name, ' ', 1) AS first_name,
           substr(full_name, strpos(full_name, ' ') + 1) AS last_name
    FROM records WHERE full_name LIKE '% %'
), entries AS (
    SELECT file_name, line_no, field_count, full_name,
           unnest(generate_series(1, greatest(
               len(string_split(products, ';')), len(string_split(categories, ';')),
               len(string_split(descriptions, ';')), len(string_split(prices, ';')),
               len(string_split(quantities, ';')), len(string_split(dates, ';'))))) AS item_no,
           {_build_list_item_sql("products")} AS product,
           {_build_list_item_sql("categories")} AS category,
           {_build_list_item_sql("descriptions")} AS description,
           {_build_list_item_sql("prices")} AS price_text,
           {_build_list_item_sql("quantities")} AS quantity_text,
           {_build_list_item_sql("dates")} AS date_text
    FROM records WHERE field_count >= 6
), items AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(price_text AS DECIMAL(18, 4)) END AS price,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+')
                THEN TRY_CAST(quantity_text AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(date_text, '\d{{8}}') AND date_text >= '0001'
                THEN try_strptime(date_text, '%Y%m%d')::DATE END AS order_date
    FROM entries
), new_region AS (
    SELECT row_number() OVER (ORDER BY region) AS region_id, region AS region_name
    FROM records WHERE region <> '' GROUP BY region
), new_country AS (
    SELECT row_number() OVER (ORDER BY country, region) AS country_id,
           country AS country_name, region_id
    FROM records JOIN new_region ON region = region_name GROUP BY country, region, region_id
), new_customer AS (
    SELECT row_number() OVER (ORDER BY full_name, file_name, line_no) AS customer_id, *
    FROM named JOIN (
        SELECT country_name AS country, max(country_id) AS country_id FROM new_country GROUP BY 1
    ) USING (country)
), new_category AS (
    SELECT row_number() OVER (ORDER BY category) AS category_id, category AS category_name,
           last(description ORDER BY file_name, line_no, item_no) AS category_description
    FROM items WHERE category <> '' AND description IS NOT NULL GROUP BY category
), new_product AS (
    SELECT row_number() OVER (ORDER BY product) AS product_id, product AS product_name,
           last(price ORDER BY file_name, line_no, item_no) AS unit_price,
           last(category_id ORDER BY file_name, line_no, item_no) AS category_id
    FROM items JOIN new_category ON category = category_name
    WHERE product IS NOT NULL AND price IS NOT NULL GROUP BY product
), new_line AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no, item_no) AS order_id, *
    FROM items
    JOIN (SELECT full_name, max(customer_id) AS customer_id FROM new_customer GROUP BY 1)
         USING (full_name)
    JOIN new_product ON product = product_name
    WHERE quantity IS NOT NULL AND order_date IS NOT NULL
), stored_names AS (
    SELECT first_name || ' ' || last_name AS full_name, max(customer_id) AS customer_id
    FROM dim_customer GROUP BY 1
), resolved AS (
    SELECT file_name, line_no, item_no, customer_id, product_id, order_date, quantity
    FROM items
    JOIN stored_names USING (full_name)
    JOIN (SELECT product_name AS product, max(product_id) AS product_id FROM dim_product GROUP BY 1)
         USING (product)
    WHERE quantity IS NOT NULL AND order_date IS NOT NULL
)"""

RECORDS = f"{WITH_EXPORT} SELECT * EXCLUDE (line_text, full_name) FROM records"

REGIONS = f"{WITH_EXPORT} SELECT * FROM new_region"

COUNTRIES = f"{WITH_EXPORT} SELECT * FROM new_country"

CUSTOMERS = f"""{WITH_EXPORT}
SELECT customer_id, first_name, last_name, address, city, country_id FROM new_customer
"""

CATEGORIES = f"{WITH_EXPORT} SELECT * FROM new_category"

PRODUCTS = f"{WITH_EXPORT} SELECT * FROM new_product"

ORDER_LINES = f"""{WITH_EXPORT}
SELECT order_id, customer_id, product_id, order_date, quantity FROM new_line
"""

RESOLVED_PURCHASES = f"{WITH_EXPORT} SELECT * FROM resolved"

RESUMED_ORDER_LINES = f"""{WITH_EXPORT}
SELECT row_number() OVER (ORDER BY file_name, line_no, item_no) AS order_id,
       customer_id, product_id, order_date, quantity
FROM resolved
"""

LOADED_ROWS = f"""{WITH_EXPORT}
SELECT 'dim_region' AS table_name, region_id AS row_id, region_name AS row_text FROM new_region
UNION ALL SELECT 'dim_country', country_id, concat_ws(chr(9), country_name, region_id)
FROM new_country
UNION ALL SELECT 'dim_customer', customer_id,
       concat_ws(chr(9), first_name, last_name, address, city, country_id) FROM new_customer
UNION ALL SELECT 'dim_category', category_id, concat_ws(chr(9), category_name, category_description)
FROM new_category
UNION ALL SELECT 'dim_product', product_id, concat_ws(chr(9), product_name, unit_price, category_id)
FROM new_product
UNION ALL SELECT 'order_detail', order_id,
       concat_ws(chr(9), customer_id, product_id, order_date, quantity) FROM new_line
"""

LOADED_TOP_COUNTRIES = f"""{WITH_EXPORT}, totals AS (
    SELECT region_name, country_name, sum(unit_price::DECIMAL(38, 4) * quantity) AS amount
    FROM new_line JOIN new_customer USING (customer_id)
    JOIN new_country USING (country_id) JOIN new_region USING (region_id) GROUP BY ALL
)
SELECT region_name AS Region, country_name AS Country, round(amount)::DOUBLE AS CountryTotal,
       1::BIGINT AS CountryRegionalRank
FROM totals QUALIFY amount = max(amount) OVER (PARTITION BY region_name)
"""

NATURAL_KEYS = """
SELECT dimension, natural_key, max(id) AS resolved_id FROM (
    SELECT 'region' AS dimension, region_name AS natural_key, region_id AS id FROM dim_region
    UNION ALL SELECT 'country', country_name, country_id FROM dim_country
    UNION ALL SELECT 'customer', first_name || ' ' || last_name, customer_id FROM dim_customer
    UNION ALL SELECT 'category', category_name, category_id FROM dim_category
    UNION ALL SELECT 'product', product_name, product_id FROM dim_product
) GROUP BY ALL
"""
