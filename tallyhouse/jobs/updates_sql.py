"""Expected results of the update jobs, in DuckDB SQL."""

from tallyhouse.jobs.load_sql import WITH_EXPORT

MERGED_PRODUCTS = f"""{WITH_EXPORT}, winners AS (
    SELECT product, price, known.category_id,
           (SELECT max(product_id) FROM dim_product WHERE product_name = product) AS product_id
    FROM items JOIN (SELECT category_name, max(category_id) AS category_id
                     FROM dim_category GROUP BY 1) known ON category = category_name
    WHERE product IS NOT NULL AND category <> '' AND price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product ORDER BY file_name DESC, line_no DESC, item_no DESC) = 1
)
SELECT product_id, product_name, coalesce(price, unit_price) AS unit_price,
       coalesce(w.category_id, p.category_id) AS category_id,
       CASE WHEN price <> unit_price OR w.category_id <> p.category_id THEN 'updated'
            ELSE 'unchanged' END AS action
FROM dim_product p LEFT JOIN winners w USING (product_id)
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product)
           + row_number() OVER (ORDER BY product),
       product, price, category_id, 'inserted'
FROM winners WHERE product_id IS NULL
"""

MERGED_CUSTOMERS = f"""{WITH_EXPORT}, winners AS (
    SELECT * FROM named
    JOIN (SELECT country_name AS country, max(country_id) AS country_id
          FROM dim_country GROUP BY 1) USING (country)
    LEFT JOIN stored_names USING (full_name)
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT customer_id, c.first_name, c.last_name, coalesce(w.address, c.address) AS address,
       coalesce(w.city, c.city) AS city, coalesce(w.country_id, c.country_id) AS country_id,
       CASE WHEN w.address <> c.address OR w.city <> c.city OR w.country_id <> c.country_id
            THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_customer c LEFT JOIN winners w USING (customer_id)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM dim_customer)
           + row_number() OVER (ORDER BY full_name),
       first_name, last_name, address, city, country_id, 'inserted'
FROM winners WHERE customer_id IS NULL
"""

APPENDED_LINES = f"""{WITH_EXPORT}, unseen AS (
    SELECT * FROM resolved
    LEFT JOIN (SELECT customer_id, product_id, order_date, quantity, count(*) AS held
               FROM order_detail GROUP BY ALL) USING (customer_id, product_id, order_date, quantity)
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_id, order_date, quantity
                               ORDER BY file_name, line_no, item_no) > coalesce(held, 0)
)
SELECT (SELECT coalesce(max(order_id), 0) FROM order_detail)
           + row_number() OVER (ORDER BY file_name, line_no, item_no) AS order_id,
       customer_id, product_id, order_date, quantity
FROM unseen
"""

LATEST_STAGED_LINES = """
SELECT * FROM staged_orders
SEMI JOIN dim_customer USING (customer_id) SEMI JOIN dim_product USING (product_id)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    changed_at DESC, quantity DESC, order_date DESC, product_id DESC, customer_id DESC) = 1
"""

MERGED_LINES = f"""
WITH winners AS (SELECT * EXCLUDE (changed_at) FROM ({LATEST_STAGED_LINES})),
     changed AS (SELECT * FROM winners EXCEPT SELECT * FROM order_detail)
SELECT *, 'unchanged' AS action FROM order_detail ANTI JOIN changed USING (order_id)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM order_detail), 'updated', 'inserted') FROM changed
"""

QUARTERLY_CHANGES = f"""
SELECT 'Q' || quarter(order_date) AS Quarter, year(order_date) AS Year, customer_id AS CustomerID,
       round(sum(unit_price::DECIMAL(38, 4) * quantity) FILTER (action IS NULL))::DOUBLE
           AS OldTotal,
       round(sum(unit_price::DECIMAL(38, 4) * quantity) FILTER (action IS NOT NULL))::DOUBLE
           AS NewTotal
FROM (SELECT * FROM ({MERGED_LINES}) UNION ALL BY NAME SELECT * FROM order_detail)
JOIN dim_product USING (product_id)
GROUP BY 1, 2, 3 HAVING OldTotal IS DISTINCT FROM NewTotal
"""

CUSTOMER_VERSIONS = """
WITH changes AS (
    SELECT * FROM staged_customers SEMI JOIN dim_country USING (country_id)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY
        first_name DESC, last_name DESC, address DESC, city DESC, country_id DESC) = 1
), versions AS (
    SELECT * FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM dim_customer)
    QUALIFY (first_name, last_name, address, city, country_id) IS DISTINCT FROM
            lag((first_name, last_name, address, city, country_id))
                OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_time AS version,
       first_name, last_name, address, city, country_id,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM versions WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
"""

PRICE_RUNS = f"""{WITH_EXPORT}, daily AS (
    SELECT product, order_date, last(price ORDER BY file_name, line_no, item_no) AS price
    FROM items WHERE product IS NOT NULL AND price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT product AS product_name, order_date AS valid_from,
       lead(order_date) OVER (PARTITION BY product ORDER BY order_date) AS valid_to,
       price AS unit_price
FROM (SELECT * FROM daily
      QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product ORDER BY order_date))
"""
