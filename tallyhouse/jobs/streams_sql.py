"""DuckDB reference queries for streaming job output once all available input is processed.

Streams not covered here converge to a batch job's result and are compared with that job's query.
"""

from tallyhouse.jobs.load_sql import WITH_EXPORT

CURRENT_PRICES = f"""{WITH_EXPORT}
SELECT product AS product_name, last(price ORDER BY file_name, line_no, item_no) AS unit_price,
       last(category ORDER BY file_name, line_no, item_no) AS category_name, count(*) AS entries
FROM items WHERE product IS NOT NULL AND category <> '' AND price IS NOT NULL GROUP BY product
"""

HOURLY_INTAKE = """
SELECT date_trunc('hour', changed_at) AS hour_start, sum(copies)::BIGINT AS received,
       count(*) AS distinct_rows,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                        OR order_date IS NULL OR quantity IS NULL) AS incomplete,
       count(*) FILTER (order_date < changed_at::DATE) AS backdated
FROM (SELECT *, count(*) AS copies FROM staged_orders WHERE changed_at IS NOT NULL GROUP BY ALL)
GROUP BY 1
"""

LONGEST_GAPS = """
SELECT customer_id, gap_start, gap_end, gap_end - gap_start AS gap_days
FROM (SELECT customer_id, order_date AS gap_end,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap_start
      FROM order_detail)
WHERE gap_end > gap_start
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY gap_days DESC, gap_start) = 1
"""
