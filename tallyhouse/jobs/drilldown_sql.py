"""DuckDB reference queries for the drill-down jobs with default parameters."""

from tallyhouse.jobs.load_sql import WITH_EXPORT, build_trim_sql
from tallyhouse.jobs.reports_sql import WITH_SALES

TRIMMED_LINES = f"""
SELECT file_name, line_no, {build_trim_sql("raw.line_text")} AS line_text,
       length(raw.line_text) - length({build_trim_sql("raw.line_text")}) AS trimmed_characters
FROM export_lines raw
"""

COMPLETE_RECORDS = f"""{WITH_EXPORT}
SELECT file_name, line_no, full_name AS name, country, region
FROM named WHERE field_count >= 11 AND region <> ''
"""

LISTED_NAMES = (
    f"{WITH_EXPORT} SELECT file_name, line_no, first_name, last_name FROM named"
)

LISTED_PLACES = (
    f"{WITH_EXPORT} SELECT DISTINCT country, region FROM records WHERE region <> ''"
)

LISTED_DESCRIPTIONS = f"""{WITH_EXPORT}
SELECT file_name, line_no, item_no, category, description
FROM items WHERE category IS NOT NULL AND description IS NOT NULL
"""

LISTED_NUMBERS = f"""{WITH_EXPORT}
SELECT file_name, line_no, item_no, price, quantity
FROM items WHERE price_text IS NOT NULL OR quantity_text IS NOT NULL
"""

LISTED_DATES = f"""{WITH_EXPORT}
SELECT file_name, line_no, item_no, order_date FROM items WHERE date_text IS NOT NULL
"""

LAST_LISTED_PRICES = f"""{WITH_EXPORT}
SELECT product AS product_name, price AS unit_price, category, file_name, line_no, item_no
FROM items WHERE product IS NOT NULL AND category <> '' AND price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product ORDER BY file_name DESC, line_no DESC, item_no DESC) = 1
"""

MATCHED_RECORDS = f"""{WITH_EXPORT}
SELECT file_name, line_no, full_name AS name, customer_id
FROM named JOIN stored_names USING (full_name)
"""

CUSTOMER_DIRECTORY = f"{WITH_SALES} SELECT customer_id, full_name AS name FROM people"

CUSTOMER_LOCATIONS = """
SELECT customer_id, city, country_name, region_name
FROM dim_customer JOIN dim_country USING (country_id) JOIN dim_region USING (region_id)
"""

CUSTOMER_LINES = f"""{WITH_SALES}
SELECT order_detail.* FROM order_detail JOIN people USING (customer_id)
WHERE full_name = 'Tavrin O''Quellmar'
"""

LINE_AMOUNTS = f"{WITH_SALES} SELECT order_id, unit_price, quantity, amount FROM sales"

ROUNDED_LINE_AMOUNTS = f"""{WITH_SALES}
SELECT order_id, round(amount, 2)::DOUBLE AS to_cents, round(amount)::DOUBLE AS to_units FROM sales
"""

NAMED_LINES = f"""{WITH_SALES}
SELECT order_id, full_name AS name, product_name, order_date, quantity, amount
FROM sales JOIN people USING (customer_id)
"""

LINES_BY_RECENCY = "SELECT * FROM order_detail ORDER BY order_date DESC, order_id"

SALES_JOURNAL = """
SELECT row_number() OVER (ORDER BY order_date, order_id) AS entry_no, * FROM order_detail
"""

LINES_PER_QUARTER = """
SELECT year(order_date) AS Year, 'Q' || quarter(order_date) AS Quarter, count(*) AS line_count
FROM order_detail JOIN dim_product USING (product_id) GROUP BY ALL
"""

LINES_PER_MONTH = """
SELECT monthname(order_date) AS Month, count(*) AS line_count
FROM order_detail JOIN dim_product USING (product_id) GROUP BY ALL
"""

MONTHLY_ROUNDING_EFFECT = f"""{WITH_SALES}
SELECT monthname(order_date) AS Month, sum(round(amount))::DOUBLE AS rounded_first,
       round(sum(amount), 2)::DOUBLE AS rounded_last
FROM sales GROUP BY ALL
"""

SALES_BY_PRODUCT = f"""{WITH_SALES}
SELECT product_id, round(sum(amount), 2)::DOUBLE AS total FROM sales GROUP BY ALL
"""

YEARLY_SALES_RANK = f"""{WITH_SALES}
SELECT year(order_date) AS order_year, round(sum(amount), 2)::DOUBLE AS total,
       rank() OVER (ORDER BY sum(amount) DESC) AS rank
FROM sales GROUP BY 1
"""

MONTH_RANK_IN_YEAR = f"""{WITH_SALES}
SELECT year(order_date) AS order_year, monthname(order_date) AS month_name,
       round(sum(amount), 2)::DOUBLE AS total,
       rank() OVER (PARTITION BY order_year ORDER BY sum(amount) DESC) AS rank
FROM sales GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_COUNTRY = f"""{WITH_SALES}
SELECT country_name, customer_id, round(sum(amount), 2)::DOUBLE AS total,
       rank() OVER (PARTITION BY country_name ORDER BY sum(amount) DESC) AS rank
FROM sales JOIN people USING (customer_id) JOIN dim_country USING (country_id)
GROUP BY 1, 2 QUALIFY rank <= 5
"""

LARGEST_LINES = f"""{WITH_SALES}
SELECT row_number() OVER (ORDER BY amount DESC, order_id) AS place,
       order_id, customer_id, product_id, order_date, quantity, amount
FROM sales QUALIFY place <= 5
"""

ORDER_DAYS = """
WITH days AS (SELECT DISTINCT customer_id, order_date FROM order_detail)
SELECT own.customer_id, own.order_date, past.order_date AS previous_date
FROM days own ASOF LEFT JOIN days past
     ON own.customer_id = past.customer_id AND own.order_date > past.order_date
"""

ORDER_GAPS = f"""
SELECT *, order_date - previous_date AS gap_days FROM ({ORDER_DAYS}) WHERE previous_date IS NOT NULL
"""

REPEAT_ORDER_DAYS = f"""
SELECT order_date, count(*) AS returning_customers FROM ({ORDER_GAPS}) GROUP BY ALL
"""

ORDER_GAP_RANGES = f"""
SELECT customer_id, min(previous_date) AS first_order_date,
       min(gap_days) AS shortest_gap_days, max(gap_days) AS longest_gap_days
FROM ({ORDER_GAPS}) GROUP BY ALL
"""

TIED_LONGEST_GAPS = f"""
SELECT * FROM ({ORDER_GAPS}) QUALIFY gap_days = max(gap_days) OVER (PARTITION BY customer_id)
UNION ALL
SELECT customer_id, order_date, order_date, 0 FROM order_detail
WINDOW own AS (PARTITION BY customer_id)
QUALIFY min(order_date) OVER own = max(order_date) OVER own AND row_number() OVER own > 1
"""

EARLIEST_LONGEST_GAPS = f"""
SELECT customer_id, min(previous_date) AS gap_start, min(order_date) AS gap_end, gap_days
FROM ({TIED_LONGEST_GAPS}) GROUP BY ALL
"""
