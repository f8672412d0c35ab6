"""DuckDB reference queries for the analysis jobs with default arguments."""

from tallyhouse.jobs.reports_sql import QUARTERLY_CUSTOMER_RANKS, WITH_SALES

SALES_ROLLUP = f"""{WITH_SALES}
SELECT CASE grouping(region_name, country_name, city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       coalesce(order_year, 'all') AS period, region_name, country_name, city,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       round(sum(amount), 2)::DOUBLE AS total
FROM (SELECT *, strftime(order_date, '%Y') AS order_year FROM located)
GROUP BY ROLLUP (order_year), ROLLUP (region_name, country_name, city) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""{WITH_SALES}
SELECT * EXCLUDE (amount), round(amount, 2)::DOUBLE AS total,
       rank() OVER (PARTITION BY order_year, category_id ORDER BY amount DESC) AS product_rank
FROM (SELECT year(order_date) AS order_year, category_id, category_name, product_id, product_name,
             sum(quantity)::BIGINT AS units, sum(amount) AS amount
      FROM sales JOIN dim_category USING (category_id) GROUP BY ALL)
QUALIFY product_rank <= 5
"""

MONTHLY_GROWTH = f"""{WITH_SALES}, monthly AS (
    SELECT category_name, date_trunc('month', order_date)::DATE AS month_start,
           sum(amount) AS amount
    FROM sales JOIN dim_category USING (category_id) GROUP BY ALL
)
SELECT own.category_name, own.month_start, round(own.amount, 2)::DOUBLE AS total,
       (own.amount - m.amount)::DOUBLE / m.amount::DOUBLE AS month_growth,
       (own.amount - y.amount)::DOUBLE / y.amount::DOUBLE AS year_growth
FROM monthly own
LEFT JOIN monthly m ON m.category_name = own.category_name AND m.amount > 0
                   AND m.month_start = own.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category_name = own.category_name AND y.amount > 0
                   AND y.month_start = own.month_start - INTERVAL 1 YEAR
"""

TRAILING_SALES = f"""{WITH_SALES}, daily AS (
    SELECT country_name, order_date, sum(amount) AS amount
    FROM sales JOIN people USING (customer_id) JOIN dim_country USING (country_id) GROUP BY ALL
)
SELECT country_name, own.order_date, round(own.amount, 2)::DOUBLE AS day_total,
       round(sum(past.amount) FILTER (own.order_date - past.order_date < 28), 2)::DOUBLE
           AS trailing_total,
       round(sum(past.amount) FILTER (year(own.order_date) = year(past.order_date)), 2)::DOUBLE
           AS year_total
FROM daily own JOIN daily past USING (country_name)
WHERE own.order_date - past.order_date BETWEEN 0 AND 366 GROUP BY ALL
"""

RANK_CHANGES = f"""
WITH ranks AS ({QUARTERLY_CUSTOMER_RANKS})
SELECT own.*, past.CustomerRank AS PreviousRank, past.CustomerRank - own.CustomerRank AS RankGain
FROM ranks own LEFT JOIN ranks past ON past.CustomerID = own.CustomerID
     AND past.Year * 4 + past.Quarter[2]::INT + 1 = own.Year * 4 + own.Quarter[2]::INT
"""

REVENUE_CONCENTRATION = f"""{WITH_SALES}
SELECT customer_id, round(amount, 2)::DOUBLE AS total,
       rank() OVER (ORDER BY amount DESC) AS sales_rank,
       (sum(amount) OVER (ORDER BY amount DESC))::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (SELECT customer_id, sum(amount) AS amount FROM sales GROUP BY ALL)
"""

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM (SELECT customer_id, date_trunc('quarter', min(order_date))::DATE AS cohort_start
          FROM order_detail GROUP BY ALL)
)
SELECT cohort_start, date_diff('month', cohort_start, order_date) // 3 AS quarters_later,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM order_detail JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""

OVERDUE_CUSTOMERS = """
SELECT customer_id, first_name || ' ' || last_name AS name, max(order_date) AS last_order_date,
       max(gap) AS longest_gap_days, DATE '2024-12-31' - max(order_date) AS silent_days
FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                AS gap
      FROM order_detail WHERE order_date <= DATE '2024-12-31')
JOIN dim_customer USING (customer_id)
GROUP BY 1, 2 HAVING longest_gap_days > 0 AND silent_days > longest_gap_days
"""

IDLE_PRODUCTS = """
SELECT product_id, product_name, category_name,
       (SELECT max(order_date) FROM order_detail
        WHERE product_id = p.product_id AND quantity > 0 AND year(order_date) < 2024)
           AS last_sale_date
FROM dim_product p LEFT JOIN dim_category USING (category_id)
WHERE product_id NOT IN (
    SELECT product_id FROM order_detail WHERE quantity > 0 AND year(order_date) = 2024)
"""

PRODUCT_PAIRS = """
WITH bought AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY product_id) AS buyers
    FROM order_detail WHERE quantity > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(DISTINCT customer_id) AS customers,
       customers / max(a.buyers) AS share_of_a, customers / max(b.buyers) AS share_of_b
FROM bought a JOIN bought b USING (customer_id, order_date)
WHERE a.product_id < b.product_id GROUP BY 1, 2 HAVING customers >= 3
"""

FREQUENT_SETS = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM order_detail WHERE quantity > 0
), found AS (
    SELECT basket, [product_id] AS product_ids FROM bought
    UNION ALL
    SELECT basket, list_append(product_ids, product_id) FROM found JOIN bought USING (basket)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
            >= (SELECT greatest(max(basket) / 500, 3) FROM bought)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM bought) AS support
FROM found WHERE len(product_ids) > 1 GROUP BY product_ids
"""

PRODUCT_PAGE_RANK = """
WITH RECURSIVE steps AS (
    SELECT lag(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS src,
           product_id AS dst
    FROM order_detail WHERE quantity > 0
), edges AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS chance
    FROM steps WHERE src <> dst GROUP BY src, dst
), scores AS (
    SELECT 0 AS iteration, dst AS product_id, 1 / count(*) OVER () AS score FROM steps GROUP BY dst
    UNION ALL
    SELECT iteration + 1, product_id,
           (0.15 + 0.85 * sum(if(product_id IN (SELECT src FROM edges), 0, score)) OVER ())
               / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores LEFT JOIN (
        SELECT dst AS product_id, sum(score * chance) AS received
        FROM scores JOIN edges ON product_id = src GROUP BY dst
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT product_id, score FROM scores WHERE iteration = 20
"""
