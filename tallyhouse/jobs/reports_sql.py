"""DuckDB reference queries for the report jobs with default parameters, over the stored tables."""

# Common table expressions for order lines with amounts and customers with full names.
WITH_SALES = """
WITH sales AS (
    SELECT *, unit_price::DECIMAL(38, 4) * quantity AS amount
    FROM order_detail JOIN dim_product USING (product_id)
), people AS (
    SELECT *, first_name || ' ' || last_name AS full_name FROM dim_customer
), located AS (
    SELECT * FROM sales JOIN people USING (customer_id)
    JOIN dim_country USING (country_id) JOIN dim_region USING (region_id)
)"""

CUSTOMER_ORDER_HISTORY = f"""{WITH_SALES}
SELECT full_name AS Name, product_name AS ProductName, order_date::VARCHAR AS OrderDate,
       unit_price::DOUBLE AS ProductUnitPrice, quantity AS QuantityOrdered,
       round(amount, 2)::DOUBLE AS Total
FROM sales JOIN people USING (customer_id) WHERE full_name = 'Tavrin O''Quellmar'
"""

SALES_BY_CUSTOMER = f"""{WITH_SALES}
SELECT full_name AS Name, round(sum(amount), 2)::DOUBLE AS Total
FROM sales JOIN people USING (customer_id) GROUP BY ALL
"""

CUSTOMER_TOTAL = (
    f"SELECT * FROM ({SALES_BY_CUSTOMER}) WHERE Name = 'Tavrin O''Quellmar'"
)

SALES_BY_REGION = f"""{WITH_SALES}
SELECT region_name AS Region, round(sum(amount), 2)::DOUBLE AS Total FROM located GROUP BY ALL
"""

SALES_BY_COUNTRY = f"""{WITH_SALES}
SELECT country_name AS Country, round(sum(amount))::DOUBLE AS Total
FROM sales JOIN people USING (customer_id) JOIN dim_country USING (country_id) GROUP BY ALL
"""

COUNTRY_RANK_IN_REGION = f"""{WITH_SALES}, totals AS (
    SELECT region_name, country_name, sum(amount) AS amount FROM located GROUP BY ALL
)
SELECT region_name AS Region, country_name AS Country, round(amount)::DOUBLE AS CountryTotal,
       1 + (SELECT count(*) FROM totals rival
            WHERE rival.region_name = own.region_name AND rival.amount > own.amount) AS TotalRank
FROM totals own
"""

TOP_COUNTRY_PER_REGION = f"""
SELECT * EXCLUDE (TotalRank), TotalRank AS CountryRegionalRank
FROM ({COUNTRY_RANK_IN_REGION}) WHERE TotalRank = 1
"""

QUARTERLY_CUSTOMER_SALES = f"""{WITH_SALES}
SELECT 'Q' || quarter(order_date) AS Quarter, year(order_date) AS Year, customer_id AS CustomerID,
       round(sum(amount))::DOUBLE AS Total
FROM sales GROUP BY ALL
"""

QUARTERLY_CUSTOMER_RANKS = f"""
SELECT *, 1 + count(*) OVER better AS CustomerRank FROM ({QUARTERLY_CUSTOMER_SALES})
WINDOW better AS (PARTITION BY Year, Quarter ORDER BY Total DESC
                  RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""

TOP_CUSTOMERS_PER_QUARTER = (
    f"SELECT * FROM ({QUARTERLY_CUSTOMER_RANKS}) WHERE CustomerRank <= 5"
)

MONTHLY_SALES_RANK = f"""{WITH_SALES}, totals AS (
    SELECT monthname(order_date) AS Month, sum(round(amount)) AS amount FROM sales GROUP BY ALL
)
SELECT Month, amount::DOUBLE AS Total,
       1 + (SELECT count(*) FROM totals rival WHERE rival.amount > own.amount) AS TotalRank
FROM totals own
"""

LONGEST_ORDER_GAP = """
SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName,
       country_name AS Country, order_date::VARCHAR AS OrderDate,
       earlier::VARCHAR AS PreviousOrderDate, (order_date - earlier)::DOUBLE AS MaxDaysWithoutOrder
FROM (SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS earlier
      FROM order_detail)
JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)
WHERE earlier IS NOT NULL
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date - earlier DESC, order_date) = 1
"""

CUSTOMER_NAMES = f"{WITH_SALES} SELECT DISTINCT full_name AS Name FROM people"

TOP_CUSTOMERS = f"""{WITH_SALES}
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id) AS place, customer_id,
       full_name AS name, round(sum(amount), 2)::DOUBLE AS total
FROM sales JOIN people USING (customer_id) GROUP BY customer_id, full_name QUALIFY place <= 5
"""

TOP_PRODUCTS_BY_PRICE = """
SELECT row_number() OVER (ORDER BY unit_price DESC, product_id) AS place,
       product_id, product_name, unit_price
FROM dim_product QUALIFY place <= 5
"""

FIRST_ROWS = """
SELECT * FROM (
    SELECT 'dim_region' AS table_name, region_id AS row_id, region_name AS row_text FROM dim_region
    UNION ALL SELECT 'dim_country', country_id, concat_ws(chr(9), country_name, region_id)
    FROM dim_country
    UNION ALL SELECT 'dim_customer', customer_id,
           concat_ws(chr(9), first_name, last_name, address, city, country_id) FROM dim_customer
    UNION ALL SELECT 'dim_category', category_id,
           concat_ws(chr(9), category_name, category_description) FROM dim_category
    UNION ALL SELECT 'dim_product', product_id,
           concat_ws(chr(9), product_name, unit_price, category_id) FROM dim_product
    UNION ALL SELECT 'order_detail', order_id,
           concat_ws(chr(9), customer_id, product_id, order_date, quantity) FROM order_detail
) QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_id) <= 5
"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, "
    f"sum({measure}::DECIMAL(38, 2))::DOUBLE AS control_total FROM ({sql})"
    for report, sql, measure in (
        ("sales_by_customer", SALES_BY_CUSTOMER, "Total"),
        ("sales_by_region", SALES_BY_REGION, "Total"),
        ("sales_by_country", SALES_BY_COUNTRY, "Total"),
        ("country_rank_in_region", COUNTRY_RANK_IN_REGION, "CountryTotal"),
        ("top_country_per_region", TOP_COUNTRY_PER_REGION, "CountryTotal"),
        ("quarterly_customer_sales", QUARTERLY_CUSTOMER_SALES, "Total"),
        ("top_customers_per_quarter", TOP_CUSTOMERS_PER_QUARTER, "Total"),
        ("monthly_sales_rank", MONTHLY_SALES_RANK, "Total"),
        ("longest_order_gap", LONGEST_ORDER_GAP, "MaxDaysWithoutOrder"),
        ("customer_names", CUSTOMER_NAMES, "NULL"),
    )
)
