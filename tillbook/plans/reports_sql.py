"""DuckDB reference queries for the business reports."""

from tillbook.plans.common_sql import LINES, rounded_ratio_sql

_REVENUE = "CAST(sum(amount) AS DOUBLE)"
_UNITS = "CAST(sum(quantity) AS BIGINT)"
_MEAN_LINE = rounded_ratio_sql("sum(amount)", "count(*)")
_GROWTH = rounded_ratio_sql("100 * (total - previous)", "previous")
_WEEK = "week AS (ORDER BY sale_date ROWS 6 PRECEDING)"
_WEEK_MEAN = rounded_ratio_sql("sum(total) OVER week", "count(*) OVER week")

COUNTRY_RANKING = f"""
WITH {LINES}
SELECT country, {_REVENUE} AS revenue, count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count, {_MEAN_LINE} AS avg_order_value,
    {_UNITS} AS total_quantity, CAST(rank() OVER (ORDER BY sum(amount) DESC) AS INT) AS revenue_rank
FROM lines GROUP BY country"""

COUNTRY_STATS = f"""
WITH {LINES}
SELECT country, {_REVENUE} AS total_revenue, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS unique_customers, avg(unit_price) AS avg_price
FROM sales GROUP BY country"""

TOP_COUNTRIES = f"""
WITH {LINES}
SELECT country, count(*) AS transaction_count, {_REVENUE} AS total_revenue,
    {_MEAN_LINE} AS avg_revenue, count(DISTINCT customer_id) AS unique_customers
FROM lines GROUP BY country ORDER BY sum(amount) DESC, country NULLS LAST LIMIT 10"""

BEST_SELLERS = f"""
WITH {LINES}
SELECT stock_code, description, {_UNITS} AS total_quantity, {_REVENUE} AS total_revenue,
    count(DISTINCT customer_id) AS buyer_count
FROM lines GROUP BY stock_code, description
ORDER BY total_quantity DESC, stock_code, description NULLS LAST LIMIT 15"""

PRODUCT_PARETO = f"""
WITH {LINES},
products AS (
    SELECT stock_code, description, sum(amount) AS total,
        sum(sum(amount)) OVER (ORDER BY sum(amount) DESC) AS earned,
        sum(sum(amount)) OVER () AS everything
    FROM lines GROUP BY stock_code, description
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, stock_code, description NULLS LAST) AS INT)
        AS product_rank,
    stock_code, description, CAST(total AS DOUBLE) AS revenue,
    {rounded_ratio_sql("100 * earned", "everything")} AS cumulative_pct
FROM products ORDER BY product_rank LIMIT 20"""

COUNTRY_PRODUCTS_BY_REVENUE = f"""
WITH {LINES}
SELECT country, stock_code, description, {_REVENUE} AS product_revenue,
    CAST(rank() OVER (PARTITION BY country ORDER BY sum(amount) DESC) AS INT) AS product_rank
FROM sales GROUP BY country, stock_code, description QUALIFY product_rank <= 5"""

COUNTRY_PRODUCTS_BY_QUANTITY = f"""
WITH {LINES}
SELECT country, stock_code, description, {_UNITS} AS total_quantity,
    CAST(rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC) AS INT) AS product_rank
FROM lines GROUP BY country, stock_code, description QUALIFY product_rank <= 3
ORDER BY country NULLS LAST, product_rank, stock_code, description NULLS LAST LIMIT 30"""

CUSTOMER_RFM = f"""
WITH {LINES}
SELECT customer_id, count(DISTINCT invoice_no) AS frequency, {_REVENUE} AS monetary_value,
    max(sale_date) AS last_purchase, min(sale_date) AS first_purchase,
    {_MEAN_LINE} AS avg_order_value
FROM lines WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY sum(amount) DESC, customer_id LIMIT 15"""

HOURLY_PATTERN = f"""
WITH {LINES}
SELECT hour_no, count(*) AS transaction_count, {_REVENUE} AS revenue,
    {rounded_ratio_sql("sum(quantity)", "count(*)")} AS avg_quantity
FROM lines GROUP BY hour_no"""

WEEKDAY_REVENUE = f"""
WITH {LINES}
SELECT day_name, count(*) AS transaction_count, {_REVENUE} AS total_revenue,
    {_MEAN_LINE} AS avg_revenue, {_UNITS} AS total_quantity
FROM lines GROUP BY day_name"""

SEASONAL_DEMAND = f"""
WITH {LINES}
SELECT ['Winter', 'Spring', 'Summer', 'Autumn'][month_no % 12 // 3 + 1] AS season,
    count(*) AS transaction_count, {_REVENUE} AS total_revenue, {_UNITS} AS total_quantity,
    {rounded_ratio_sql("sum(unit_price)", "count(*)")} AS avg_price,
    count(DISTINCT stock_code) AS unique_products
FROM lines GROUP BY 1"""

DAILY_TREND = f"""
WITH {LINES}
SELECT sale_date, {_REVENUE} AS daily_revenue, avg(sum(amount)) OVER week AS ma_7day,
    CAST(sum(sum(amount)) OVER (ORDER BY sale_date) AS DOUBLE) AS cumulative_revenue
FROM sales GROUP BY sale_date WINDOW {_WEEK}"""

LATEST_DAILY_TREND = f"""
WITH {LINES}, days AS (SELECT sale_date, sum(amount) AS total FROM sales GROUP BY sale_date)
SELECT sale_date, CAST(total AS DOUBLE) AS revenue, {_WEEK_MEAN} AS moving_avg_7day,
    CAST(sum(total) OVER (ORDER BY sale_date) AS DOUBLE) AS cumulative_total
FROM days WINDOW {_WEEK} ORDER BY sale_date DESC LIMIT 15"""

DAILY_MOVING_AVERAGE = f"""
WITH {LINES},
days AS (
    SELECT sale_date, sum(amount) AS total, count(DISTINCT invoice_no) AS invoice_count
    FROM lines GROUP BY sale_date
)
SELECT sale_date, CAST(total AS DOUBLE) AS revenue, invoice_count, {_WEEK_MEAN} AS ma7_revenue,
    {rounded_ratio_sql("sum(invoice_count) OVER week", "count(*) OVER week")} AS ma7_invoices
FROM days WINDOW {_WEEK}"""

MONTHLY_TREND = f"""
WITH {LINES}
SELECT year_no, month_no, {_REVENUE} AS monthly_revenue, {_UNITS} AS monthly_quantity,
    count(DISTINCT invoice_no) AS invoice_count
FROM lines GROUP BY year_no, month_no"""

MONTHLY_TREND_GROWTH = f"""
WITH {LINES},
months AS (
    SELECT year_no, month_no, sum(amount) AS total, {_UNITS} AS total_quantity,
        count(DISTINCT invoice_no) AS invoice_count,
        lag(sum(amount)) OVER (ORDER BY year_no, month_no) AS previous
    FROM sales GROUP BY year_no, month_no
)
SELECT year_no, month_no, CAST(total AS DOUBLE) AS revenue, total_quantity, invoice_count,
    {_GROWTH} AS growth_pct
FROM months"""

MONTHLY_GROWTH = f"""
WITH {LINES},
months AS (
    SELECT month_str, sum(amount) AS total, count(DISTINCT invoice_no) AS invoice_count,
        count(DISTINCT customer_id) AS customer_count,
        lag(sum(amount)) OVER (ORDER BY month_str) AS previous
    FROM lines GROUP BY month_str
)
SELECT month_str, CAST(total AS DOUBLE) AS revenue, invoice_count, customer_count,
    CAST(previous AS DOUBLE) AS prev_revenue, {_GROWTH} AS growth_pct
FROM months"""

BATCH_REPORT_JOB = f"""
SELECT 'country' AS report_name, country AS label, * EXCLUDE (country) FROM ({COUNTRY_RANKING})
UNION ALL BY NAME
SELECT 'daily' AS report_name, CAST(sale_date AS VARCHAR) AS label, * EXCLUDE (sale_date)
FROM ({DAILY_MOVING_AVERAGE})
UNION ALL BY NAME
SELECT 'monthly' AS report_name, month_str AS label, * EXCLUDE (month_str)
FROM ({MONTHLY_GROWTH})"""

SUMMARY_TABLES_REFRESH = f"""
WITH {LINES}
SELECT 'daily' AS summary_name, CAST(sale_date AS VARCHAR) AS label, NULL AS sub_label,
    {_REVENUE} AS revenue, NULL AS total_quantity, count(DISTINCT invoice_no) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count
FROM sales GROUP BY sale_date
UNION ALL (
    SELECT 'country', country, NULL, {_REVENUE}, NULL, count(invoice_no),
        count(DISTINCT customer_id)
    FROM sales WHERE country IS NOT NULL GROUP BY country ORDER BY 4 DESC, 2 LIMIT 15
) UNION ALL (
    SELECT 'top_products', stock_code, description, {_REVENUE}, {_UNITS}, NULL, NULL
    FROM sales WHERE description IS NOT NULL
    GROUP BY stock_code, description ORDER BY 4 DESC, 2, 3 LIMIT 20
) UNION ALL
SELECT 'heatmap', day_name, printf('%02d', hour_no), {_REVENUE}, NULL, NULL, NULL
FROM sales GROUP BY day_name, hour_no
UNION ALL
SELECT 'monthly', month_str, NULL, {_REVENUE}, {_UNITS}, NULL, NULL FROM sales GROUP BY month_str"""
