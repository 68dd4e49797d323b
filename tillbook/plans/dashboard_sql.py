"""DuckDB reference SQL for the dashboard queries."""

from tillbook.plans.common_sql import LINES

_REVENUE = "CAST(sum(amount) AS DOUBLE)"
_UNITS = "CAST(sum(quantity) AS BIGINT) AS total_quantity"
_DEFAULT_SLICE_CTE = (
    "chosen AS (SELECT * FROM lines WHERE country = 'Veldmark' AND year_no = 2011)"
)

_KPIS = f"""
SELECT min(invoice_date) AS first_sale, max(invoice_date) AS last_sale, count(*) AS line_count,
    coalesce({_REVENUE}, 0) AS total_revenue, count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT stock_code) AS product_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT country) AS country_count,
    total_revenue / greatest(invoice_count, 1) AS avg_order_value,
    coalesce((
        SELECT country FROM chosen WHERE country IS NOT NULL
        GROUP BY country ORDER BY sum(amount) DESC, country LIMIT 1
    ), 'N/A') AS top_country
FROM chosen"""

# Replicate each line once per matching slice.
_SLICE_CTES = """
by_country AS (
    SELECT * FROM lines WHERE country IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS country) FROM lines
),
sliced AS (SELECT * FROM by_country UNION ALL SELECT * REPLACE (NULL AS year_no) FROM by_country)"""

DATASET_KPIS = f"WITH {LINES}, chosen AS (SELECT * FROM lines) {_KPIS}"

SLICE_KPIS = f"WITH {LINES}, {_DEFAULT_SLICE_CTE} {_KPIS}"

EXACT_KPIS_BY_SLICE = f"""
WITH {LINES}, {_SLICE_CTES}
SELECT country, year_no, count(*) AS line_count, {_REVENUE} AS revenue,
    count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products
FROM sliced GROUP BY country, year_no"""

FILTER_DOMAINS = f"""
WITH {LINES}
SELECT 'country' AS filter_name, country AS option_text,
    CAST(row_number() OVER (ORDER BY country) AS INT) AS sort_position
FROM lines WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'year', CAST(year_no AS VARCHAR), CAST(row_number() OVER (ORDER BY year_no) AS INT)
FROM lines GROUP BY year_no"""

COUNTRY_SUMMARY = f"""
WITH {LINES}
SELECT country, {_REVENUE} AS revenue, count(invoice_no) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count
FROM sales WHERE country IS NOT NULL GROUP BY country ORDER BY 2 DESC, 1 LIMIT 15"""

COUNTRY_REVENUE = (
    f"SELECT country, revenue FROM ({COUNTRY_SUMMARY}) ORDER BY 2 DESC, 1 LIMIT 10"
)

TOP_PRODUCTS = f"""
WITH {LINES}
SELECT stock_code, description, {_UNITS}, {_REVENUE} AS revenue
FROM sales WHERE description IS NOT NULL GROUP BY 1, 2 ORDER BY 4 DESC, 1, 2 LIMIT 20"""

DAILY_SUMMARY = f"""
WITH {LINES}
SELECT sale_date, {_REVENUE} AS revenue, count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count
FROM sales GROUP BY sale_date"""

DAILY_LINE_COUNTS = (
    f"WITH {LINES} SELECT sale_date, count(*) AS line_count FROM sales GROUP BY 1"
)

MONTHLY_SUMMARY = f"""
WITH {LINES} SELECT month_str, {_REVENUE} AS revenue, {_UNITS} FROM sales GROUP BY month_str"""

HOURLY_REVENUE = (
    f"WITH {LINES} SELECT hour_no, {_REVENUE} AS revenue FROM sales GROUP BY hour_no"
)

SALES_HEATMAP = f"""
WITH {LINES}
SELECT day_name, hour_no, CAST(sum(quantity) AS DOUBLE) AS amount FROM sales GROUP BY 1, 2"""

EXPLORATION_CHARTS = f"""
SELECT 'top_countries' AS chart, country AS label, revenue AS amount FROM ({COUNTRY_REVENUE})
UNION ALL SELECT 'daily_lines', CAST(sale_date AS VARCHAR), line_count FROM ({DAILY_LINE_COUNTS})
UNION ALL SELECT 'hourly_revenue', printf('%02d', hour_no), revenue FROM ({HOURLY_REVENUE})"""

DASHBOARD_REFRESH = f"""
WITH {LINES}, {_DEFAULT_SLICE_CTE}
SELECT 'trend' AS panel, CAST(sale_date AS VARCHAR) AS label, NULL AS sub_label,
    {_REVENUE} AS amount,
    avg(sum(chosen.amount)) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS second_amount
FROM chosen GROUP BY sale_date
UNION ALL (
    SELECT 'countries', country, NULL, {_REVENUE}, NULL
    FROM chosen GROUP BY country ORDER BY 4 DESC, 2 LIMIT 15
) UNION ALL (
    SELECT 'products', stock_code, description, {_REVENUE}, NULL
    FROM chosen WHERE description IS NOT NULL
    GROUP BY stock_code, description ORDER BY 4 DESC, 2, 3 LIMIT 10
)
UNION ALL
SELECT 'monthly', month_str, NULL, {_REVENUE}, sum(quantity) FROM chosen GROUP BY month_str
UNION ALL
SELECT 'heatmap', day_name, printf('%02d', hour_no), count(invoice_no), NULL
FROM chosen GROUP BY day_name, hour_no"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"CAST(coalesce(sum(amount) FILTER (hour_no = {hour}), 0) AS DOUBLE) AS h{hour:02d}"
    for hour in range(24)
)

# 1 January 2001 was a Monday.
SALES_HEATMAP_PIVOT = f"""
WITH {LINES}, weekdays AS (SELECT CAST(range AS INT) AS day_of_week FROM range(7))
SELECT dayname(DATE '2001-01-01' + day_of_week) AS day_name, day_of_week, {_HOUR_PIVOT_COLUMNS}
FROM weekdays LEFT JOIN lines USING (day_of_week) GROUP BY day_of_week"""

TOP_PRODUCTS_BY_SLICE = f"""
WITH {LINES}, {_SLICE_CTES}
SELECT country, year_no,
    CAST(row_number() OVER (
        PARTITION BY country, year_no ORDER BY sum(amount) DESC, stock_code, description
    ) AS INT) AS product_rank,
    stock_code, description, {_REVENUE} AS revenue
FROM sliced WHERE description IS NOT NULL
GROUP BY country, year_no, stock_code, description QUALIFY product_rank <= 10"""
