"""DuckDB reference queries for the ad hoc sales questions."""

from tillbook.plans.common_sql import LINES, rounded_ratio_sql

_REVENUE = "CAST(sum(amount) AS DOUBLE) AS revenue"

ORDER_VALUE_BY_MONTH = f"""
WITH {LINES}
SELECT month_str, {_REVENUE}, count(DISTINCT invoice_no) AS invoice_count,
    {rounded_ratio_sql("sum(amount)", "count(DISTINCT invoice_no)")} AS avg_order_value
FROM lines GROUP BY month_str"""

BUSIEST_HOUR = f"""
WITH {LINES}
SELECT hour_no, count(*) AS line_count FROM lines
GROUP BY hour_no ORDER BY line_count DESC, hour_no LIMIT 1"""

REVENUE_BY_YEAR = f"WITH {LINES} SELECT year_no, {_REVENUE} FROM lines GROUP BY year_no"

PRODUCTS_SOLD_IN_MONTH = f"""
WITH {LINES}
SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REVENUE},
    count(*) AS line_count
FROM sales WHERE month_no = 12 GROUP BY stock_code"""

ADHOC_SQL_QUESTION = f"""
WITH {LINES}
SELECT month_str, {_REVENUE}, {rounded_ratio_sql("sum(amount)", "count(*)")} AS avg_revenue,
    count(*) AS line_count
FROM lines WHERE country = 'Veldmark' GROUP BY month_str ORDER BY month_str DESC LIMIT 20"""

NATURAL_LANGUAGE_QUESTION = f"""
WITH {LINES}
SELECT country, {_REVENUE} FROM lines GROUP BY country ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 20"""
