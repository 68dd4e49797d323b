"""DuckDB reference SQL for the feature tables, label encodings and time-based split."""

from tillbook.plans.common_sql import (
    EXAMPLE_KEYS,
    EXAMPLES,
    FIRST_DESCRIPTION,
    LINES,
    rounded_ratio_sql,
)

DEMAND_FEATURES = f"WITH {EXAMPLES} SELECT * FROM examples"

ENCODED_EXAMPLES = f"WITH {EXAMPLES} SELECT * EXCLUDE (description) FROM encoded"

PRODUCT_DAILY = f"""
WITH {LINES}
SELECT stock_code, country, sale_date, year_no, month_no, week_of_year,
    CAST(dayofweek(sale_date) + 1 AS INT) AS day_of_week,
    CAST(sum(quantity) AS BIGINT) AS daily_qty, CAST(sum(amount) AS DOUBLE) AS daily_revenue,
    avg(unit_price) AS avg_price, count(DISTINCT invoice_no) AS num_invoices,
    count(DISTINCT customer_id) AS unique_customers, {FIRST_DESCRIPTION} AS description
FROM sales GROUP BY stock_code, country, sale_date, year_no, month_no, week_of_year"""

FEATURE_BATCH_JOB = f"""
SELECT *, lag(daily_qty, 1, 0) OVER series AS prev_day_qty,
    lag(daily_revenue, 1, 0) OVER series AS prev_day_revenue,
    coalesce(daily_qty - lag(daily_qty) OVER series, 0) AS qty_change,
    avg(daily_qty) OVER (series ROWS 6 PRECEDING) AS avg_7day_qty
FROM ({PRODUCT_DAILY}) WINDOW series AS (PARTITION BY stock_code, country ORDER BY sale_date)"""

# 5040 is divisible by every possible row count in the rolling window (1 to 7).
FEATURE_STATS = f"""
WITH {LINES},
days AS (
    SELECT country, sum(quantity) AS units, sum(amount) AS total,
        sum(sum(quantity)) OVER week * 5040 // count(*) OVER week AS rolling
    FROM sales GROUP BY stock_code, country, sale_date
    WINDOW week AS (PARTITION BY stock_code, country ORDER BY sale_date ROWS 6 PRECEDING)
)
SELECT country, count(*) AS feature_rows, {rounded_ratio_sql("sum(units)", "count(*)")} AS avg_daily_qty,
    {rounded_ratio_sql("sum(total)", "count(*)")} AS avg_daily_revenue,
    {rounded_ratio_sql("sum(rolling)", "5040 * count(*)")} AS avg_7day_qty
FROM days GROUP BY country ORDER BY feature_rows DESC, country NULLS LAST LIMIT 10"""

ENCODE_LABELS = (
    f"WITH {EXAMPLES} SELECT {EXAMPLE_KEYS}, stock_code_idx, country_idx FROM encoded"
)

TIME_SPLIT = f"""
WITH {EXAMPLES}
SELECT {EXAMPLE_KEYS}, total_quantity,
    IF(row_number() OVER in_order <= count(*) OVER () * 4 // 5, 'train', 'test') AS split_name
FROM examples
WINDOW in_order AS (ORDER BY year_no, week_of_year, day_of_week, month_no, stock_code, country)"""

DEMAND_TARGET_SUMMARY = f"""
WITH {EXAMPLES}
SELECT 'total_quantity' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT CAST(total_quantity AS DOUBLE) AS x FROM examples)"""
