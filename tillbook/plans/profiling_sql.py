"""DuckDB reference SQL for the profiling queries."""

from tillbook.plans.common_sql import CLEAN_EXPORT, LINES, number, rounded_ratio_sql

NULL_PROFILE = f"""
WITH counts AS (
    SELECT CAST(count_if(coalesce(COLUMNS(*), '') = '') AS BIGINT) AS "\\0" FROM raw_invoice_lines
)
SELECT column_name, null_count,
    {rounded_ratio_sql("100 * null_count", "SELECT count(*) FROM raw_invoice_lines")} AS null_pct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT {number(name)} AS x FROM raw_invoice_lines)"""
    for name in ("quantity", "price")
)

CLEANING_AUDIT = f"""
WITH {CLEAN_EXPORT},
counts AS (
    SELECT (SELECT count(*) FROM typed) AS rows_before, count(*) AS rows_after FROM clean
)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
    {rounded_ratio_sql("100 * (rows_before - rows_after)", "rows_before", 1)} AS removed_pct
FROM counts"""

# Scale amounts by 10,000 so that the interpolated 99th percentile cap is an exact integer.
REVENUE_HISTOGRAM = f"""
WITH {LINES},
sorted AS (
    SELECT CAST(amount * 10000 AS HUGEINT) AS x, row_number() OVER (ORDER BY amount) - 1 AS place,
        99 * (count(*) OVER () - 1) AS hundredths
    FROM sales
),
ends AS (
    SELECT min(x) AS smallest, max(x) FILTER (place <= hundredths // 100) AS below,
        max(x) FILTER (place <= hundredths // 100 + 1) AS above, max(hundredths) % 100 AS share
    FROM sorted HAVING count(*) > 0
),
capped AS (SELECT smallest, below + (above - below) * share // 100 AS cap FROM ends),
span AS (
    SELECT cap, smallest - IF(cap = smallest, 5000, 0) AS low,
        cap + IF(cap = smallest, 5000, 0) AS high
    FROM capped
),
counts AS (
    SELECT least((least(x, cap) - low) * 50 // (high - low) + 1, 50) AS bin_no, count(*) AS n
    FROM sorted, span GROUP BY 1
)
SELECT CAST(bin_no AS INT) AS bin_no,
    (low + (high - low) * (bin_no - 1) / 50) / 10000 AS lower_edge,
    (low + (high - low) * bin_no / 50) / 10000 AS upper_edge,
    coalesce(n, 0) AS line_count
FROM (SELECT *, unnest(range(1, 51)) AS bin_no FROM span) LEFT JOIN counts USING (bin_no)"""

VERACITY_CHECK = f"""
WITH filled AS (SELECT count(COLUMNS(*)) FROM invoice_lines)
SELECT count(*) AS line_count,
    {rounded_ratio_sql("100 * (count(*) - (SELECT least(*COLUMNS(*)) FROM filled))", "count(*)")}
        AS max_null_pct,
    count(*) FILTER (quantity <= 0) AS nonpositive_quantities,
    count(*) FILTER (unit_price <= 0) AS nonpositive_prices
FROM invoice_lines"""

QUALITY_REPORT = f"""
WITH {LINES},
documented AS (
    SELECT count(*) = 8 AS complete FROM (DESCRIBE invoice_lines)
    WHERE column_name || ' ' || column_type IN (
        'invoice_no VARCHAR', 'stock_code VARCHAR', 'description VARCHAR', 'quantity BIGINT',
        'invoice_date TIMESTAMP WITH TIME ZONE', 'unit_price DECIMAL(10,2)', 'customer_id BIGINT',
        'country VARCHAR')
),
gates AS (
    SELECT count(*) > 100000 AS record_count_check,
        count(*) >= 500000 AS minimum_records,
        count(*) FILTER (invoice_date >= TIMESTAMP '2011-12-31') > 0 AS data_freshness,
        (SELECT complete FROM documented) AS schema_validation,
        count(*) = least(count(invoice_no), count(stock_code), count(quantity),
            count(invoice_date), count(unit_price)) AS null_check
    FROM lines
)
SELECT check_name, passed, avg(CAST(passed AS INT)) OVER () AS quality_score
FROM (UNPIVOT gates ON COLUMNS(*) INTO NAME check_name VALUE passed)"""
