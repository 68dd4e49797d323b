"""DuckDB reference SQL for the ingestion and publishing queries."""

from tillbook.plans.common_sql import (
    CALENDAR,
    CLEAN_EXPORT,
    LINES,
    MESSAGES,
    utc_timestamp_sql,
)

_CSV_COLUMNS = """
    nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description, quantity,
    date_trunc('second', invoice_date) AS invoice_date, CAST(unit_price AS DOUBLE) AS unit_price,
    customer_id, nullif(country, '') AS country, CAST(quantity * unit_price AS DOUBLE) AS revenue"""

CLEAN_RAW = f"WITH {CLEAN_EXPORT} SELECT *, quantity * unit_price AS revenue FROM clean"

CSV_LOAD_AND_CLEAN = f"WITH {CLEAN_EXPORT} SELECT {_CSV_COLUMNS} FROM clean"

CALENDAR_CSV_EXPORT = f"WITH {LINES} SELECT {_CSV_COLUMNS}, {CALENDAR} FROM lines"

APPEND_CLEANED_EXPORT = f"""
WITH {LINES}, {CLEAN_EXPORT},
combined AS (
    SELECT invoice_date, quantity, unit_price, customer_id FROM lines
    UNION ALL
    SELECT invoice_date, quantity, unit_price, customer_id FROM clean
)
SELECT strftime(invoice_date, '%Y-%m') AS month_str, count(*) AS line_count,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(quantity * unit_price) AS revenue,
    count(DISTINCT customer_id) AS customer_count
FROM combined GROUP BY 1"""

TOPIC_DELIVERY_CHECK = f"""
WITH {MESSAGES}
SELECT topic_partition, count(*) AS message_count, count(DISTINCT message_key) AS key_count,
    count(*) FILTER (json_type(body) IS DISTINCT FROM 'OBJECT') AS unreadable_count,
    {utc_timestamp_sql("min(arrived_at)")} AS first_arrival, {utc_timestamp_sql("max(arrived_at)")} AS last_arrival
FROM bodies GROUP BY topic_partition"""

# Exclude the payload because its JSON whitespace and escaping may vary.
DELIVERED_FIELDS = f"""
WITH {LINES}
SELECT stock_code AS message_key, invoice_no, stock_code, description, quantity,
    strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date,
    CAST(unit_price AS DOUBLE) AS unit_price, customer_id, country,
    CAST(amount AS DOUBLE) AS revenue
FROM lines"""

# The lines table loaded from the topic, excluding the processing timestamp.
LANDED_LINES = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (arrived_at) REPLACE (CAST(quantity AS BIGINT) AS quantity), {CALENDAR}
FROM kept"""

EXPORT_TO_LAKEHOUSE_RUN = f"""
WITH {CLEAN_EXPORT},
cleaned AS (SELECT {_CSV_COLUMNS}, strftime(invoice_date, '%Y-%m') AS month_str FROM clean),
landed AS (SELECT * FROM cleaned WHERE stock_code IS NOT NULL AND quantity <= 2147483647),
stages AS (
    SELECT unnest(['clean', 'topic']) AS stage_name, month_str, quantity, revenue FROM cleaned
    UNION ALL
    SELECT 'lines', month_str, quantity, revenue FROM landed
    UNION ALL
    SELECT 'features', month_str, sum(quantity), sum(revenue) FROM landed WHERE country IS NOT NULL
    GROUP BY stock_code, country, month_str, CAST(invoice_date AS DATE)
)
SELECT stage_name, month_str, count(*) AS row_count,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(revenue) AS revenue
FROM stages GROUP BY stage_name, month_str"""
