"""DuckDB reference queries for the final output of the streaming jobs."""

from tillbook.plans.common_sql import ANSWERS, MESSAGES, utc_timestamp_sql

_WINDOWED_CTES = f"""{MESSAGES},
windowed AS (
    SELECT *, date_trunc('month', arrived_at) AS delivery,
        time_bucket(INTERVAL 30 MINUTES, invoice_date) - to_minutes(unnest([0, 30])) AS window_start
    FROM parsed WHERE invoice_date IS NOT NULL
)"""

_WINDOW_TOTALS = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country,
    round(sum(revenue), 2) AS hourly_revenue, count(invoice_no) AS transaction_count,
    count(DISTINCT customer_id) AS unique_customers"""

STREAM_COUNTRY_WINDOWS = f"""
WITH {_WINDOWED_CTES} {_WINDOW_TOTALS} FROM windowed GROUP BY window_start, country"""

COUNTRY_WINDOWS_BACKFILL = STREAM_COUNTRY_WINDOWS

STREAM_WINDOWS_WITH_LATENESS = f"""
WITH {_WINDOWED_CTES},
cutoffs AS (
    SELECT delivery, max(max(invoice_date)) OVER earlier - INTERVAL 10 MINUTES AS cutoff
    FROM windowed GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
{_WINDOW_TOTALS}
FROM windowed JOIN cutoffs USING (delivery)
WHERE cutoff IS NULL OR window_start + INTERVAL 1 HOUR > cutoff
GROUP BY window_start, country"""

# The decoded messages without the processing time.
DECODED_MESSAGES = f"WITH {MESSAGES} SELECT * EXCLUDE (arrived_at) FROM parsed"

STREAM_DAILY_SUMMARY_UPSERT = f"""
WITH {MESSAGES}
SELECT CAST(invoice_date AS DATE) AS sale_date, sum(revenue) AS daily_revenue,
    count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count
FROM kept GROUP BY 1"""

STREAM_SCORE_REQUESTS = f"""
WITH {ANSWERS}
SELECT request_id, {utc_timestamp_sql("received_at")} AS received_at, status, predicted_quantity,
    CASE WHEN status = 'invalid' THEN NULL
        WHEN TRY_CAST(item ->> '$.Month' AS DOUBLE) IN (11, 12) THEN 'Peak Season'
        WHEN TRY_CAST(item ->> '$.Month' AS DOUBLE) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Normal' END AS season_tag
FROM answers JOIN score_requests USING (request_id) WHERE endpoint = '/predict'"""

MESSAGE_THROUGHPUT = f"""
WITH hours AS (
    SELECT date_trunc('hour', {utc_timestamp_sql("arrived_at")}) AS window_start, count(*) AS message_count
    FROM invoice_messages GROUP BY 1
)
SELECT *, CAST(sum(message_count) OVER (ORDER BY window_start) AS BIGINT) AS running_total,
    running_total / greatest(1, (
        epoch_us(window_start + INTERVAL 1 HOUR)
            - (SELECT epoch_us(min(arrived_at)) FROM invoice_messages)
    ) / 1e6) AS messages_per_second
FROM hours"""
