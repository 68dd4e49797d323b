"""DuckDB reference SQL for the monitoring queries."""

from tillbook.plans.common_sql import PREDICTIONS, utc_timestamp_sql

_SAMPLES_CTE = f"""
samples AS (
    SELECT DISTINCT metric_name, instance_name, {utc_timestamp_sql("sampled_at")} AS sampled_at, reading
    FROM metric_samples WHERE isfinite(reading)
)"""

# Self-join each sample to its trailing one-minute window and sum the counter increases per window.
_RATE_CTES = f"""{_SAMPLES_CTE},
minutes AS (
    SELECT metric_name, instance_name, latest.sampled_at, past.sampled_at AS seen_at, past.reading,
        lag(past.reading) OVER (
            PARTITION BY metric_name, instance_name, latest.sampled_at ORDER BY past.sampled_at
        ) AS previous
    FROM samples latest JOIN samples past USING (metric_name, instance_name)
    WHERE past.sampled_at BETWEEN latest.sampled_at - INTERVAL 60 SECONDS AND latest.sampled_at
),
rates AS (
    SELECT metric_name, instance_name, sampled_at, count(*) AS sample_count,
        sum(IF(reading < previous, reading, reading - previous))
            / nullif((epoch_us(max(seen_at)) - epoch_us(min(seen_at))) / 1e6, 0) AS rate_per_second
    FROM minutes GROUP BY metric_name, instance_name, sampled_at
)"""

COUNTER_RATE = f"""
WITH {_RATE_CTES} SELECT * EXCLUDE (metric_name) FROM rates WHERE metric_name = 'messages_total'"""

MEAN_LATENCY = f"""
WITH {_RATE_CTES}
SELECT instance_name, sampled_at,
    sums.rate_per_second / nullif(counts.rate_per_second, 0) AS mean_latency_seconds
FROM rates sums JOIN rates counts USING (instance_name, sampled_at)
WHERE sums.metric_name = 'api_latency_seconds_sum'
    AND counts.metric_name = 'api_latency_seconds_count'"""

LATEST_GAUGES = f"""
WITH {_SAMPLES_CTE}
SELECT *, CASE WHEN metric_name <> 'throughput_per_sec' THEN NULL WHEN reading >= 400 THEN 'red'
    WHEN reading >= 300 THEN 'yellow' ELSE 'green' END AS alert_level
FROM samples
QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY metric_name, instance_name)"""

METRIC_SERIES = f"""
WITH {_SAMPLES_CTE}
SELECT * FROM samples
WHERE metric_name IN ('throughput_per_sec', 'system_cpu_percent', 'system_memory_percent')
    AND sampled_at >= (SELECT {utc_timestamp_sql("max(sampled_at)")} FROM metric_samples) - INTERVAL 30 MINUTES"""

LATENCY_BUCKETS = """
WITH answered AS (SELECT latency_seconds FROM score_requests WHERE isfinite(latency_seconds))
SELECT upper_bound,
    (SELECT count(*) FROM answered WHERE latency_seconds <= CAST(upper_bound AS DOUBLE))
        AS cumulative_count,
    (SELECT count(*) FROM answered) AS total_count,
    (SELECT coalesce(sum(latency_seconds), 0) FROM answered) AS total_seconds
FROM (SELECT unnest(['0.01', '0.05', '0.1', '0.25', '0.5', '1.0', '+Inf']) AS upper_bound)"""

LATENCY_SUMMARY = """
SELECT endpoint, count(*) AS request_count,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS error_count,
    100 * count(*) FILTER (http_status = 200) / count(*) AS success_pct,
    avg(ms) AS mean_ms, min(ms) AS min_ms, max(ms) AS max_ms, quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms,
    count(*) / nullif((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6, 0)
        AS requests_per_second
FROM (
    SELECT *, IF(isfinite(latency_seconds), latency_seconds * 1000, NULL) AS ms FROM score_requests
)
GROUP BY endpoint"""

EXPORT_BUSINESS_GAUGES = f"""
WITH {PREDICTIONS},
gauges AS (
    SELECT count(*) AS records_total, CAST(sum(quantity * unit_price) AS DOUBLE) AS revenue_total,
        count(DISTINCT customer_id) AS customers_total,
        count(DISTINCT stock_code) AS products_total,
        count(DISTINCT country) AS countries_total,
        (SELECT rmse FROM best) AS model_rmse, (SELECT r2 FROM best) AS model_r2
    FROM invoice_lines
)
SELECT * FROM gauges UNPIVOT INCLUDE NULLS (reading FOR gauge_name IN (COLUMNS(*)))"""
