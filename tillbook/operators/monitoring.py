"""Monitoring dashboard metrics, computed from metric samples and the request log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tillbook.functions.calendar import (
    MICROS_PER_SECOND,
    timestamp_literal,
    add_seconds,
    seconds_between,
)
from tillbook.functions.numbers import finite_or_null, is_finite
from tillbook.operators.combine import stack_aggregates
from tillbook.operators.distributions import exact_quantiles

SERIES = ("metric_name", "instance_name")

LATENCY_SUM = "api_latency_seconds_sum"
LATENCY_COUNT = "api_latency_seconds_count"

# Upper bounds of the latency histogram buckets, in seconds.
LATENCY_BOUNDS = (0.01, 0.05, 0.1, 0.25, 0.5, 1.0)
LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Inclusive (yellow, red) alert thresholds for each gauge.
ALERT_THRESHOLDS = {"throughput_per_sec": (300, 400)}

RATE_WINDOW = timedelta(minutes=1)
CHART_WINDOW = timedelta(minutes=30)

# Time bucket size, in rate windows. The last window of each bucket is replicated to the next.
WINDOWS_PER_TIME_BUCKET = 30

HTTP_OK = 200


def counter_rate(
    samples: DataFrame, metric: str, lookback: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute a counter's per-second rate at each sample over an inclusive trailing window.

    A decrease is treated as a counter reset, so the new reading counts as the increase. The total
    increase is divided by the time the samples cover, without extrapolation, so a single sample has
    a null rate.
    """
    rates = _compute_trailing_rates(samples, [metric], lookback)
    return rates.select(
        "instance_name", "sampled_at", "sample_count", "rate_per_second"
    )


def mean_latency(samples: DataFrame, lookback: timedelta = RATE_WINDOW) -> DataFrame:
    """Compute mean latency as ``rate(sum) / rate(count)`` wherever both counters were sampled."""

    def get_rate(metric: str) -> Column:
        return F.max(when(col("metric_name") == metric, col("rate_per_second")))

    latency = try_divide(get_rate(LATENCY_SUM), get_rate(LATENCY_COUNT))
    return (
        _compute_trailing_rates(samples, [LATENCY_SUM, LATENCY_COUNT], lookback)
        .groupBy("instance_name", "stretch", "sampled_at")
        .agg(count("*").alias("counters"), latency.alias("mean_latency_seconds"))
        .filter(col("counters") == 2)
        .select("instance_name", "sampled_at", "mean_latency_seconds")
    )


def latest_gauges(
    samples: DataFrame, thresholds: Mapping[str, tuple[float, float]] = ALERT_THRESHOLDS
) -> DataFrame:
    """Return the latest finite reading per series, with an alert level for metrics with thresholds."""
    alert_level = lit(None).cast("string")
    for metric, (yellow, red) in thresholds.items():
        reading = col("reading")
        severity = (
            when(reading >= red, "red")
            .when(reading >= yellow, "yellow")
            .otherwise("green")
        )
        alert_level = when(col("metric_name") == metric, severity).otherwise(
            alert_level
        )
    latest = (
        samples.filter(is_finite("reading"))
        .groupBy(*SERIES)
        .agg(
            F.max("sampled_at").alias("sampled_at"),
            max_by("reading", "sampled_at").alias("reading"),
        )
    )
    return latest.withColumn("alert_level", alert_level)


def metric_series(
    samples: DataFrame,
    metrics: Sequence[str],
    lookback: timedelta = CHART_WINDOW,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Return samples of ``metrics`` in the window ending at ``as_of`` (default: the latest sample)."""
    if as_of is None:
        # Collect the timestamp: a literal, unlike a subquery, lets the scan skip older row groups.
        latest_micros = samples.agg(unix_micros(F.max("sampled_at"))).first()[0]
        end = timestamp_micros(lit(latest_micros).cast("bigint"))
    else:
        end = timestamp_literal(as_of)
    in_window = col("sampled_at").between(
        add_seconds(end, -int(lookback.total_seconds())), end
    )
    return _get_distinct_samples(samples.filter(in_window), metrics)


def latency_buckets(
    requests: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative histogram of finite request latencies, ending with a ``+Inf`` bucket."""
    upper_bounds = {str(float(bound)): bound for bound in bounds} | {
        "+Inf": float("inf")
    }
    bucket_aggs = {
        label: [
            count_if(col("latency_seconds") <= upper_bound).alias("cumulative_count"),
            count("*").alias("total_count"),
            coalesce(F.sum("latency_seconds"), lit(0.0)).alias("total_seconds"),
        ]
        for label, upper_bound in upper_bounds.items()
    }
    return stack_aggregates(
        requests.filter(is_finite("latency_seconds")), bucket_aggs, "upper_bound"
    )


def latency_summary(requests: DataFrame) -> DataFrame:
    """Summarize requests, errors, latency (with exact percentiles) and throughput per endpoint."""
    latencies = requests.withColumn("ms", finite_or_null("latency_seconds") * 1000)
    request_count = count("*")
    success_count = count_if(col("http_status") == HTTP_OK)
    elapsed_seconds = seconds_between(F.min("received_at"), F.max("received_at"))
    endpoint_stats = latencies.groupBy("endpoint").agg(
        request_count.alias("request_count"),
        (request_count - success_count).alias("error_count"),
        (success_count * 100 / request_count).alias("success_pct"),
        avg("ms").alias("mean_ms"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        try_divide(request_count, elapsed_seconds).alias("requests_per_second"),
    )
    percentiles = exact_quantiles(latencies, "ms", LATENCY_PERCENTILES, ["endpoint"])
    *leading_cols, throughput_col = endpoint_stats.columns
    summary = endpoint_stats.join(percentiles, "endpoint", "left")
    return summary.select(*leading_cols, *LATENCY_PERCENTILES, throughput_col)


def message_throughput(windowed_counts: DataFrame) -> DataFrame:
    """Compute the running message total and mean rate since the first arrival from windowed counts."""
    # The unpartitioned window is safe: there is one row per time window, bounded by the time range.
    cumulative_window = Window.orderBy("window_start")
    running_total = F.sum("message_count").over(cumulative_window)
    elapsed_seconds = seconds_between(
        F.min("first_arrival").over(cumulative_window), "window_end"
    )
    return windowed_counts.select(
        "window_start",
        "message_count",
        running_total.alias("running_total"),
        (running_total / greatest(elapsed_seconds, lit(1.0))).alias(
            "messages_per_second"
        ),
    )


def business_gauges(kpis: DataFrame, model: DataFrame) -> DataFrame:
    """Build dashboard gauges from the ``dataset_kpis`` row and a row of model evaluation metrics."""

    def unpivot_gauges(df: DataFrame, **readings: Column) -> DataFrame:
        gauge_structs = [
            struct(lit(name).alias("gauge_name"), value.cast("double").alias("reading"))
            for name, value in readings.items()
        ]
        return df.select(inline(array(*gauge_structs)))

    sales_gauges = unpivot_gauges(
        kpis,
        records_total=col("line_count"),
        revenue_total=when(col("line_count") > 0, col("total_revenue")),
        customers_total=col("customer_count"),
        products_total=col("product_count"),
        countries_total=col("country_count"),
    )
    return sales_gauges.unionByName(
        unpivot_gauges(model, model_rmse=col("rmse"), model_r2=col("r2"))
    )


def _get_distinct_samples(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the finite samples of ``metrics``, deduplicated by series and timestamp."""
    filtered = samples.filter(
        col("metric_name").isin(list(metrics)) & is_finite("reading")
    )
    return filtered.groupBy(*SERIES, "sampled_at").agg(
        F.max("reading").alias("reading")
    )


def _compute_trailing_rates(
    samples: DataFrame, metrics: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Compute trailing counter rates, partitioned by instance and time bucket (``stretch``).

    An instance can have a long history, so bucketing avoids processing a whole series in one task.
    Samples near the end of a bucket are replicated to the next, where they serve only as lookback.
    """
    lookback_micros = lookback // timedelta(microseconds=1)
    bucket_micros = lookback_micros * WINDOWS_PER_TIME_BUCKET
    micros = col("micros")

    def get_bucket_start(time_micros: Column) -> Column:
        return time_micros - pmod(time_micros, bucket_micros)

    buckets = array_distinct(
        array(get_bucket_start(micros), get_bucket_start(micros + lookback_micros))
    )
    bucket_window = Window.partitionBy(
        "instance_name", "stretch", "metric_name"
    ).orderBy("micros")
    trailing_window = bucket_window.rangeBetween(-lookback_micros, Window.currentRow)

    # Each increase is stored on the earlier of its two samples, so the sum excludes the current row.
    reading = col("reading")
    next_reading = lead("reading").over(bucket_window)
    increase = when(next_reading >= reading, next_reading - reading).otherwise(
        next_reading
    )
    total_increase = F.sum("rise").over(
        bucket_window.rangeBetween(-lookback_micros, -1)
    )
    elapsed_seconds = (micros - F.min(micros).over(trailing_window)) / MICROS_PER_SECOND
    return (
        _get_distinct_samples(samples, metrics)
        .withColumn("micros", unix_micros("sampled_at"))
        .withColumn("stretch", explode(buckets))
        .repartition("instance_name", "stretch")
        .withColumn("rise", increase)
        .withColumns(
            {
                "sample_count": count("*").over(trailing_window),
                "rate_per_second": try_divide(total_increase, elapsed_seconds),
            }
        )
        .filter(col("stretch") == get_bucket_start(micros))
    )
