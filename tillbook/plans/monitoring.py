"""Monitoring dashboard queries: rates, latencies and gauges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.modelling.evaluation import best_model, regression_metrics
from tillbook.operators import monitoring
from tillbook.operators.dashboard import dataset_kpis
from tillbook.sources.tables import load

CHARTED_METRICS = ("throughput_per_sec", "system_cpu_percent", "system_memory_percent")


def counter_rate(
    spark: SparkSession, data_dir: str, metric: str = "messages_total"
) -> DataFrame:
    """Compute a counter's per-second rate over the trailing minute, handling counter resets."""
    return monitoring.counter_rate(load(spark, data_dir, "metric_samples"), metric)


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction service's mean latency over the trailing minute."""
    return monitoring.mean_latency(load(spark, data_dir, "metric_samples"))


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per metric and instance, with the throughput alert level."""
    return monitoring.latest_gauges(load(spark, data_dir, "metric_samples"))


def metric_series(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = CHARTED_METRICS
) -> DataFrame:
    """Return the last 30 minutes of samples for the given metrics."""
    return monitoring.metric_series(load(spark, data_dir, "metric_samples"), metrics)


def latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative latency histogram for the prediction service."""
    return monitoring.latency_buckets(load(spark, data_dir, "score_requests"))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and error counts, latency percentiles and throughput per endpoint."""
    return monitoring.latency_summary(load(spark, data_dir, "score_requests"))


def export_business_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's business and model gauges from stored lines and predictions."""
    kpis = dataset_kpis(load(spark, data_dir, "invoice_lines"))
    model_metrics = best_model(
        regression_metrics(load(spark, data_dir, "past_predictions"))
    )
    return monitoring.business_gauges(kpis, model_metrics)
