"""Jobs that rebuild report and feature tables from the persisted invoice lines.

Each job overwrites its tables, so it is safe to rerun after an interruption. The lines are not
cached: they would not fit in memory, and each report scans only the few columns it needs.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import run_concurrently
from tillbook.modelling.evaluation import prediction_accuracy
from tillbook.operators import (
    countries,
    customers,
    features,
    periods,
    products,
    timeline,
)
from tillbook.operators.lines import filter_sales
from tillbook.session import SORT_AGGREGATE_SETTINGS, changed_settings
from tillbook.sources.tables import PARQUET, repartition_small_scan, write_tables
from tillbook.sources.workspace import ScratchDir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchRunResult:
    """Output tables, row counts and duration of a batch run."""

    tables: Mapping[str, DataFrame]
    rows_read: int
    rows_written: Mapping[str, int]
    seconds: float


def run_batch_reports(
    lines: DataFrame, out_dir: str, table_format: str = PARQUET
) -> BatchRunResult:
    """Write the country ranking, daily moving average and monthly growth reports."""
    start_time = time.monotonic()
    reports = {
        "country_ranking": countries.country_ranking(lines),
        "daily_moving_average": periods.daily_moving_average(
            periods.daily_summary(lines)
        ),
        "monthly_growth": periods.monthly_growth(lines),
    }
    tables = write_tables(reports, out_dir, table_format)
    count_tasks = {
        name: table.count for name, table in {"lines": lines, **tables}.items()
    }
    row_counts = run_concurrently(lines.sparkSession, count_tasks)
    result = BatchRunResult(
        tables, row_counts.pop("lines"), row_counts, time.monotonic() - start_time
    )
    log.info(
        "read %d lines and wrote %s in %.1f s",
        result.rows_read,
        result.rows_written,
        result.seconds,
    )
    return result


def refresh_summaries(
    lines: DataFrame, out_dir: str, table_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Filter ``lines`` to sales and write the five dashboard summary tables."""
    sales = filter_sales(lines)

    def write_line_summaries() -> dict[str, DataFrame]:
        summaries = {
            "daily": periods.daily_summary(sales),
            "country": countries.country_summary(sales),
            "top_products": products.top_products(sales),
        }
        return write_tables(summaries, out_dir, table_format)

    def write_hourly_rollups() -> dict[str, DataFrame]:
        with ScratchDir(lines.sparkSession, "hours") as scratch:
            hourly_totals = scratch.stage(
                timeline.hourly_totals(sales).drop("invoiced_lines")
            )
            summaries = {
                "heatmap": timeline.sales_heatmap(hourly_totals).withColumnRenamed(
                    "amount", "revenue"
                ),
                "monthly": timeline.monthly_summary(hourly_totals),
            }
            return write_tables(summaries, out_dir, table_format)

    results = run_concurrently(
        lines.sparkSession,
        {"lines": write_line_summaries, "hours": write_hourly_rollups},
    )
    return results["lines"] | results["hours"]


def refresh_features(
    lines: DataFrame, out_dir: str, table_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Write the daily product lag features, country statistics, and daily and monthly trends."""
    sales = filter_sales(lines)
    is_skewed = features.is_skewed_series(lines)
    tables = {
        "lag_features": features.product_daily_with_lags(
            repartition_small_scan(lines, "invoice_no"), is_skewed
        ),
        "country_stats": countries.country_stats(sales),
        "daily_trend": timeline.daily_trend(timeline.hourly_totals(sales)),
        "monthly_trend": periods.monthly_trend(sales),
    }
    with changed_settings(lines.sparkSession, SORT_AGGREGATE_SETTINGS):
        return write_tables(tables, out_dir, table_format)


def run_report_suite(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Write all thirteen business reports from tables in the session catalog.

    Requires ``invoice_lines``, ``predictions`` and the tables written by ``refresh_features``.
    """
    lines = spark.table("invoice_lines")
    with ScratchDir(spark, "hours") as scratch:
        hourly_totals = scratch.stage(
            timeline.hourly_totals(lines).drop("invoiced_lines")
        )
        return write_tables(
            _build_business_reports(spark, lines, hourly_totals), out_dir
        )


def _build_business_reports(
    spark: SparkSession, lines: DataFrame, hours: DataFrame
) -> dict[str, DataFrame]:
    return {
        "top_countries": countries.top_countries(lines),
        "monthly_trend": periods.monthly_trend(lines),
        "best_sellers": products.best_sellers(lines),
        "hourly_pattern": timeline.hourly_pattern(hours),
        "customer_rfm": customers.customer_rfm(lines),
        "weekday_revenue": timeline.weekday_revenue(hours),
        "prediction_accuracy": prediction_accuracy(spark.table("predictions")),
        "product_pareto": products.product_pareto(lines),
        "seasonal_demand": periods.seasonal_demand(lines),
        "country_products_by_quantity": products.country_products_by_quantity(lines),
        "feature_stats": features.feature_stats(spark.table("lag_features")),
        "latest_daily_trend": timeline.latest_daily_trend(spark.table("daily_trend")),
        "monthly_trend_growth": periods.monthly_trend_growth(
            spark.table("monthly_trend")
        ),
    }
