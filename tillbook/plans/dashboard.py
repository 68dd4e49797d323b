"""Sales dashboard queries: KPIs, filter options and chart panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import countries, dashboard, periods, products, timeline
from tillbook.operators.lines import filter_sales, filter_lines
from tillbook.sources.tables import load


def dataset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall date range, counts, revenue, average order value and top country."""
    return dashboard.dataset_kpis(load(spark, data_dir, "invoice_lines"))


def slice_kpis(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return exact KPIs for the given country and year filters."""
    lines = filter_lines(load(spark, data_dir, "invoice_lines"), country, year)
    return dashboard.dataset_kpis(lines)


def approx_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every filter combination, using approximate distinct counts."""
    return dashboard.approx_slice_kpis(load(spark, data_dir, "invoice_lines"))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available country and year filter options."""
    return dashboard.filter_domains(load(spark, data_dir, "invoice_lines"))


def exploration_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exploratory chart data: top countries, daily line counts and revenue by hour."""
    return dashboard.exploration_charts(_load_sales(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    year: int | None = None,
    heatmap_metric: str = "lines",
) -> DataFrame:
    """Compute the five dashboard panels, optionally filtered by country, year or both."""
    lines = filter_lines(load(spark, data_dir, "invoice_lines"), country, year)
    return dashboard.dashboard_panels(lines, heatmap_metric)


def country_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` non-null countries by revenue."""
    return countries.top_countries_by_revenue(_load_sales(spark, data_dir), k)


def country_summary(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` non-null countries by revenue, with invoice line and customer counts."""
    return countries.country_summary(_load_sales(spark, data_dir), k)


def top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by revenue, with units sold, excluding null descriptions."""
    return products.top_products(_load_sales(spark, data_dir), k)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct invoice and customer counts per day."""
    return periods.daily_summary(_load_sales(spark, data_dir))


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines per day."""
    return timeline.daily_line_counts(
        timeline.hourly_totals(_load_sales(spark, data_dir))
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per month."""
    return timeline.monthly_summary(
        timeline.hourly_totals(_load_sales(spark, data_dir))
    )


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of day."""
    return timeline.hourly_revenue(timeline.hourly_totals(_load_sales(spark, data_dir)))


def sales_heatmap(
    spark: SparkSession, data_dir: str, metric: str = "quantity"
) -> DataFrame:
    """Return quantity, revenue or line count for each weekday and hour with sales."""
    return timeline.sales_heatmap(
        timeline.hourly_totals(_load_sales(spark, data_dir)), metric
    )


def sales_heatmap_pivot(
    spark: SparkSession, data_dir: str, metric: str = "revenue"
) -> DataFrame:
    """Pivot revenue, quantity or line count into a dense weekday-by-hour grid."""
    hourly_totals = timeline.hourly_totals(load(spark, data_dir, "invoice_lines"))
    return timeline.sales_heatmap_pivot(hourly_totals, metric)


def top_products_by_slice(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products for every combination of country and year filters."""
    return dashboard.top_products_by_slice(load(spark, data_dir, "invoice_lines"), k)


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_sales(load(spark, data_dir, "invoice_lines"))
