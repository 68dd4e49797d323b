"""Business reports.

"Sales" are invoice lines with a positive quantity and price. Reports not restricted to sales
include every line, so their totals are net of returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, to_json

from tillbook.functions.calendar import format_hour
from tillbook.jobs import reports
from tillbook.operators import countries, customers, periods, products, timeline
from tillbook.operators.adhoc import register_views
from tillbook.operators.combine import stack
from tillbook.operators.lines import filter_sales
from tillbook.sources import files
from tillbook.sources.tables import load
from tillbook.sources.workspace import new_dir


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by revenue, with invoice and customer counts."""
    return countries.country_ranking(_load_invoice_lines(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country: revenue, line count, customer count and average price."""
    return countries.country_stats(_load_sales(spark, data_dir)).orderBy(
        desc("total_revenue")
    )


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by revenue."""
    return countries.top_countries(_load_invoice_lines(spark, data_dir), k)


def best_sellers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` products by quantity, with revenue and buyer counts."""
    return products.best_sellers(_load_invoice_lines(spark, data_dir), k)


def product_pareto(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by revenue, with their cumulative share of the total."""
    return products.product_pareto(_load_invoice_lines(spark, data_dir), k)


def country_products_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products per country by sales revenue, including ties."""
    return products.country_products_by_revenue(_load_sales(spark, data_dir), k)


def country_products_by_quantity(
    spark: SparkSession, data_dir: str, k: int = 3, report_rows: int = 30
) -> DataFrame:
    """Return the top ``k`` products per country by quantity, limited to ``report_rows`` rows."""
    return products.country_products_by_quantity(
        _load_invoice_lines(spark, data_dir), k, report_rows
    )


def customer_rfm(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for the top ``k`` customers by spend."""
    return customers.customer_rfm(_load_invoice_lines(spark, data_dir), k)


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, revenue and average quantity by hour of day."""
    return timeline.hourly_pattern(_load_hourly_totals(spark, data_dir)).orderBy(
        "hour_no"
    )


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, revenue and quantity by day of week."""
    return timeline.weekday_revenue(_load_hourly_totals(spark, data_dir)).orderBy(
        desc("total_revenue")
    )


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, average price and distinct product count by season."""
    return periods.seasonal_demand(_load_invoice_lines(spark, data_dir)).orderBy(
        desc("total_revenue")
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales revenue with a seven-day moving average and running total."""
    return timeline.daily_trend(timeline.hourly_totals(_load_sales(spark, data_dir)))


def latest_daily_trend(spark: SparkSession, data_dir: str, days: int = 15) -> DataFrame:
    """Return the daily trend for the most recent trading days, with rounded values."""
    return timeline.latest_daily_trend(daily_trend(spark, data_dir), days)


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and invoice count, each with a seven-day moving average."""
    return periods.daily_moving_average(
        periods.daily_summary(_load_invoice_lines(spark, data_dir))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, quantity and invoice count by month."""
    return periods.monthly_trend(_load_invoice_lines(spark, data_dir)).orderBy(
        "year_no", "month_no"
    )


def monthly_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales revenue, quantity and invoice count, with month-over-month growth."""
    return periods.monthly_trend_growth(
        periods.monthly_trend(_load_sales(spark, data_dir))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, invoice count and customer count, with month-over-month growth."""
    return periods.monthly_growth(_load_invoice_lines(spark, data_dir))


def batch_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country ranking, daily moving averages and monthly growth; return their union."""
    result = reports.run_batch_reports(
        _load_invoice_lines(spark, data_dir), out_dir or new_dir(spark, "reports")
    )
    report_dfs = {
        "country": _add_report_labels(result.tables["country_ranking"], "country"),
        "daily": _add_report_labels(result.tables["daily_moving_average"], "sale_date"),
        "monthly": _add_report_labels(result.tables["monthly_growth"], "month_str"),
    }
    return stack(report_dfs, "report_name")


def summary_tables_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's five sales summary tables and return their union."""
    out_dir = out_dir or new_dir(spark, "summaries")
    tables = reports.refresh_summaries(_load_invoice_lines(spark, data_dir), out_dir)
    daily = tables["daily"].withColumnRenamed("invoice_count", "transaction_count")
    summary_dfs = {
        "daily": _add_report_labels(daily, "sale_date"),
        "country": _add_report_labels(tables["country"], "country"),
        "top_products": _add_report_labels(
            tables["top_products"], "stock_code", col("description")
        ),
        "heatmap": _add_report_labels(
            tables["heatmap"], "day_name", format_hour("hour_no")
        ),
        "monthly": _add_report_labels(tables["monthly"], "month_str"),
    }
    metric_columns = [
        "revenue",
        "total_quantity",
        "transaction_count",
        "customer_count",
    ]
    return stack(summary_dfs, "summary_name").select(
        "summary_name", "label", "sub_label", *metric_columns
    )


def sql_report_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the tables as views, run all thirteen reports and return each row as JSON."""
    out_dir = out_dir or new_dir(spark, "suite")
    lines = _load_invoice_lines(spark, data_dir)
    derived_tables = reports.refresh_features(lines, files.join_path(out_dir, "tables"))
    predictions = load(spark, data_dir, "past_predictions")
    register_views(
        {"invoice_lines": lines, "predictions": predictions, **derived_tables}
    )
    report_dfs = reports.run_report_suite(spark, files.join_path(out_dir, "reports"))
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("report_row")
    return stack(
        {name: df.select(row_json) for name, df in report_dfs.items()}, "report_name"
    )


def _load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "invoice_lines")


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_sales(_load_invoice_lines(spark, data_dir))


def _load_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.hourly_totals(_load_invoice_lines(spark, data_dir))


def _add_report_labels(
    report: DataFrame, key: str, sub_label: Column | None = None
) -> DataFrame:
    labelled = report.select(col(key).cast("string").alias("label"), "*").drop(key)
    return (
        labelled if sub_label is None else labelled.withColumn("sub_label", sub_label)
    )
