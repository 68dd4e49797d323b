"""Daily, monthly and seasonal reports with distinct counts of invoices, customers or products.

Distinct counts are not additive across periods, so these reports aggregate the invoice lines
directly. Periods are in UTC, gaps are not filled, and the previous period is the most recent
earlier one with data. Windows run only over daily or monthly aggregates, so their size is bounded
by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lag, month, year

from tillbook.functions.calendar import format_month, utc_date, utc_month
from tillbook.functions.money import price_sum, revenue_sum
from tillbook.functions.numbers import exact_difference, rounded_percent, rounded_ratio
from tillbook.operators.lines import with_season
from tillbook.operators.timeline import rounded_moving_average


def daily_summary(lines: DataFrame) -> DataFrame:
    """Return revenue, invoice count and customer count per day."""
    return _aggregate_by_period(
        lines, utc_date("invoice_date").alias("sale_date")
    ).select("sale_date", "revenue", "invoice_count", "customer_count")


def daily_moving_average(daily_df: DataFrame) -> DataFrame:
    """Return rounded revenue, invoice count and their 7-day averages from a ``daily_summary``."""
    return daily_df.select(
        "sale_date", _rounded_revenue(), "invoice_count"
    ).withColumns(
        {
            "ma7_revenue": rounded_moving_average("revenue"),
            "ma7_invoices": rounded_moving_average("invoice_count"),
        }
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Return rounded revenue, quantity and invoice count per month."""
    return _aggregate_by_month(lines).select(
        year("month").alias("year_no"),
        month("month").alias("month_no"),
        F.round("revenue", 2).alias("monthly_revenue"),
        col("total_quantity").alias("monthly_quantity"),
        "invoice_count",
    )


def monthly_trend_growth(trend_df: DataFrame) -> DataFrame:
    """Add month-over-month revenue growth to a ``monthly_trend``."""
    prev_revenue = lag("monthly_revenue").over(Window.orderBy("year_no", "month_no"))
    return trend_df.select(
        "year_no",
        "month_no",
        col("monthly_revenue").alias("revenue"),
        col("monthly_quantity").alias("total_quantity"),
        "invoice_count",
        _growth_pct(col("monthly_revenue"), prev_revenue),
    )


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Return revenue, invoice and customer counts, previous revenue and growth per month."""
    prev_revenue = lag("revenue").over(Window.orderBy("month"))
    return _aggregate_by_month(lines).select(
        "month_str",
        _rounded_revenue(),
        "invoice_count",
        "customer_count",
        F.round(prev_revenue, 2).alias("prev_revenue"),
        _growth_pct(col("revenue"), prev_revenue),
    )


def order_value_by_month(lines: DataFrame) -> DataFrame:
    """Return monthly revenue per distinct invoice; null for a month without invoice numbers."""
    order_value = rounded_ratio("revenue", "invoice_count").alias("avg_order_value")
    return _aggregate_by_month(lines).select(
        "month_str", _rounded_revenue(), "invoice_count", order_value
    )


def monthly_control_totals(lines: DataFrame) -> DataFrame:
    """Return monthly line count, quantity, revenue and customer count for load reconciliation."""
    return _aggregate_by_month(lines).select(
        "month_str", "line_count", "total_quantity", "revenue", "customer_count"
    )


def seasonal_demand(lines: DataFrame) -> DataFrame:
    """Return sales totals, mean price and distinct product count per season, across all years."""
    by_season = with_season(lines).groupBy("season")
    return by_season.agg(
        count("*").alias("transaction_count"),
        F.round(revenue_sum(lines), 2).alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        rounded_ratio(price_sum(lines), count("unit_price")).alias("avg_price"),
        countDistinct("stock_code").alias("unique_products"),
    )


def _aggregate_by_period(lines: DataFrame, period: Column) -> DataFrame:
    """Aggregate all metrics per period. Spark prunes those that a report does not select."""
    return lines.groupBy(period).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        revenue_sum(lines).alias("revenue"),
        countDistinct("invoice_no").alias("invoice_count"),
        countDistinct("customer_id").alias("customer_count"),
    )


def _aggregate_by_month(lines: DataFrame) -> DataFrame:
    totals = _aggregate_by_period(lines, utc_month("invoice_date").alias("month"))
    return totals.withColumn("month_str", format_month("month"))


def _rounded_revenue() -> Column:
    return F.round("revenue", 2).alias("revenue")


def _growth_pct(current: Column, previous: Column) -> Column:
    return rounded_percent(exact_difference(current, previous), previous).alias(
        "growth_pct"
    )
