"""Additive sales metrics over time.

``hourly_totals`` pre-aggregates invoice lines to one row per hour, and the other reports here roll
up that table. A job that needs several of them therefore scans the lines once. Windows run over
daily aggregates, so their size is bounded by the date range regardless of the number of lines.
Days and hours without lines have no row, and "seven days" means seven trading days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    weekday,
    year,
)

from tillbook.functions import calendar
from tillbook.functions.money import as_subtotal, revenue_sum
from tillbook.functions.numbers import exact_sum, rounded_ratio
from tillbook.operators.combine import union_batches

MOVING_AVERAGE_DAYS = 7
HOURS = range(24)

# Maps each supported heatmap metric to its column in the hourly totals.
HEATMAP_METRICS = {
    "revenue": "revenue",
    "quantity": "quantity",
    "lines": "invoiced_lines",
}


def trailing_week_window(*partition_cols: str) -> WindowSpec:
    """Return a date-ordered window over the current row and up to six preceding rows."""
    window = Window.partitionBy(*partition_cols).orderBy("sale_date")
    return window.rowsBetween(1 - MOVING_AVERAGE_DAYS, Window.currentRow)


def rounded_moving_average(value_col: str) -> Column:
    """Return the exact seven-day moving average of a daily value, rounded to 2 decimal places."""
    window = trailing_week_window()
    return rounded_ratio(exact_sum(value_col, window), count("*").over(window))


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Return revenue, quantity, line count and non-null invoice number count per UTC day and hour."""
    epoch_hour = floor(unix_seconds("invoice_date") / calendar.SECONDS_PER_HOUR)
    start = timestamp_seconds(col("hour") * calendar.SECONDS_PER_HOUR)
    totals = lines.groupBy(epoch_hour.alias("hour")).agg(
        as_subtotal(revenue_sum(lines), lines).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        count("*").alias("line_count"),
        count("invoice_no").alias("invoiced_lines"),
    )
    return totals.select(
        calendar.utc_date(start).alias("sale_date"),
        calendar.utc_hour(start).alias("hour_no"),
        "*",
    ).drop("hour")


def daily_line_counts(hourly_df: DataFrame) -> DataFrame:
    """Return the line count per day."""
    return hourly_df.groupBy("sale_date").agg(F.sum("line_count").alias("line_count"))


def daily_trend(hourly_df: DataFrame) -> DataFrame:
    """Return daily revenue with its moving average and running total, unrounded."""
    window = trailing_week_window()
    revenue = col("revenue")
    daily_df = hourly_df.groupBy("sale_date").agg(F.sum("revenue").alias("revenue"))
    return daily_df.select(
        "sale_date",
        revenue.cast("double").alias("daily_revenue"),
        (F.sum(revenue).over(window).cast("double") / count("*").over(window)).alias(
            "ma_7day"
        ),
        F.sum(revenue)
        .over(Window.orderBy("sale_date"))
        .cast("double")
        .alias("cumulative_revenue"),
    )


def latest_daily_trend(trend_df: DataFrame, days: int = 15) -> DataFrame:
    """Return the latest rows of a ``daily_trend``, rounded. Metrics use the full history."""
    rounded = trend_df.select(
        "sale_date",
        F.round("daily_revenue", 2).alias("revenue"),
        rounded_moving_average("daily_revenue").alias("moving_avg_7day"),
        F.round("cumulative_revenue", 2).alias("cumulative_total"),
    )
    return rounded.orderBy(desc("sale_date")).limit(days)


def monthly_summary(hourly_df: DataFrame) -> DataFrame:
    """Return revenue and quantity per month."""
    return hourly_df.groupBy(calendar.format_month("sale_date").alias("month_str")).agg(
        _total_revenue().alias("revenue"), F.sum("quantity").alias("total_quantity")
    )


def revenue_by_year(hourly_df: DataFrame) -> DataFrame:
    """Return rounded revenue per calendar year."""
    by_year = hourly_df.groupBy(year("sale_date").alias("year_no"))
    return by_year.agg(F.round(_total_revenue(), 2).alias("revenue"))


def hourly_revenue(hourly_df: DataFrame) -> DataFrame:
    """Return revenue per hour of day, across all days."""
    return hourly_df.groupBy("hour_no").agg(_total_revenue().alias("revenue"))


def hourly_pattern(hourly_df: DataFrame) -> DataFrame:
    """Return line count, revenue and mean quantity per hour of day, rounded."""
    return hourly_df.groupBy("hour_no").agg(
        F.sum("line_count").alias("transaction_count"),
        F.round(_total_revenue(), 2).alias("revenue"),
        rounded_ratio(F.sum("quantity"), F.sum("line_count")).alias("avg_quantity"),
    )


def busiest_hour(hourly_df: DataFrame) -> DataFrame:
    """Return the hour of day with the most lines, breaking ties by earliest hour."""
    counts = hourly_df.groupBy("hour_no").agg(F.sum("line_count").alias("line_count"))
    return counts.orderBy(desc("line_count"), "hour_no").limit(1)


def weekday_revenue(hourly_df: DataFrame) -> DataFrame:
    """Return line count, rounded total and mean revenue, and quantity per day of the week."""
    return hourly_df.groupBy(_day_name()).agg(
        F.sum("line_count").alias("transaction_count"),
        F.round(_total_revenue(), 2).alias("total_revenue"),
        rounded_ratio(F.sum("revenue"), F.sum("line_count")).alias("avg_revenue"),
        F.sum("quantity").alias("total_quantity"),
    )


def sales_heatmap(hourly_df: DataFrame, metric: str = "revenue") -> DataFrame:
    """Sum one of ``HEATMAP_METRICS`` as ``amount`` per weekday and hour, omitting empty cells."""
    amount = F.sum(_heatmap_measure(metric)).cast("double")
    return hourly_df.groupBy(_day_name(), "hour_no").agg(amount.alias("amount"))


def sales_heatmap_pivot(hourly_df: DataFrame, metric: str = "revenue") -> DataFrame:
    """Pivot the heatmap to seven weekday rows and columns ``h00`` to ``h23``, zero-filling gaps."""
    cells = hourly_df.select(
        weekday("sale_date").alias("day_of_week"),
        "hour_no",
        _heatmap_measure(metric).alias("amount"),
    )
    weekdays = hourly_df.sparkSession.range(len(calendar.DAY_NAMES), numPartitions=1)
    pivoted = (
        union_batches(
            cells, weekdays.select(col("id").cast("int").alias("day_of_week"))
        )
        .groupBy("day_of_week")
        .pivot("hour_no", list(HOURS))
        .agg(F.sum("amount").cast("double"))
    )
    return pivoted.select(
        calendar.day_name("day_of_week").alias("day_name"),
        "day_of_week",
        *[coalesce(str(hour), lit(0.0)).alias(f"h{hour:02d}") for hour in HOURS],
    )


def _total_revenue() -> Column:
    return F.sum("revenue").cast("double")


def _day_name() -> Column:
    return calendar.day_name(weekday("sale_date")).alias("day_name")


def _heatmap_measure(metric: str) -> Column:
    if metric not in HEATMAP_METRICS:
        raise ValueError(
            f"the heatmap metric must be one of {', '.join(HEATMAP_METRICS)}"
        )
    return col(HEATMAP_METRICS[metric])
