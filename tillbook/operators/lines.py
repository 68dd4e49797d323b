"""Row-level filters and derived columns for typed invoice lines, in batch or streaming mode."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, weekday, weekofyear

from tillbook.functions import calendar
from tillbook.functions.money import line_revenue


def filter_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and price, excluding returns, gifts and corrections."""
    return lines.filter((col("quantity") > 0) & (col("unit_price") > 0))


def with_known_country(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null country."""
    return lines.filter(col("country").isNotNull())


def filter_lines(
    lines: DataFrame, country: str | None = None, year: int | None = None
) -> DataFrame:
    """Filter lines by country and UTC year, skipping any filter that is ``None``.

    The year filter uses a timestamp range to allow predicate pushdown. It also prunes partitions
    when the table is partitioned by ``year_no``.
    """
    if country is not None:
        lines = lines.filter(col("country") == country)
    if year is not None:
        start, end = (
            calendar.timestamp_literal(datetime(y, 1, 1)) for y in (year, year + 1)
        )
        lines = lines.filter(
            (col("invoice_date") >= start) & (col("invoice_date") < end)
        )
        if "year_no" in lines.columns:
            lines = lines.filter(col("year_no") == year)
    return lines


def with_revenue(lines: DataFrame) -> DataFrame:
    """Set ``revenue`` to quantity times unit price, overwriting any existing value."""
    return lines.withColumn("revenue", line_revenue())


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add the UTC calendar columns. Monday is weekday 0; the week is ISO but the year is not."""
    sale_date = calendar.utc_date("invoice_date")
    return lines.withColumns(
        {
            "hour_no": calendar.utc_hour("invoice_date"),
            "day_of_week": weekday(sale_date),
            "day_name": calendar.day_name(weekday(sale_date)),
            "month_no": F.month(sale_date),
            "year_no": F.year(sale_date),
            "week_of_year": weekofyear(sale_date),
            "sale_date": sale_date,
            "month_str": calendar.format_month(sale_date),
        }
    )


def with_season(lines: DataFrame, scheme: str = "calendar") -> DataFrame:
    """Add a ``season`` column derived from each line's UTC month."""
    month = F.month(calendar.utc_date("invoice_date"))
    return lines.withColumn("season", calendar.season(month, scheme))


def with_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set ``processed_at`` to ``now``, defaulting to the current timestamp."""
    return df.withColumn(
        "processed_at", calendar.timestamp_literal(now) if now else current_timestamp()
    )


def with_double_money(lines: DataFrame) -> DataFrame:
    """Cast price and revenue to double, the monetary type used in exports and messages."""
    money_cols = [name for name in ("unit_price", "revenue") if name in lines.columns]
    return lines.withColumns({name: col(name).cast("double") for name in money_cols})
