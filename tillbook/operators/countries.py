"""Sales aggregations by country. Names are matched exactly, so each spelling is a separate group.

The data is usually skewed towards one country. These operators partially aggregate before the
shuffle, and distinct counts shuffle by country and value, which spreads the hot key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, desc, rank

from tillbook.functions.money import mean_price, revenue_sum
from tillbook.functions.numbers import rounded_ratio
from tillbook.operators.lines import with_known_country
from tillbook.operators.ordering import top_k


def top_countries_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` non-null countries by revenue."""
    totals = (
        with_known_country(lines)
        .groupBy("country")
        .agg(revenue_sum(lines).alias("revenue"))
    )
    return top_k(totals, k, "revenue", ["country"])


def country_summary(lines: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` non-null countries by revenue, with invoiced line and customer counts."""
    totals = (
        with_known_country(lines)
        .groupBy("country")
        .agg(
            revenue_sum(lines).alias("revenue"),
            count("invoice_no").alias("transaction_count"),
            countDistinct("customer_id").alias("customer_count"),
        )
    )
    return top_k(totals, k, "revenue", ["country"])


def country_stats(lines: DataFrame) -> DataFrame:
    """Compute revenue, line count, customer count and mean price per country, including null."""
    return lines.groupBy("country").agg(
        revenue_sum(lines).alias("total_revenue"),
        count("*").alias("transaction_count"),
        countDistinct("customer_id").alias("unique_customers"),
        mean_price(lines).alias("avg_price"),
    )


def top_countries(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return rounded metrics for the top ``k`` countries by revenue, including the null country."""
    totals = country_stats(lines).select(
        "country",
        "transaction_count",
        F.round("total_revenue", 2).alias("total_revenue"),
        rounded_ratio("total_revenue", "transaction_count").alias("avg_revenue"),
        "unique_customers",
    )
    return top_k(totals, k, "total_revenue", ["country"])


def country_ranking(lines: DataFrame) -> DataFrame:
    """Compute totals per country and rank by rounded revenue. Average order value is per line."""
    revenue = revenue_sum(lines)
    totals = lines.groupBy("country").agg(
        F.round(revenue, 2).alias("revenue"),
        countDistinct("invoice_no").alias("invoice_count"),
        countDistinct("customer_id").alias("customer_count"),
        rounded_ratio(revenue, count("*")).alias("avg_order_value"),
        F.sum("quantity").alias("total_quantity"),
    )
    # The unpartitioned window is safe because its input has only one row per country.
    return totals.withColumn(
        "revenue_rank", rank().over(Window.orderBy(desc("revenue")))
    )
