"""Sales by product. Unless stated otherwise, products are keyed by stock code and description."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    countDistinct,
    desc,
    row_number,
    struct,
    when,
)

from tillbook.functions.calendar import utc_date
from tillbook.functions.money import as_subtotal, revenue_sum
from tillbook.functions.numbers import rounded_percent
from tillbook.operators.ordering import ranking_order, top_groups, top_k

PRODUCT_KEYS = ("stock_code", "description")


def product_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return quantity and revenue per product, optionally grouped by additional columns."""
    return lines.groupBy(*group_cols, *PRODUCT_KEYS).agg(
        F.sum("quantity").alias("total_quantity"), revenue_sum(lines).alias("revenue")
    )


def top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by revenue, excluding those with a null description."""
    with_description = lines.filter(col("description").isNotNull())
    return top_k(product_totals(with_description), k, "revenue", PRODUCT_KEYS)


def best_sellers(lines: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` products by quantity, with their revenue and distinct buyer count."""
    measures = {
        "total_quantity": F.sum("quantity"),
        "total_revenue": F.round(revenue_sum(lines), 2),
        "buyer_count": countDistinct("customer_id"),
    }
    return top_groups(lines, PRODUCT_KEYS, measures, k, by="total_quantity")


def country_products_by_revenue(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's top ``k`` products by revenue, including ties."""
    return _top_products_by_country(lines, "revenue", k).withColumnRenamed(
        "revenue", "product_revenue"
    )


def country_products_by_quantity(
    lines: DataFrame, k: int = 3, max_rows: int = 30
) -> DataFrame:
    """Return each country's top ``k`` by quantity, sorted by country and capped at ``max_rows``."""
    sort_cols = [
        asc_nulls_last(name) for name in ("country", "product_rank", *PRODUCT_KEYS)
    ]
    return (
        _top_products_by_country(lines, "total_quantity", k)
        .orderBy(*sort_cols)
        .limit(max_rows)
    )


def product_pareto(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by revenue with their cumulative percentage of total revenue.

    Tied products get the same percentage, which includes tied products outside the top ``k``.
    """
    products = product_totals(lines).drop("total_quantity")
    top_df = top_k(products, k, "revenue", PRODUCT_KEYS)
    revenue = as_subtotal(col("revenue"), lines)
    cutoff = top_df.agg(F.min(revenue)).scalar()
    sums = struct(
        F.sum(revenue).alias("all"),
        F.sum(when(revenue >= cutoff, revenue)).alias("to_lowest"),
    )

    # These unpartitioned windows run over the top k rows only.
    running_total = F.sum(revenue).over(Window.orderBy(desc("revenue")))
    rank = row_number().over(Window.orderBy(*ranking_order("revenue", PRODUCT_KEYS)))
    cumulative = when(revenue == col("lowest"), col("sums.to_lowest")).otherwise(
        running_total
    )
    return top_df.withColumns(
        {"lowest": cutoff, "sums": products.agg(sums).scalar()}
    ).select(
        rank.alias("product_rank"),
        *PRODUCT_KEYS,
        F.round("revenue", 2).alias("revenue"),
        rounded_percent(cumulative, "sums.all").alias("cumulative_pct"),
    )


def products_sold_in_month(lines: DataFrame, month: int) -> DataFrame:
    """Return quantity, revenue and line count per stock code for ``month``, across all years."""
    month_lines = lines.filter(F.month(utc_date("invoice_date")) == month)
    return month_lines.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_quantity"),
        F.round(revenue_sum(lines), 2).alias("revenue"),
        count("*").alias("line_count"),
    )


def _top_products_by_country(lines: DataFrame, measure: str, k: int) -> DataFrame:
    # Filtering the rank on a literal lets each task shuffle only its local top k per country.
    rank = F.rank().over(Window.partitionBy("country").orderBy(desc(measure)))
    return (
        product_totals(lines, "country")
        .select("country", *PRODUCT_KEYS, measure, rank.alias("product_rank"))
        .filter(col("product_rank") <= k)
    )
