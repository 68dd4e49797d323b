"""Sales dashboard datasets: KPIs, filter options and chart panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
    year,
)

from tillbook.functions.calendar import format_hour, utc_date
from tillbook.functions.money import as_subtotal, revenue_sum
from tillbook.functions.sketches import distinct_sketch
from tillbook.operators import timeline
from tillbook.operators.combine import stack
from tillbook.operators.countries import top_countries_by_revenue
from tillbook.operators.ordering import ranking_order
from tillbook.operators.products import PRODUCT_KEYS, product_totals, top_products
from tillbook.sources.workspace import materialize

NO_COUNTRY = "N/A"
FILTER_OPTION_SCHEMA = "struct<filter_name: string, option_text: string, year: int>"

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SLICE_SKETCH_BITS = 14


def dataset_kpis(lines: DataFrame) -> DataFrame:
    """Return a single row of dataset-level KPIs. Average order value is per invoice.

    Each distinct count is a subquery that scans only its own column. Combining them in one
    aggregation would make Spark expand every row once per distinct count.
    """

    def count_distinct(col_name: str) -> Column:
        return lines.select(col_name).distinct().agg(count(col_name)).scalar()

    country_totals = lines.groupBy("country").agg(
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
        count("*").alias("line_count"),
        as_subtotal(revenue_sum(lines), lines).alias("revenue"),
    )
    sort_key = when(col("country").isNotNull(), struct(-col("revenue"), "country"))
    totals = country_totals.agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        coalesce(F.sum("revenue").cast("double"), lit(0.0)).alias("total_revenue"),
        count("country").alias("country_count"),
        coalesce(min_by("country", sort_key), lit(NO_COUNTRY)).alias("top_country"),
    )
    invoice_count = count_distinct("invoice_no")
    return totals.select(
        "first_sale",
        "last_sale",
        "line_count",
        "total_revenue",
        invoice_count.alias("invoice_count"),
        count_distinct("stock_code").alias("product_count"),
        count_distinct("customer_id").alias("customer_count"),
        "country_count",
        (col("total_revenue") / greatest(invoice_count, lit(1))).alias(
            "avg_order_value"
        ),
        "top_country",
    )


def filter_domains(lines: DataFrame) -> DataFrame:
    """Return the country and year filter options, numbered from 1 in ascending order per filter."""
    country_years = _with_year(lines).select("country", "year_no").distinct()
    option_structs = array(
        struct(lit("country"), col("country"), lit(None)).cast(FILTER_OPTION_SCHEMA),
        struct(lit("year"), col("year_no"), col("year_no")).cast(FILTER_OPTION_SCHEMA),
    )
    options = (
        country_years.select(inline(option_structs))
        .dropna(subset="option_text")
        .distinct()
    )
    position = row_number().over(
        Window.partitionBy("filter_name").orderBy("year", "option_text")
    )
    return options.select("filter_name", "option_text", position.alias("sort_position"))


def exploration_charts(lines: DataFrame) -> DataFrame:
    """Build the exploratory series: top countries by revenue, daily line counts and hourly revenue."""
    hourly = materialize(timeline.hourly_totals(lines), "hours")
    charts = {
        "top_countries": _to_chart_series(
            top_countries_by_revenue(lines, 10), col("country"), "revenue"
        ),
        "daily_lines": _to_chart_series(
            timeline.daily_line_counts(hourly), col("sale_date"), "line_count"
        ),
        "hourly_revenue": _to_chart_series(
            timeline.hourly_revenue(hourly), format_hour("hour_no"), "revenue"
        ),
    }
    return stack(charts, "chart").select("chart", "label", "amount")


def dashboard_panels(lines: DataFrame, heatmap_metric: str = "revenue") -> DataFrame:
    """Build the trend, country, product, monthly and heatmap panels for a slice of lines."""
    hourly = materialize(timeline.hourly_totals(lines), "hours")
    trend = timeline.daily_trend(hourly)
    monthly = timeline.monthly_summary(hourly)
    products = top_products(lines, 10)
    heatmap = timeline.sales_heatmap(hourly, heatmap_metric)
    panels = {
        "trend": _to_chart_series(
            trend, col("sale_date"), "daily_revenue", second_amount="ma_7day"
        ),
        "countries": _to_chart_series(
            top_countries_by_revenue(lines, 15), col("country"), "revenue"
        ),
        "products": _to_chart_series(
            products, col("stock_code"), "revenue", col("description")
        ),
        "monthly": _to_chart_series(
            monthly, col("month_str"), "revenue", second_amount="total_quantity"
        ),
        "heatmap": _to_chart_series(
            heatmap, col("day_name"), "amount", format_hour("hour_no")
        ),
    }
    return stack(panels, "panel")


def top_products_by_slice(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue for each combination of country and year filters.

    Lines without a description are excluded. A null country or year means that filter is unset.
    """
    described_lines = _with_year(lines).filter(col("description").isNotNull())
    revenue = F.sum(as_subtotal(col("revenue"), lines)).cast("double").alias("revenue")
    slices = _roll_up(
        product_totals(described_lines, "country", "year_no"), PRODUCT_KEYS, [revenue]
    )
    slice_window = Window.partitionBy("country", "year_no").orderBy(
        *ranking_order("revenue", PRODUCT_KEYS)
    )
    rank = row_number().over(slice_window).alias("product_rank")
    ranked = slices.select("country", "year_no", rank, *PRODUCT_KEYS, "revenue")
    return ranked.filter(col("product_rank") <= k)


def approx_slice_kpis(lines: DataFrame) -> DataFrame:
    """Compute KPIs for each combination of country and year filters in a single pass.

    Line counts and revenue are exact; distinct counts are estimated from merged HyperLogLog
    sketches. A null country or year means that filter is unset.
    """
    distinct_cols = {
        "approx_invoices": "invoice_no",
        "approx_customers": "customer_id",
        "approx_products": "stock_code",
    }
    subtotals = (
        _with_year(lines)
        .groupBy("country", "year_no")
        .agg(
            count("*").alias("line_count"),
            as_subtotal(revenue_sum(lines), lines).alias("revenue"),
            *[
                distinct_sketch(col(name), SLICE_SKETCH_BITS).alias(name)
                for name in distinct_cols.values()
            ],
        )
    )
    measures = [
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").cast("double").alias("revenue"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(alias)
            for alias, name in distinct_cols.items()
        ],
    ]
    return _roll_up(subtotals, (), measures)


def _with_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("year_no", year(utc_date("invoice_date")))


def _roll_up(
    subtotals: DataFrame, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate subtotals over all four grouping sets of country and year.

    Rows with a null country contribute only to slices with no country filter.
    """
    grouping_sets = [["country", "year_no"], ["country"], ["year_no"], []]
    is_valid_slice = col("country").isNotNull() | (grouping("country") == 1)
    return (
        subtotals.groupingSets(
            [[*dims, *keys] for dims in grouping_sets], "country", "year_no", *keys
        )
        .agg(*measures, is_valid_slice.alias("offered"))
        .filter("offered")
        .drop("offered")
    )


def _to_chart_series(
    df: DataFrame,
    label: Column,
    amount: str,
    sub_label: Column | None = None,
    second_amount: str | None = None,
) -> DataFrame:
    """Project a DataFrame to the common chart schema: up to two labels and two amounts."""
    second_amount_col = col(second_amount) if second_amount else lit(None)
    return df.select(
        label.cast("string").alias("label"),
        lit(sub_label).cast("string").alias("sub_label"),
        col(amount).cast("double").alias("amount"),
        second_amount_col.cast("double").alias("second_amount"),
    )
