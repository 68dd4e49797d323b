"""Ad hoc sales queries: predefined queries, user-supplied SQL and natural-language questions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import periods, products, timeline
from tillbook.operators.adhoc import MAX_ROWS, run_sql
from tillbook.operators.lines import filter_sales
from tillbook.operators.questions import answer_question, register_sales_view
from tillbook.sources.tables import load


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per month."""
    return periods.order_value_by_month(load(spark, data_dir, "invoice_lines"))


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the most invoice lines."""
    return timeline.busiest_hour(
        timeline.hourly_totals(load(spark, data_dir, "invoice_lines"))
    )


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per year."""
    return timeline.revenue_by_year(
        timeline.hourly_totals(load(spark, data_dir, "invoice_lines"))
    )


def products_sold_in_month(
    spark: SparkSession, data_dir: str, month: int = 12
) -> DataFrame:
    """Return sales totals per product for a calendar month, across all years."""
    sales = filter_sales(load(spark, data_dir, "invoice_lines"))
    return products.products_sold_in_month(sales, month)


def adhoc_sql_question(
    spark: SparkSession,
    data_dir: str,
    sql: str = "SELECT * FROM sales",
    parameters: Mapping[str, Any] | None = None,
    max_rows: int | None = MAX_ROWS,
) -> DataFrame:
    """Run read-only SQL against the ``sales`` view, returning at most ``max_rows`` rows."""
    register_sales_view(load(spark, data_dir, "invoice_lines"))
    return run_sql(spark, sql, parameters, max_rows)


def natural_language_question(
    spark: SparkSession,
    data_dir: str,
    question: str = "What is the total revenue for each country?",
    language_model: Callable[[str], str] | None = None,
) -> DataFrame:
    """Answer a natural-language question with a single read-only query, limited to 20 rows."""
    return answer_question(
        load(spark, data_dir, "invoice_lines"), question, language_model
    )
