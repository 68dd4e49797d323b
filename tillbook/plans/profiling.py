"""Data profiling and quality checks for the raw export and the invoice history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.money import line_revenue
from tillbook.functions.parsing import parse_number
from tillbook.operators import cleaning, profiling, quality
from tillbook.operators.lines import filter_sales
from tillbook.operators.quality import QualityRules
from tillbook.schemas import LINE_SCHEMAS
from tillbook.sources.tables import load, load_with_inferred_schema


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each raw export column that has any."""
    return profiling.null_profile(load(spark, data_dir, "raw_invoice_lines"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the raw export's parseable quantities and prices."""
    columns = {name: parse_number(col(name)) for name in ("quantity", "price")}
    return profiling.numeric_summary(
        load(spark, data_dir, "raw_invoice_lines"), columns
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines retained and dropped by the cleaning rules."""
    return cleaning.cleaning_audit(load(spark, data_dir, "raw_invoice_lines"))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quantity, price and revenue over all invoice lines, using approximate percentiles."""
    columns = {
        "quantity": col("quantity"),
        "unit_price": col("unit_price"),
        "revenue": line_revenue(),
    }
    return profiling.approx_numeric_summary(
        load(spark, data_dir, "invoice_lines"), columns
    )


def revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of revenue per sales line, capped at the 99th percentile."""
    return profiling.revenue_histogram(
        filter_sales(load(spark, data_dir, "invoice_lines")), bins
    )


def veracity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and non-positive quantities or prices in the invoice history."""
    return quality.validity_metrics(load(spark, data_dir, "invoice_lines"))


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = None,
    origin: str = "history",
    rules: QualityRules | None = None,
) -> DataFrame:
    """Run the five data quality checks on the stored lines, at ``as_of`` (default: now).

    Unless ``rules`` is provided, ``origin`` selects the expected schema:
    ``history``, ``export`` or ``topic``.
    """
    lines = load_with_inferred_schema(spark, data_dir, "invoice_lines")
    return quality.quality_report(
        lines, as_of, rules or QualityRules(schema=LINE_SCHEMAS[origin])
    )
