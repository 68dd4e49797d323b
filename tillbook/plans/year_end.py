"""2011 year-end review: five generic plans with a fixed reporting period and home market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import dashboard, profiling, questions, training

YEAR = 2011
CLOSE = f"{YEAR + 1}-01-01 00:00:00"
HOME_COUNTRY = "Veldmark"

# Compute the average at a higher decimal scale so that it is only rounded once, for display.
COUNTRY_REVENUE_BY_MONTH = """
    SELECT month_str, sum(revenue) AS revenue,
           avg(CAST(revenue AS DECIMAL(28, 10))) AS avg_revenue, count(*) AS line_count
    FROM sales
    WHERE country = :country
    GROUP BY month_str
    ORDER BY month_str DESC
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks as of year end."""
    return profiling.quality_report(spark, data_dir, as_of=CLOSE)


def scheduled_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh, evaluating data freshness as of year end."""
    return training.scheduled_refresh_run(spark, data_dir, as_of=CLOSE)


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's KPIs for the home market."""
    return dashboard.slice_kpis(spark, data_dir, HOME_COUNTRY, YEAR)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five dashboard panels, filtered to the year and home market."""
    return dashboard.dashboard_refresh(spark, data_dir, HOME_COUNTRY, YEAR)


def adhoc_sql_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home market's monthly revenue for the most recent months."""
    parameters = {"country": HOME_COUNTRY}
    return questions.adhoc_sql_question(
        spark, data_dir, COUNTRY_REVENUE_BY_MONTH, parameters
    )
