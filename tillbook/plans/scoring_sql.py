"""DuckDB reference queries for the scoring plans."""

from tillbook.plans.common_sql import ANSWERS, EXAMPLES, prediction_sql

_SCENARIOS_CTE = """
scenarios AS (
    SELECT scenario_id, month_no, day_of_week,
        IF(isfinite(unit_price) AND unit_price <> 0, unit_price, 3.75) AS price,
        IF(invoice_count <> 0, invoice_count, 5) AS invoices,
        CASE WHEN month_no IN (11, 12) THEN 'Peak Season' WHEN month_no IN (6, 7) THEN 'Slow Season'
            ELSE 'Normal' END AS season_tag
    FROM demand_scenarios
)"""

_SCENARIO_PREDICTION = prediction_sql(
    Year="2010",
    Month="month_no",
    WeekOfYear="4.0 * month_no",
    DayOfWeek="day_of_week",
    AvgUnitPrice="price",
    NumInvoices="invoices",
    UniqueCustomers="greatest(1, invoices - 1.0)",
    TotalRevenue="10 * price * invoices",
    StockCode_idx="50",
    Country_idx="0",
)


def _build_example_prediction_sql(revenue_expr: str) -> str:
    return prediction_sql(
        Year="year_no",
        Month="month_no",
        WeekOfYear="week_of_year",
        DayOfWeek="day_of_week",
        AvgUnitPrice="avg_unit_price",
        NumInvoices="num_invoices",
        UniqueCustomers="unique_customers",
        TotalRevenue=revenue_expr,
        StockCode_idx="stock_code_idx",
        Country_idx="country_idx",
    )


SCORE_REQUEST_BODIES = f"""
WITH {ANSWERS} SELECT request_id, item_no, status, predicted_quantity FROM answers"""

SCORE_SCENARIOS = f"""
WITH {_SCENARIOS_CTE}
SELECT scenario_id, price, invoices,
    CASE WHEN isfinite(raw) THEN greatest(raw, 0) END AS predicted_quantity, season_tag
FROM (SELECT *, {_SCENARIO_PREDICTION} AS raw FROM scenarios)"""

HEURISTIC_DEMAND = f"""
WITH {_SCENARIOS_CTE}
SELECT scenario_id, price, invoices,
    CAST(greatest(1, trunc(15 / greatest(price, 0.5) * invoices * CAST(
        CASE season_tag WHEN 'Peak Season' THEN 1.3 WHEN 'Slow Season' THEN 0.85 ELSE 1 END
    AS DOUBLE))) AS BIGINT) AS predicted_quantity,
    season_tag
FROM scenarios"""

MODEL_SANITY_CHECK = f"""
WITH {EXAMPLES},
predicted AS (
    SELECT {_build_example_prediction_sql("total_revenue")} AS given, {_build_example_prediction_sql("50")} AS low,
        {_build_example_prediction_sql("5000")} AS high
    FROM encoded
),
passes AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (isfinite(given) AND given >= 0) AS non_negative,
        count(*) FILTER (isfinite(low) AND isfinite(high) AND high > low) AS rises_with_revenue
    FROM predicted
)
SELECT check_name, rows_checked, rows_checked - n AS violations, n = rows_checked AS passed
FROM (UNPIVOT passes ON non_negative, rises_with_revenue INTO NAME check_name VALUE n)"""
