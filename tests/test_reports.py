"""Tests for reports, profiling and data quality checks against hand-calculated values."""

import json
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal, rows, run_duckdb_sql
from tests.tables import make_dataframe, make_line
from tillbook.operators import (
    countries,
    dashboard,
    features,
    periods,
    products,
    profiling,
    quality,
    timeline,
)
from tillbook.operators.lines import filter_lines
from tillbook.plans import dashboard as dashboard_plans
from tillbook.plans import (
    dashboard_sql,
    evaluation_sql,
    features_sql,
    reports,
    reports_sql,
)
from tillbook.plans import profiling as profiling_plans


def test_dataset_kpis(seven_lines):
    date_range = datetime(2010, 12, 30, 9, 10), datetime(2011, 3, 1, 8, 20)
    assert_rows_equal(
        dashboard.dataset_kpis(seven_lines),
        [(*date_range, 7, 120.0, 6, 5, 4, 4, 20.0, "UK")],
    )


def test_tied_countries_share_a_rank_and_leave_a_gap(seven_lines):
    expected = [
        ("UK", 70.0, 3, 2, 17.5, 10, 1),
        ("DE", 20.0, 1, 1, 20.0, 5, 2),
        ("FR", 20.0, 1, 1, 20.0, 10, 2),
        ("ES", 10.0, 1, 0, 10.0, 1, 4),
    ]
    assert_rows_equal(countries.country_ranking(seven_lines), expected)


def test_moving_average_uses_trading_days(seven_lines):
    expected = [
        (date(2010, 12, 30), 40.0, 40.0, 40.0),
        (date(2011, 1, 2), 30.0, 35.0, 70.0),
        (date(2011, 1, 4), 20.0, 30.0, 90.0),
        (date(2011, 3, 1), 30.0, 30.0, 120.0),
    ]
    assert_rows_equal(
        timeline.daily_trend(timeline.hourly_totals(seven_lines)), expected
    )


def test_monthly_growth_skips_empty_months(seven_lines):
    growth_df = periods.monthly_growth(seven_lines).select("month_str", "growth_pct")
    assert_rows_equal(
        growth_df, [("2010-12", None), ("2011-01", 25.0), ("2011-03", -40.0)]
    )


def test_pareto_share_includes_ties_outside_top_k(seven_lines):
    expected = [(1, "A", "alpha", 50.0, 41.67), (2, "B", "beta", 20.0, 91.67)]
    assert rows(products.product_pareto(seven_lines, k=2)) == expected


def test_lag_features_are_zero_on_first_day(seven_lines):
    lagged_df = features.lag_features(features.daily_units(seven_lines)).filter(
        "stock_code = 'A'"
    )
    actual_df = lagged_df.select(
        "daily_qty", "prev_day_qty", "qty_change", "avg_7day_qty"
    )
    assert_rows_equal(actual_df, [(6, 0, 0, 6.0), (3, 6, -3, 4.5)])


def test_top_k_results_are_sorted(seven_lines):
    assert [row[0] for row in rows(countries.top_countries(seven_lines, 3))] == [
        "UK",
        "DE",
        "FR",
    ]
    assert [row[0] for row in rows(products.best_sellers(seven_lines, 4))] == [
        "C",
        "A",
        "D",
        "B",
    ]


@pytest.mark.parametrize(
    ("report", "keys", "descending"),
    [
        (reports.country_stats, ["total_revenue"], True),
        (reports.weekday_revenue, ["total_revenue"], True),
        (reports.seasonal_demand, ["total_revenue"], True),
        (reports.hourly_pattern, ["hour_no"], False),
        (reports.monthly_trend, ["year_no", "month_no"], False),
        (reports.latest_daily_trend, ["sale_date"], True),
    ],
)
def test_reports_are_sorted_by_expected_keys(
    spark, small_dir, report, keys, descending
):
    actual = [[row[key] for key in keys] for row in report(spark, small_dir).collect()]
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize(
    ("country", "year", "line_count"),
    [
        (None, None, 7),
        ("UK", None, 4),
        (None, 2011, 4),
        ("UK", 2011, 1),
        ("uk", None, 0),
    ],
)
def test_filter_lines_by_country_and_year(seven_lines, country, year, line_count):
    assert filter_lines(seven_lines, country, year).count() == line_count


@pytest.mark.parametrize(
    ("metric", "cell"), [("revenue", 40), ("quantity", 7), ("lines", 3)]
)
def test_heatmap_metrics(seven_lines, metric, cell):
    pivot_df = timeline.sales_heatmap_pivot(timeline.hourly_totals(seven_lines), metric)
    assert rows(pivot_df.filter("day_name = 'Thursday'").select("h08", "h09")) == [
        (0, cell)
    ]


def test_heatmap_rejects_unknown_metric(seven_lines):
    with pytest.raises(ValueError, match="revenue, quantity, lines"):
        timeline.sales_heatmap(timeline.hourly_totals(seven_lines), "profit")


def test_histogram_clips_outliers_to_cap_when_range_is_widened(spark):
    typical = make_line("1", "A", "a", 1, "2011-01-01", "2.00", 1, "UK")
    outlier = make_line("2", "A", "a", 500, "2011-01-01", "2.00", 1, "UK")
    bins_df = profiling.revenue_histogram(
        make_dataframe(spark, "invoice_lines", [typical] * 200 + [outlier])
    )
    assert_rows_equal(bins_df.filter("line_count > 0"), [(26, 2.0, 2.02, 201)])


def get_failed_checks(lines_df, as_of="2011-03-02 08:20:00") -> set[str]:
    report = quality.quality_report(
        lines_df, as_of, quality.QualityRules(6, 7)
    ).collect()
    failed = {check.check_name for check in report if not check.passed}
    assert {check.quality_score for check in report} == {(5 - len(failed)) / 5}
    return failed


def test_quality_checks_pass_at_thresholds_and_fail_beyond(seven_lines):
    assert get_failed_checks(seven_lines.withColumn("extra", lit(1))) == set()
    assert get_failed_checks(seven_lines, "2011-03-02 08:20:01") == {"data_freshness"}
    assert get_failed_checks(seven_lines, None) == {"data_freshness"}
    filtered_df = seven_lines.filter("stock_code <> 'B'")
    assert get_failed_checks(filtered_df) == {"record_count_check", "minimum_records"}


def test_invalid_schema_fails_checks_without_raising(seven_lines):
    string_date_df = seven_lines.withColumn("invoice_date", lit("soon"))
    assert get_failed_checks(string_date_df) == {"schema_validation", "data_freshness"}
    assert get_failed_checks(seven_lines.drop("quantity")) == {
        "schema_validation",
        "null_check",
    }


def test_approx_percentiles_are_within_rank_error_tolerance(spark, medium_dir):
    sql = "SELECT quantity, unit_price, quantity * unit_price AS revenue FROM invoice_lines"
    source_table = run_duckdb_sql(medium_dir, sql)
    summary = profiling_plans.approx_numeric_summary(spark, medium_dir).collect()
    assert [row.column_name for row in summary] == source_table.column_names
    for row in summary:
        values = np.array(source_table[row.column_name].to_pylist(), dtype=float)
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        actual = (
            row.value_count,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        )
        assert actual == pytest.approx(expected)
        for quantile, estimate in {
            0.25: row.p25,
            0.5: row.p50,
            0.75: row.p75,
            0.99: row.p99,
        }.items():
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


def test_approx_summary_of_empty_input_has_zero_counts(spark, empty_dir):
    summary_df = profiling_plans.approx_numeric_summary(spark, empty_dir).drop(
        "column_name"
    )
    assert rows(summary_df) == [(0, *[None] * 8)] * 3


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_slice_kpis_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {
        row[:2]: row[2:]
        for row in rows(run_duckdb_sql(data_dir, dashboard_sql.EXACT_KPIS_BY_SLICE))
    }
    actual = rows(dashboard_plans.approx_slice_kpis(spark, data_dir))
    assert len(actual) == len(expected)
    for row in actual:
        assert row[2:4] == pytest.approx(expected[row[:2]][:2])
        for estimate, count in zip(row[4:], expected[row[:2]][2:]):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)


def test_report_suite_contains_all_thirteen_reports(spark, small_dir):
    suite = rows(reports.sql_report_suite(spark, small_dir))
    statements = vars(reports_sql) | vars(evaluation_sql) | vars(features_sql)
    names = {name for name, _ in suite}
    assert len(names) == 13
    for name in names:
        actual = [json.loads(row_json) for report, row_json in suite if report == name]
        expected = run_duckdb_sql(small_dir, statements[name.upper()]).to_pylist()
        assert sorted(map(json.dumps, actual)) == sorted(
            json.dumps(r, default=str) for r in expected
        )
