"""Tests for daily product aggregates on synthetic lines: exact counts and shuffle behaviour."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, floor, unix_date, unix_seconds

from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    rows,
)
from tests.tables import LINES, make_dataframe, make_line, write_tables
from tillbook.jobs import reports
from tillbook.operators import features
from tillbook.operators.features import product_daily
from tillbook.plans.features import feature_batch_job
from tillbook.plans.features_sql import FEATURE_BATCH_JOB
from tillbook.sources.tables import load, write_table


def test_product_daily_counts_are_exact_without_pre_shuffle_aggregation(spark):
    # Invoices span days and customers, and both invoice and customer IDs may be null.
    invoices = [None, "", *map(str, range(39))]
    customers = [None, *range(12)]
    sales = [
        make_line(
            invoices[n % 41],
            code,
            "p",
            1,
            f"2011-01-0{n % 2 + 1}",
            "2",
            customers[n % 13],
            country,
        )
        for code, country, count in [("A", "UK", 300), ("A", None, 9), ("B", "UK", 1)]
        for n in range(count)
    ]
    lines = make_dataframe(spark, "invoice_lines", sales)
    daily_df = product_daily(lines)
    day = floor(unix_seconds("invoice_date") / 86_400).alias("day")
    expected = lines.groupBy("stock_code", "country", day).agg(
        F.sum("quantity"), countDistinct("invoice_no"), countDistinct("customer_id")
    )
    count_columns = ["daily_qty", "num_invoices", "unique_customers"]
    actual = daily_df.select(
        "stock_code", "country", unix_date("sale_date"), *count_columns
    )
    assert_rows_equal(actual, rows(expected))

    plan_tree = get_physical_plan(daily_df).split("\n\n")[0]
    before_first_shuffle = plan_tree.rpartition("Exchange")[2]
    assert "Generate" not in plan_tree and "Aggregate" not in before_first_shuffle


def test_aggregates_are_shuffled_by_product_without_sort_hash(seven_lines):
    shuffles = re.findall(
        r"\) Exchange\n.*\n.*", get_physical_plan(product_daily(seven_lines))
    )
    assert "hashpartitioning(stock_code" in shuffles[-1] and "_group" not in "".join(
        shuffles
    )


def test_sort_partition_count_scales_with_table_size(
    seven_lines, tmp_path, monkeypatch
):
    table_dir = tmp_path / "50% more lines"
    lines = write_table(seven_lines.coalesce(1), str(table_dir))
    expected = rows(product_daily(lines))
    size_bytes = sum(file.stat().st_size for file in table_dir.glob("*.parquet"))
    monkeypatch.setattr(features, "STORED_BYTES_PER_TASK", size_bytes / 16)
    daily_df = product_daily(lines)
    assert re.search(
        r"hashpartitioning\(sale_date#\d+, bucket#\d+, 16\)",
        get_physical_plan(daily_df),
    )
    assert_rows_equal(daily_df, expected)


def make_lines_for_codes(stock_codes) -> list[tuple]:
    return [
        make_line("I", code, "p", 1, "2011-01-01", "2", 7, "UK") for code in stock_codes
    ]


@pytest.fixture
def lag_plan(spark, tmp_path, monkeypatch):
    """Return a function that captures the job's lag feature plan for a multi-file input table."""

    def capture_plans(tables, *destination):
        return {name: get_physical_plan(df) for name, df in tables.items()}

    def get_lag_plan(sales):
        lines = make_dataframe(spark, "invoice_lines", sales).repartition(3)
        write_table(lines, str(tmp_path / "invoice_lines.parquet"))
        return feature_batch_job(spark, str(tmp_path))

    monkeypatch.setattr(reports, "write_tables", capture_plans)
    return get_lag_plan


def test_unskewed_series_lags_use_one_shuffle_and_one_sort(spark, lag_plan):
    original_conf = spark.conf.getAll
    plan = lag_plan(make_lines_for_codes(map(str, range(100))))
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|ObjectHashAggregate)$", plan, re.MULTILINE
    )
    assert operators == ["Exchange", "Sort"]
    assert spark.conf.getAll == original_conf


def test_skewed_series_is_partitioned_by_day_and_invoice_bucket(lag_plan):
    plan = lag_plan(make_lines_for_codes([*map(str, range(80)), *["HOT"] * 20]))
    assert re.search(r"hashpartitioning\(sale_date#\d+, bucket", plan)


def test_skewed_series_is_detected_by_row_share_or_row_count(spark, monkeypatch):
    sales = make_lines_for_codes([*map(str, range(77)), *["WARM"] * 3, *["HOT"] * 20])
    lines = make_dataframe(spark, "invoice_lines", sales)

    def get_skewed_products():
        return {
            row.stock_code
            for row in lines.filter(features.is_skewed_series(lines)).collect()
        }

    assert get_skewed_products() == {"HOT"}
    monkeypatch.setattr(features, "BUSY_SERIES_LINES", 2)
    assert get_skewed_products() == {"HOT", "WARM"}


@pytest.mark.parametrize(
    ("busy_above", "buckets"), [(0, 1), (2, 16), (2, 1 << 18), (1_000, 1)]
)
def test_lags_are_independent_of_skew_settings(
    spark, tmp_path, monkeypatch, busy_above, buckets
):
    # Any key may be null, invoices span days and customers, and every edge case line is duplicated.
    invoices = [None, "", "1", "2", "3"]
    customers = [None, 1, 2]
    edge_cases = [
        make_line(
            invoices[n % 5],
            code,
            None,
            n,
            f"2011-01-0{n % 8 + 1}",
            "2",
            customers[n % 3],
            country,
        )
        for code, country, count in [(None, None, 90), (None, "UK", 2), ("A", None, 90)]
        for n in range(count)
    ]
    data_dir = write_tables(tmp_path, invoice_lines=[*LINES, *edge_cases, *edge_cases])
    monkeypatch.setattr(features, "BUSY_SERIES_LINES", busy_above)
    monkeypatch.setattr(features, "SERIES_BUCKETS", buckets)
    assert_matches_sql(feature_batch_job(spark, data_dir), data_dir, FEATURE_BATCH_JOB)
