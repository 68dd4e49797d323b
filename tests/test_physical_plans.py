"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparing import jobs_started, get_physical_plan
from tillbook.operators.cleaning import clean_raw
from tillbook.operators.features import product_daily
from tillbook.operators.lines import filter_lines, with_calendar
from tillbook.operators.messages import sales_from_messages
from tillbook.plans.catalog import all_plans
from tillbook.sources.tables import load, write_table


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(all_plans()[name](spark, small_dir))


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "best_sellers",
        "customer_rfm",
        "dataset_kpis",
        "encode_labels",
        "error_by_country",
        "export_business_gauges",
        "latency_summary",
        "numeric_summary",
        "product_pareto",
        "residual_histogram",
        "revenue_histogram",
        "sales_heatmap_pivot",
    ],
)
def test_composite_queries_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan_of(name))


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("daily_trend")
    assert (
        "ReadSchema: struct<quantity:bigint,invoice_date:timestamp,unit_price:decimal"
        in plan
    )
    assert "GreaterThan(quantity,0), GreaterThan(unit_price,0.00)" in plan


def test_dashboard_filters_use_partition_pruning_and_predicate_pushdown(
    seven_lines, tmp_path
):
    partitioned_df = write_table(
        with_calendar(seven_lines), str(tmp_path), partition_by=["year_no"]
    )
    plan = get_physical_plan(filter_lines(partitioned_df, "UK", 2011))
    assert re.search(r"PartitionFilters: .*year_no#\d+ = 2011", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(country,UK\).*LessThan\(invoice_date", plan
    )


def test_chart_time_range_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sampled_at", plan_of("metric_series")
    )


@pytest.mark.parametrize(
    "name", ["country_products_by_revenue", "top_products_by_slice"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("heuristic_demand", 0), ("score_scenarios", 0), ("mean_latency", 2)],
)
def test_scan_and_shuffle_counts(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        1,
        shuffles,
    )


def test_features_on_skewed_table_use_one_scan_and_plan_lazily(
    spark, small_dir, tmp_path
):
    skewed_key = when(F.hash("invoice_no") % 3 == 0, "HOT").otherwise(col("stock_code"))
    skewed_df = load(spark, small_dir, "invoice_lines").withColumn(
        "stock_code", skewed_key
    )
    lines = write_table(
        skewed_df.repartition(12), str(tmp_path / "invoice_lines.parquet")
    )
    with jobs_started(spark) as jobs:
        get_physical_plan(product_daily(lines))
    plan = get_physical_plan(all_plans()["product_daily"](spark, str(tmp_path)))
    assert (jobs, count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        [],
        1,
        2,
    )
    assert re.search(r"hashpartitioning\(.*bucket", plan)


@pytest.mark.parametrize("name", ["product_daily", "feature_stats"])
def test_lines_are_never_partitioned_by_product_alone(plan_of, name):
    assert not re.search(r"hashpartitioning\(stock_code#\d+, \d", plan_of(name))


def test_row_level_processing_repartitions_only_inputs_with_few_splits(
    spark, small_dir, tmp_path
):
    for name in ("score_requests", "served_weights"):
        write_table(
            load(spark, small_dir, name).repartition(3),
            str(tmp_path / f"{name}.parquet"),
        )
    score_requests = all_plans()["score_request_bodies"]
    assert (
        count_operators(get_physical_plan(score_requests(spark, small_dir)), "Exchange")
        == 1
    )
    assert (
        count_operators(
            get_physical_plan(score_requests(spark, str(tmp_path))), "Exchange"
        )
        == 0
    )


def test_filters_do_not_reevaluate_parsing_expressions(spark, small_dir):
    cleaned_dfs = [
        sales_from_messages(load(spark, small_dir, "invoice_messages")),
        clean_raw(load(spark, small_dir, "raw_invoice_lines")),
    ]
    for df in cleaned_dfs:
        conditions = re.findall(r"^Condition : .*", get_physical_plan(df), re.MULTILINE)
        assert conditions and not re.search("from_json|RLIKE", "".join(conditions))
