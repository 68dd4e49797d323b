"""Tests that batch jobs write all output tables, are idempotent, and retry failed stages."""

from datetime import timedelta

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, rows
from tests.tables import payload, utc, write_tables
from tillbook.jobs import ingest, refresh, reports
from tillbook.operators.features import demand_features
from tillbook.operators.messages import encode_messages
from tillbook.plans import reports_sql
from tillbook.plans.catalog import all_plans
from tillbook.sources.tables import load
from tillbook.sources.topics import FolderTopic


def read_stored_tables(spark, folder) -> dict[str, list]:
    tables = {path.name: spark.read.parquet(str(path)) for path in folder.iterdir()}
    return {name: sorted(rows(df), key=repr) for name, df in tables.items()}


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (
            reports.run_batch_reports,
            {"country_ranking", "daily_moving_average", "monthly_growth"},
        ),
        (
            reports.refresh_summaries,
            {"daily", "country", "top_products", "heatmap", "monthly"},
        ),
        (
            reports.refresh_features,
            {"lag_features", "country_stats", "daily_trend", "monthly_trend"},
        ),
    ],
    ids=["reports", "summaries", "features"],
)
def test_job_is_idempotent(spark, seven_lines, tmp_path, job, names):
    job(seven_lines, str(tmp_path))
    first_run_tables = read_stored_tables(spark, tmp_path)
    job(seven_lines.limit(1), str(tmp_path))
    job(seven_lines, str(tmp_path))
    assert set(first_run_tables) == names
    assert read_stored_tables(spark, tmp_path) == first_run_tables


def test_batch_job_returns_run_metrics(seven_lines, tmp_path):
    metrics = reports.run_batch_reports(seven_lines, str(tmp_path))
    assert metrics.rows_read == 7 and metrics.seconds > 0
    expected_counts = {
        "country_ranking": 4,
        "daily_moving_average": 4,
        "monthly_growth": 3,
    }
    assert metrics.rows_written == expected_counts


def test_feature_job_writes_country_and_daily_reports(spark, small_dir, tmp_path):
    tables = reports.refresh_features(
        load(spark, small_dir, "invoice_lines"), str(tmp_path)
    )
    assert_matches_sql(tables["country_stats"], small_dir, reports_sql.COUNTRY_STATS)
    assert_matches_sql(tables["daily_trend"], small_dir, reports_sql.DAILY_TREND)


def test_topic_load_matches_direct_batch_output(spark, seven_lines, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(encode_messages(seven_lines))
    for _ in range(2):
        loaded_tables = ingest.load_topic(spark, topic, str(tmp_path / "lakehouse"))
    batch_tables = reports.refresh_summaries(seven_lines, str(tmp_path / "direct"))
    assert loaded_tables["lines"].count() == 7
    for name, df in {
        **batch_tables,
        "demand_features": demand_features(seven_lines),
    }.items():
        assert_rows_equal(loaded_tables[name], rows(df))


def test_topic_load_and_reports_handle_extreme_prices(spark, tmp_path):
    prices = {"2011-10": 1e-9, "2011-11": 1e30}
    sales = [
        payload(f"{month}-01 09:10:00", UnitPrice=price)
        for month, price in prices.items()
    ]
    messages = [
        (index, 0, utc("2012-01-01"), "A", text) for index, text in enumerate(sales)
    ]
    topic = FolderTopic(
        f"{write_tables(tmp_path, invoice_messages=messages)}/invoice_messages.parquet"
    )
    loaded_tables = ingest.load_topic(spark, topic, str(tmp_path / "out"))

    def collect_revenues(df) -> list[float]:
        [column] = [name for name in df.columns if name.endswith("revenue")]
        return sorted(amount for (amount,) in rows(df.select(column)))

    expected_per_sale = dict.fromkeys(
        ["lines", "demand_features", "daily", "heatmap", "monthly"], [2e-9, 2e30]
    )
    expected_totals = dict.fromkeys(["country", "top_products"], [2e30])
    assert {
        name: collect_revenues(df) for name, df in loaded_tables.items()
    } == expected_per_sale | expected_totals

    expected = {
        "dataset_kpis": ("total_revenue", 2e30),
        "approx_slice_kpis": ("revenue", 2e30),
        "top_products_by_slice": ("revenue", 2e30),
        "product_pareto": ("cumulative_pct", 100),
        "top_countries": ("avg_revenue", 1e30),
        "feature_stats": ("avg_daily_revenue", 1e30),
        "latest_daily_trend": ("moving_avg_7day", 1e30),
        "monthly_growth": ("growth_pct", 1e41),
    }
    for name, (column, expected_max) in expected.items():
        report = all_plans()[name](spark, str(tmp_path / "out")).toPandas()
        assert report[column].max() == pytest.approx(expected_max), name


def refresh_with_failures(lines, folder, monkeypatch, num_failures: int):
    errors = iter([OSError("store is away")] * num_failures)

    def flaky_demand_features(lines):
        if error := next(errors, None):
            raise error
        return demand_features(lines)

    monkeypatch.setattr(refresh, "demand_features", flaky_demand_features)
    return refresh.run_refresh(lines, str(folder), retry_delay=timedelta(0))


def test_refresh_retries_failed_stage(seven_lines, tmp_path, monkeypatch):
    assert (
        refresh_with_failures(seven_lines, tmp_path, monkeypatch, 1)
        .first()
        .example_count
        == 6
    )


def test_refresh_aborts_after_second_failure(seven_lines, tmp_path, monkeypatch):
    with pytest.raises(OSError, match="store is away"):
        refresh_with_failures(seven_lines, tmp_path, monkeypatch, 2)
    assert not (tmp_path / "run_summary").exists()
