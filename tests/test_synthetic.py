"""Tests for the invariants and distributions of scaled-up and synthetic tables."""

from collections import Counter, defaultdict
from datetime import date, time

import pandas as pd
import pytest

from tests.comparing import assert_rows_equal, to_naive_utc, rows, run_duckdb_sql
from tests.tables import LINES, make_dataframe
from tillbook.operators import synthetic
from tillbook.plans import storage


@pytest.mark.parametrize(
    ("target", "copies"), [(1, 1), (14, 2), (15, 3), (7 * 130, 130)]
)
def test_scale_up_uses_fewest_full_copies_to_reach_target(seven_lines, target, copies):
    totals_df = synthetic.copy_totals(synthetic.scale_up(seven_lines, target))
    counts_df = totals_df.select(
        "copy_no", "line_count", "total_quantity", "invoice_count"
    )
    assert_rows_equal(counts_df, [(copy_no, 7, 26, 6) for copy_no in range(copies)])


def test_copies_differ_from_source_only_in_timestamp_and_price(seven_lines):
    originals = {row[:2]: row for row in rows(seven_lines)}
    hour_offsets = set()
    for *copied, copy_no, revenue in rows(synthetic.scale_up(seven_lines, 700)):
        original = originals[tuple(copied[:2])]
        assert (*copied[:4], *copied[6:]) == (*original[:4], *original[6:])
        hour_offsets.add(
            (copied[4] - (original[4] + pd.DateOffset(months=copy_no)))
            / pd.Timedelta("1h")
        )
        assert 0.95 <= copied[5] / float(original[5]) <= 1.05
        assert revenue == copied[3] * copied[5]
    assert hour_offsets == set(range(24))


@pytest.mark.parametrize("make", [synthetic.scale_up, synthetic.synthesize_lines])
def test_output_depends_on_seed_but_not_partitioning(seven_lines, make):
    baseline = rows(make(seven_lines, 70, seed=1))
    assert_rows_equal(make(seven_lines.repartition(3), 70, seed=1), baseline)
    assert set(rows(make(seven_lines, 70, seed=2))) != set(baseline)


def test_copy_totals_match_written_table(spark, awkward_dir, tmp_path):
    totals_df = storage.scale_up_history(
        spark, awkward_dir, str(tmp_path), 70 * len(LINES)
    )
    sql = f"""
        SELECT copy_no, count(*), sum(quantity)::BIGINT, count(DISTINCT invoice_no),
            min(invoice_date), max(invoice_date), sum(revenue)
        FROM '{tmp_path}/lines/*.parquet' GROUP BY copy_no"""
    assert_rows_equal(totals_df, rows(run_duckdb_sql(awkward_dir, sql)))


def test_empty_input_returns_no_rows_or_raises_if_rows_requested(spark, empty_dir):
    assert storage.scale_up_history(spark, empty_dir).count() == 0
    assert storage.synthesize_invoice_lines(spark, empty_dir).count() == 0
    with pytest.raises(ValueError, match="to draw"):
        synthetic.synthesize_lines(make_dataframe(spark, "invoice_lines", []), 5)


def test_synthetic_lines_match_expected_ranges_and_source_distribution(
    spark, small_dir
):
    generated = to_naive_utc(
        storage.synthesize_invoice_lines(spark, small_dir)
    ).to_pandas()
    price_sql = "SELECT stock_code, avg(unit_price) FROM invoice_lines WHERE unit_price > 0 GROUP BY 1"
    avg_prices = generated.stock_code.map(
        dict(rows(run_duckdb_sql(small_dir, price_sql)))
    )
    source_countries = (
        run_duckdb_sql(small_dir, "SELECT country FROM invoice_lines")
        .to_pandas()
        .country
    )

    assert sorted(generated.line_no) == list(range(len(source_countries)))
    assert not generated.isna().any(axis=None)
    assert (generated.invoice_no == (generated.line_no // 5 + 1).astype(str)).all()
    headers = generated[
        ["invoice_no", "invoice_date", "customer_id", "country"]
    ].drop_duplicates()
    assert headers.invoice_no.is_unique
    assert generated.invoice_date.dt.date.between(
        date(2009, 12, 1), date(2011, 12, 9)
    ).all()
    assert generated.invoice_date.dt.time.between(time(7), time(20, 59)).all()
    assert (generated.invoice_date.dt.second == 0).all()
    assert generated.customer_id.between(12_000, 18_500).all()
    assert set(generated.quantity) == set(range(1, 13))
    assert generated.quantity.mean() == pytest.approx(6.5, abs=0.25)
    assert generated.unit_price.between(
        0.9 * avg_prices - 0.005, 1.1 * avg_prices + 0.005
    ).all()
    assert (
        generated.revenue == generated.quantity * generated.unit_price.round(2)
    ).all()
    country_shares = defaultdict(float, generated.country.value_counts(normalize=True))
    for country, weight in source_countries.value_counts(normalize=True).items():
        assert country_shares[country] == pytest.approx(weight, abs=0.07)


def test_products_are_sampled_uniformly_and_countries_by_weight(seven_lines):
    generated = rows(
        synthetic.synthesize_lines(seven_lines, 70_000).select("stock_code", "country")
    )
    product_counts, country_counts = (Counter(column) for column in zip(*generated))
    assert product_counts == pytest.approx(dict.fromkeys("ABCDE", 14_000), rel=0.05)
    expected_country_counts = {"UK": 40_000, "FR": 10_000, "DE": 10_000, "ES": 10_000}
    assert country_counts == pytest.approx(expected_country_counts, rel=0.1)
