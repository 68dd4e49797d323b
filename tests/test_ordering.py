"""Tests for distributed ranking, quantiles, histograms and grouping against brute-force results."""

import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal, rows
from tests.tables import EDGE_CASE_TEXTS
from tillbook.modelling.examples import LabelEncodings
from tillbook.operators.distributions import exact_quantiles, histograms
from tillbook.operators.grouping import totals_by_bucket
from tillbook.operators.ordering import NUM_BLOCKS, row_at, with_offsets


@pytest.mark.parametrize("blocks", [1, 2, 7, 64, NUM_BLOCKS])
def test_offsets_are_independent_of_block_count(spark, blocks):
    rng = random.Random(blocks)
    teams = ["a", "a", "b", None]
    data = [(rng.choice(teams), rng.randint(-40, 40), n % 5 + 1) for n in range(300)]
    expected = [
        (
            *row,
            sum(
                weight
                for group, value, weight in data
                if group == row[0] and value < row[1]
            ),
            sum(weight for group, _, weight in data if group == row[0]),
        )
        for row in data
    ]
    df = spark.createDataFrame(data, "team string, value int, weight long")
    assert_rows_equal(
        with_offsets(df, ["value"], ["team"], "weight", blocks=blocks), expected
    )


def test_labels_are_encoded_in_code_point_order(spark, tmp_path):
    labels = [*EDGE_CASE_TEXTS, *map(str, range(2 * NUM_BLOCKS))]
    df = spark.createDataFrame(
        [(label,) for label in [*labels, *labels, None]], "label string"
    )
    expected = [(label, index) for index, label in enumerate(sorted(labels))]
    examples = df.selectExpr("label AS stock_code", "substr(label, 1, 1) AS country")
    encodings = LabelEncodings.fit(examples, str(tmp_path)).tables
    assert_rows_equal(encodings["stock_code"], expected)
    assert_rows_equal(
        encodings["country"],
        zip(sorted({label[:1] for label in labels}), range(NUM_BLOCKS)),
    )


@pytest.mark.parametrize("position", [0, 7, 8, 57, 99, 100])
def test_row_at_returns_row_at_sorted_position(spark, position):
    df = spark.range(100).select(
        (col("id") % 9).alias("major"), (-col("id")).alias("minor")
    )
    sorted_rows = [*sorted(rows(df)), None]
    assert row_at(df, ["major", "minor"], position, blocks=8) == sorted_rows[position]


def test_quantiles_match_numpy_with_skew_and_more_values_than_blocks(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": [*rng.lognormal(size=3 * NUM_BLOCKS).tolist(), *[1.0] * 6000],
        "single": [4.0],
    }
    probabilities = {"low": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1}
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(data, "name string, value double")
    expected = [
        (name, *np.quantile(values, [*probabilities.values()]))
        for name, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(df, "value", probabilities, ["name"]), expected)


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    values = [(Decimal(tenths) / 10,) for tenths in range(1, 9)]
    df = spark.createDataFrame(values, "x decimal(10,2)")
    histogram_df = histograms(df, {"x": (Decimal("0.1"), Decimal("0.7"))}, bins=6)
    assert_rows_equal(
        histogram_df.select("bin_no", "row_count"),
        enumerate([1, 1, 1, 1, 1, 3], start=1),
    )


def test_histogram_expands_zero_width_range(spark):
    histogram_df = histograms(
        spark.range(3).select(lit(2.0).alias("x")), {"x": (2.0, 2.0)}, bins=2
    )
    assert_rows_equal(histogram_df, [("x", 1, 1.5, 2.0, 0), ("x", 2, 2.0, 2.5, 3)])


@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_distinct_counts_are_additive_for_any_bucket_count(spark, buckets):
    data = [
        (None if n % 3 == 0 else n % 500, n % 97 or None, str(n % 41), n)
        for n in range(3000)
    ]
    rows_by_key = defaultdict(list)
    for key, *values in data:
        rows_by_key[key].append(values)
    df = spark.createDataFrame(data, "key int, number int, name string, amount int")
    measures = [F.sum("amount").alias("amount")]
    distinct_columns = {"numbers": "number", "names": "name"}
    bucket_totals = totals_by_bucket(df, ["key"], measures, distinct_columns, buckets)
    expected = [
        (key, sum(amounts), len(set(numbers) - {None}), len(set(names)))
        for key, (numbers, names, amounts) in (
            (key, zip(*group)) for key, group in rows_by_key.items()
        )
    ]
    assert_rows_equal(
        bucket_totals.groupBy("key").sum("amount", *distinct_columns), expected
    )
    assert bucket_totals.filter("key is null").count() >= min(buckets, 100)
