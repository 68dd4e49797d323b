"""Tests for linear fits against NumPy, tree model holdout accuracy, and train/test splits."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, rows, run_duckdb_sql
from tests.tables import make_dataframe, make_line
from tillbook.jobs import training
from tillbook.modelling import evaluation, models
from tillbook.modelling.examples import (
    CALENDAR_ORDER,
    FEATURES,
    KEYS,
    TARGET,
    time_split,
)
from tillbook.operators.features import demand_features, demand_targets
from tillbook.plans import features as feature_plans
from tillbook.plans import features_sql
from tillbook.sources.tables import load
from tillbook.sources.workspace import resolve_shared_dir

FEATURE_COLUMNS = list(FEATURES.values())

# Small ensembles for testing how the training jobs handle their models.
SMALL_FOREST = training.RANDOM_FOREST.variant(numTrees=10)
SMALL_BOOSTING = training.GRADIENT_BOOSTING.variant(maxIter=6)
SMALL_CANDIDATES = (training.LINEAR_REGRESSION, SMALL_FOREST, SMALL_BOOSTING)


@pytest.fixture(scope="module")
def examples(small_dir) -> pd.DataFrame:
    pdf = run_duckdb_sql(small_dir, features_sql.ENCODED_EXAMPLES).to_pandas()
    return pdf.sort_values(list(CALENDAR_ORDER), ignore_index=True)


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return feature_plans.demand_features(spark, small_dir)


@pytest.fixture(scope="module")
def halves(examples) -> tuple[pd.DataFrame, pd.DataFrame]:
    split_index = len(examples) * 4 // 5
    return examples[:split_index], examples[split_index:]


@pytest.fixture(scope="module")
def baseline_mae(halves) -> float:
    train, test = halves
    return (test[TARGET] - train[TARGET].mean()).abs().mean()


def predict_least_squares(
    train, test, columns=FEATURE_COLUMNS, target=TARGET
) -> np.ndarray:
    """Return test predictions from an exact least squares fit. Constant features get weight 0."""
    feature_means = train[columns].mean()
    target_mean = train[target].mean()
    weights = np.linalg.lstsq(
        train[columns] - feature_means, train[target] - target_mean
    )[0]
    return ((test[columns] - feature_means) @ weights + target_mean).to_numpy()


def compute_regression_metrics(
    actual: pd.Series, predicted
) -> tuple[float, float, float]:
    """Return RMSE, MAE and R-squared."""
    residual = actual.to_numpy() - predicted
    mse = np.mean(residual**2)
    return np.sqrt(mse), np.abs(residual).mean(), 1 - mse / actual.var(ddof=0)


def test_fit_linear_handles_constant_and_collinear_features(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"year": 2010.0, "a": rng.integers(1, 9, 300), "c": rng.normal(size=300)}
    )
    pdf = pdf.assign(b=pdf.a, y=3 * pdf.a - pdf.c + rng.normal(size=300))
    df = spark.createDataFrame(pdf)
    feature_names = ["year", "a", "b", "c"]
    feature_exprs = {name: col(name) for name in feature_names}
    model = models.fit_linear(models.assemble_features(df, feature_exprs, "y"))
    predicted = model.predict(df, feature_exprs, "fit").toPandas().fit
    assert predicted.to_numpy() == pytest.approx(
        predict_least_squares(pdf, pdf, feature_names, "y"), abs=1e-5
    )


def test_null_features_are_dropped_or_filled(spark):
    df = spark.createDataFrame([(1, 5), (None, 6)], f"x int, {TARGET} int")
    for fill_value, expected in [(None, [[1.0]]), (0.0, [[1.0], [0.0]])]:
        assembled = models.assemble_features(
            df, {"X": col("x")}, fill=fill_value
        ).rows.collect()
        assert [list(row.features) for row in assembled] == expected


def test_compare_models_logs_and_saves_every_model(spark, stored, halves, tmp_path):
    train, test = halves
    results = training.compare_models(
        stored, str(tmp_path), SMALL_CANDIDATES
    ).toPandas()
    linear_metrics = results.set_index("model_name").loc["Linear Regression"]
    expected = [
        len(train),
        len(test),
        *compute_regression_metrics(test[TARGET], predict_least_squares(train, test)),
    ]
    assert list(linear_metrics.drop("is_best")) == pytest.approx(expected)
    assert list(results.is_best) == list(results.r2 == results.r2.max())

    runs = pd.read_parquet(tmp_path / "runs").set_index("model_name")
    assert json.loads(runs.parameters["Random Forest"])["numTrees"] == 10
    assert set(runs.partitions) == {models.MIN_PARTITIONS}
    assert list(runs.rmse) == list(results.rmse)
    for candidate in SMALL_CANDIDATES:
        path = str(tmp_path / "models" / candidate.column)
        assert models.load_model(
            spark, path, candidate.kind, FEATURES
        ).features == tuple(FEATURES)
    assert list((tmp_path / "feature_importance").glob("*.csv"))


def test_model_is_not_bundled_when_predictions_decrease_as_revenue_rises(
    spark, tmp_path
):
    # Revenue is 100 minus the units sold.
    sales = [
        make_line(
            "1", f"P{n}", "p", qty, "2011-01-03", f"{(100 - qty) / qty:.2f}", 1, "UK"
        )
        for n, qty in enumerate([1, 2, 4, 5, 10, 20, 25, 50] * 6)
    ]
    features_df = demand_features(make_dataframe(spark, "invoice_lines", sales))
    results = training.train_and_bundle(
        features_df, str(tmp_path), [training.LINEAR_REGRESSION]
    )
    assert rows(results.select("is_best", "sanity_passed")) == [(True, False)]
    assert not (tmp_path / "bundle").exists()


def test_release_forest_depth_is_configurable():
    _, forest, _ = training.get_release_candidates(forest_depth=17)
    assert (forest.parameters["numTrees"], forest.parameters["maxDepth"]) == (100, 17)


def test_rejects_oversized_weights_table(spark):
    weights = spark.range(models.MAX_TERMS + 1).selectExpr(
        "string(id) AS term", "1D AS weight"
    )
    with pytest.raises(ValueError, match="at most"):
        models.LinearModel.from_table(weights)


@pytest.mark.parametrize(
    ("iso_years", "latest"), [(False, {"A", "E"}), (True, {"D", "E"})]
)
def test_time_split_orders_january_2_by_calendar_or_iso_year(
    seven_lines, iso_years, latest
):
    targets = demand_targets(seven_lines)
    test_df = targets.where(time_split(targets, iso_years=iso_years).side == "test")
    assert {row.stock_code for row in test_df.collect()} == latest


def test_random_split_is_proportional_and_deterministic_per_seed(spark, medium_dir):
    split_df = feature_plans.random_split(spark, medium_dir)
    expected = run_duckdb_sql(medium_dir, features_sql.TIME_SPLIT).drop_columns(
        "split_name"
    )
    assert_rows_equal(split_df.drop("split_name"), rows(expected))
    pdf = split_df.toPandas().assign(everything=1)
    for column in ("everything", "year_no", "country"):
        for _, splits in pdf.groupby(column).split_name:
            assert abs((splits == "test").sum() - 0.2 * len(splits)) <= 2 + 2 * np.sqrt(
                len(splits)
            )
    assert_rows_equal(feature_plans.random_split(spark, medium_dir), rows(split_df))
    assert set(rows(feature_plans.random_split(spark, medium_dir, seed=7))) != set(
        rows(split_df)
    )


def test_prediction_sample_is_representative_and_independent_of_partitioning(
    spark, medium_dir
):
    predictions = load(spark, medium_dir, "past_predictions")
    population = {row[:6]: row[6:] for row in rows(predictions)}
    sample = rows(evaluation.sample_predictions(predictions))
    assert_rows_equal(evaluation.sample_predictions(predictions.repartition(5)), sample)
    for index, model in enumerate(evaluation.MODELS, start=1):
        model_sample = {row[1:7]: row[7:] for row in sample if row[0] == model}
        assert len(model_sample) == 2000
        assert all(
            pair == (population[key][0], population[key][index])
            for key, pair in model_sample.items()
        )
        for key_index in (KEYS.index("country"), KEYS.index("month_no")):
            sample_counts = Counter(key[key_index] for key in model_sample)
            for value, count in Counter(key[key_index] for key in population).items():
                assert sample_counts[value] / 2000 == pytest.approx(
                    count / len(population), abs=0.06
                )
