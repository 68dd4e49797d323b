"""Model evaluation queries over stored predictions.

Queries read ``past_predictions`` from ``data_dir`` unless a ``published`` table path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.modelling import evaluation
from tillbook.modelling.examples import SEED
from tillbook.plans.stored import load_predictions


def regression_metrics(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compute regression metrics for all three models."""
    return evaluation.regression_metrics(load_predictions(spark, data_dir, published))


def model_selection_gate(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Select the best model and check whether it meets the thresholds for serving."""
    return evaluation.model_selection_gate(load_predictions(spark, data_dir, published))


def residual_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50, published: str | None = None
) -> DataFrame:
    """Compute a histogram of residuals for each model."""
    return evaluation.residual_histogram(
        load_predictions(spark, data_dir, published), bins=bins
    )


def error_by_country(
    spark: SparkSession, data_dir: str, k: int = 10, published: str | None = None
) -> DataFrame:
    """Return the best model's MAE for the top ``k`` countries by prediction count."""
    return evaluation.error_by_country(
        load_predictions(spark, data_dir, published), k=k
    )


def weekly_actual_vs_predicted(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Compare actual demand with the best model's predictions by week."""
    return evaluation.weekly_actual_vs_predicted(
        load_predictions(spark, data_dir, published)
    )


def prediction_accuracy(
    spark: SparkSession, data_dir: str, k: int = 10, published: str | None = None
) -> DataFrame:
    """Return each model's mean prediction and MAE for the top ``k`` countries by row count."""
    return evaluation.prediction_accuracy(
        load_predictions(spark, data_dir, published), k=k
    )


def sample_predictions(
    spark: SparkSession,
    data_dir: str,
    size: int = 2_000,
    seed: int = SEED,
    published: str | None = None,
) -> DataFrame:
    """Return a reproducible sample of (actual, predicted) pairs per model for scatter plots."""
    predictions = load_predictions(spark, data_dir, published)
    return evaluation.sample_predictions(predictions, size=size, seed=seed)
