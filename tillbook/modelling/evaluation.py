"""Model evaluation: error metrics, model selection and error analysis.

These functions take a DataFrame with actual units sold and one prediction column per model.
``models`` maps each model name to its column, in tie-breaking order. Only rows where every
prediction is finite are evaluated, so all models are compared on the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    isnan,
    lit,
    map_from_arrays,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tillbook.functions.draws import random_bits, uniform
from tillbook.functions.numbers import is_finite, rounded_ratio
from tillbook.modelling.examples import KEYS, SEED, TARGET
from tillbook.operators.combine import stack_aggregates
from tillbook.operators.distributions import histograms
from tillbook.operators.ordering import top_k

Models = Mapping[str, str]

MODELS = {
    "Linear Regression": "lr_prediction",
    "Random Forest": "rf_prediction",
    "Gradient Boosting": "gbt_prediction",
}


@dataclass(frozen=True)
class ValidationGate:
    """Metric thresholds that a model must meet to be served. A null or NaN metric fails."""

    min_r2: float = 0.8
    max_rmse: float = 200.0

    def apply(self, metrics: DataFrame) -> DataFrame:
        """Add the ``r2_passed``, ``rmse_passed`` and ``validation_status`` columns."""
        r2_passed = coalesce(col("r2") >= self.min_r2, lit(False)) & ~isnan("r2")
        rmse_passed = coalesce(col("rmse") <= self.max_rmse, lit(False))
        status = when(r2_passed & rmse_passed, "passed").otherwise("failed")
        return metrics.withColumns(
            {
                "r2_passed": r2_passed,
                "rmse_passed": rmse_passed,
                "validation_status": status,
            }
        )


def error_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return aggregate expressions for the regression metrics. Undefined metrics are null."""
    residual = actual - predicted
    mse = avg(residual * residual)
    return [
        count(residual).alias("row_count"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(residual)).alias("mae"),
        (1 - try_divide(mse, var_pop(actual))).alias("r2"),
        (100 * avg(F.abs(residual) / greatest(actual, lit(1)))).alias("mape"),
        avg(residual).alias("mean_residual"),
        stddev_samp(residual).alias("std_residual"),
    ]


def regression_metrics(
    predictions: DataFrame, models: Models = MODELS, target: str = TARGET
) -> DataFrame:
    """Compute one row of ``error_metrics`` per model in a single pass."""
    metrics = {
        name: error_metrics(col(column), col(target)) for name, column in models.items()
    }
    return stack_aggregates(
        _filter_finite_predictions(predictions, models), metrics, "model_name"
    )


def best_model(metrics: DataFrame, models: Models = MODELS) -> DataFrame:
    """Return the ``regression_metrics`` row with the lowest RMSE, and so the highest R-squared."""
    model_order = array_position(lit(list(models)), col("model_name"))
    return metrics.orderBy(asc_nulls_last("rmse"), model_order).limit(1)


def model_selection_gate(
    predictions: DataFrame,
    models: Models = MODELS,
    gate: ValidationGate = ValidationGate(),
) -> DataFrame:
    """Return one row with the best model, its metrics and its validation result."""
    best = best_model(regression_metrics(predictions, models), models)
    return gate.apply(best.select("model_name", "r2", "rmse"))


def residual_histogram(
    predictions: DataFrame, models: Models = MODELS, bins: int = 50
) -> DataFrame:
    """Build an equal-width histogram over each model's residual range, with mean and stddev."""
    columns = list(models.values())
    residuals = _filter_finite_predictions(predictions, models).select(
        *[(col(TARGET) - col(column)).alias(column) for column in columns]
    )
    agg_funcs = (F.min, F.max, avg, stddev_pop)
    stats = residuals.agg(
        *[array(*[agg_func(column) for agg_func in agg_funcs]) for column in columns]
    ).first()
    minimums, maximums, means, stddevs = zip(*stats)

    def lookup_by_model(values: list | tuple) -> Column:
        return map_from_arrays(lit(columns), lit(list(values)))[col("column_name")]

    return histograms(
        residuals, dict(zip(columns, zip(minimums, maximums))), bins
    ).select(
        lookup_by_model(list(models)).alias("model_name"),
        "bin_no",
        "lower_edge",
        "upper_edge",
        "row_count",
        lookup_by_model(means).cast("double").alias("mean_residual"),
        lookup_by_model(stddevs).cast("double").alias("std_residual"),
    )


def error_by_country(
    predictions: DataFrame, models: Models = MODELS, k: int = 10
) -> DataFrame:
    """Return the best model's MAE for the top ``k`` countries by prediction count."""
    best_predictions = _with_best_model(predictions, models)
    country_metrics = best_predictions.groupBy("country", "model_name").agg(
        avg(F.abs(col(TARGET) - col("predicted"))).alias("mae"),
        avg(TARGET).alias("mean_demand"),
        count("*").alias("row_count"),
    )
    return top_k(country_metrics, k, "row_count", ["country"])


def weekly_actual_vs_predicted(
    predictions: DataFrame, models: Models = MODELS
) -> DataFrame:
    """Sum actual units and the best model's predicted units by calendar year and ISO week."""
    label = format_string("%d-W%02d", "year_no", "week_of_year").alias("week_label")
    weekly_totals = (
        _with_best_model(predictions, models)
        .groupBy("year_no", "week_of_year", "model_name")
        .agg(F.sum(TARGET).alias("actual"), F.sum("predicted").alias("predicted"))
    )
    return weekly_totals.select(
        "year_no", "week_of_year", label, "model_name", "actual", "predicted"
    )


def prediction_accuracy(
    predictions: DataFrame, models: Models = MODELS, k: int = 10
) -> DataFrame:
    """Return each model's mean prediction and MAE for the top ``k`` countries by row count."""

    def rounded_means(
        transform: Callable[[Column], Column], alias_format: str
    ) -> list[Column]:
        return [
            F.round(avg(transform(col(column))), 2).alias(
                alias_format % column.removesuffix("_prediction")
            )
            for column in models.values()
        ]

    country_metrics = (
        _filter_finite_predictions(predictions, models)
        .groupBy("country")
        .agg(
            count("*").alias("prediction_count"),
            rounded_ratio(F.sum(TARGET), count("*")).alias("avg_actual"),
            *rounded_means(lambda predicted: predicted, "avg_%s"),
            *rounded_means(lambda predicted: F.abs(col(TARGET) - predicted), "%s_mae"),
        )
    )
    return top_k(country_metrics, k, "prediction_count", ["country"])


def sample_predictions(
    predictions: DataFrame, models: Models = MODELS, size: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Sample uniformly without replacement, using the same rows for any model or input order.

    The sample is the rows with the lowest random draws. Rows far above the expected cutoff are
    filtered out during the scan; otherwise every task would emit a full sample of its own.
    """
    valid_df = _filter_finite_predictions(predictions, models)
    draw_threshold = try_divide(lit(2 * size + 100), valid_df.agg(count("*")).scalar())
    return (
        valid_df.withColumn("draw", uniform(random_bits(seed, "sample", *KEYS)))
        .filter(col("draw") < draw_threshold)
        .orderBy("draw", *KEYS)
        .limit(size)
        .select(
            *KEYS,
            TARGET,
            explode(_predictions_by_model(models)).alias("model_name", "predicted"),
        )
        .select("model_name", *KEYS, col(TARGET).alias("actual"), "predicted")
    )


def _filter_finite_predictions(predictions: DataFrame, models: Models) -> DataFrame:
    return predictions.filter(reduce(and_, map(is_finite, models.values())))


def _predictions_by_model(models: Models) -> Column:
    return map_from_arrays(lit(list(models)), array(*models.values()))


def _with_best_model(predictions: DataFrame, models: Models) -> DataFrame:
    """Filter to finite predictions and add the best model's ``model_name`` and ``predicted``."""
    best = best_model(regression_metrics(predictions, models), models).select(
        "model_name"
    )
    cases = [when(col("model_name") == name, col(models[name])) for name in models]
    return (
        _filter_finite_predictions(predictions, models)
        .withColumn("model_name", best.scalar())
        .withColumn("predicted", coalesce(*cases))
    )
