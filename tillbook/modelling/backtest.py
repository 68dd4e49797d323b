"""Backtests that evaluate models on historical periods, training only on earlier data."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lag,
    lit,
    month,
    trunc,
    weekday,
)

from tillbook.modelling.evaluation import ValidationGate, error_metrics
from tillbook.modelling.examples import TARGET, feature_inputs, month_start
from tillbook.modelling.models import assemble_features, fit_linear
from tillbook.operators.combine import stack_aggregates
from tillbook.operators.features import SERIES
from tillbook.operators.timeline import MOVING_AVERAGE_DAYS
from tillbook.sources.tables import from_records
from tillbook.sources.workspace import ScratchDir

# A variance below this fraction of its mean square is treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-12


def retrain_backtest(
    examples: DataFrame, gate: ValidationGate = ValidationGate()
) -> DataFrame:
    """Evaluate each quarter with a least-squares model fitted on all earlier quarters.

    Least squares only needs sums of cross products, which are additive across quarters. One pass
    therefore fits every model and a second evaluates them, regardless of the number of quarters.
    """
    features = [feature.cast("double") for feature in feature_inputs(examples).values()]
    with_quarter = examples.withColumn("quarter_start", trunc(month_start(), "quarter"))
    coefficients = from_records(
        examples.sparkSession,
        _fit_expanding_windows(with_quarter, [*features, col(TARGET).cast("double")]),
        "quarter_start date, train_size bigint, intercept double, weights array<double>",
    )
    terms = [feature * col("weights")[i] for i, feature in enumerate(features)]
    # Safe to broadcast: there is only one row of coefficients per calendar quarter.
    metrics = (
        with_quarter.join(broadcast(coefficients), "quarter_start")
        .withColumn("predicted", sum(terms, col("intercept")))
        .groupBy("quarter_start", "train_size")
        .agg(*error_metrics(col("predicted"), col(TARGET)))
    )
    return gate.apply(metrics).select(
        "quarter_start",
        "train_size",
        col("row_count").alias("test_size"),
        "rmse",
        "r2",
        (col("r2_passed") & col("rmse_passed")).alias("passed"),
    )


def lag_forecast(daily_sales: DataFrame, test_start_date: date) -> DataFrame:
    """Compare a lag-feature forecast of ``daily_units`` with a naive last-value baseline.

    Unlike the main models, this one does not use same-day revenue as a feature.
    """
    window = Window.partitionBy(*SERIES).orderBy("sale_date")
    features = {
        "previous_quantity": lag("daily_qty").over(window),
        "previous_revenue": lag("daily_revenue").over(window),
        "recent_quantity": avg("daily_qty").over(
            window.rowsBetween(-MOVING_AVERAGE_DAYS, -1)
        ),
        "month": month("sale_date"),
        "weekday": weekday("sale_date"),
    }
    lagged = daily_sales.select(
        "sale_date", "daily_qty", *[expr.alias(name) for name, expr in features.items()]
    )
    with ScratchDir(daily_sales.sparkSession, "lag-examples") as scratch:
        examples = scratch.stage(lagged.filter(col("previous_quantity").isNotNull()))
        metrics = _evaluate_forecasts(
            examples, list(features), col("sale_date") >= test_start_date
        )
        return from_records(
            daily_sales.sparkSession, metrics.collect(), metrics.schema.toNullable()
        )


def _evaluate_forecasts(
    examples: DataFrame, feature_names: list[str], is_test: Column
) -> DataFrame:
    train_df = examples.filter(~is_test)
    inputs = {name: col(name) for name in feature_names}
    train_size = train_df.count()
    forecasts = {
        "linear": lit(None).cast("double"),
        "previous_day": col("previous_quantity"),
    }
    if train_size:
        model = fit_linear(assemble_features(train_df, inputs, "daily_qty"))
        forecasts["linear"] = model.formula(inputs)
    sizes = [
        lit(train_size).cast("bigint").alias("train_size"),
        count("*").alias("test_size"),
    ]
    metrics = {
        name: [*sizes, *error_metrics(forecast.cast("double"), col("daily_qty"))]
        for name, forecast in forecasts.items()
    }
    return stack_aggregates(examples.filter(is_test), metrics, "model_name").select(
        "model_name", "train_size", "test_size", "rmse", "mae", "r2"
    )


def _fit_expanding_windows(examples: DataFrame, columns: list[Column]) -> list[tuple]:
    """Return (start date, training size, intercept, weights) for each quarter after the first.

    ``columns`` lists the features followed by the target.
    """
    first_row = examples.select(*columns).first()
    if first_row is None:
        return []
    # Shift the data by one example to keep large offsets, such as the year, out of the sums.
    offsets = np.array(first_row)
    terms = [lit(1.0), *[column - offset for column, offset in zip(columns, first_row)]]
    names = [f"term_{i}" for i in range(len(terms))]
    upper_indices = np.triu_indices(len(terms))
    quarterly_sums = (
        examples.select("quarter_start", *terms)
        .toDF("quarter_start", *names)
        .groupBy("quarter_start")
        .agg(*[F.expr(f"sum({names[i]} * {names[j]})") for i, j in zip(*upper_indices)])
        .collect()
    )

    fits = []
    cross_products = np.zeros((len(terms), len(terms)))
    for quarter_start, *sums in sorted(quarterly_sums):
        if train_size := int(cross_products[0, 0]):
            gram_matrix = cross_products + np.triu(cross_products, 1).T
            fits.append(
                (
                    quarter_start,
                    train_size,
                    *_solve_least_squares(gram_matrix / train_size, offsets),
                )
            )
        cross_products[upper_indices] += sums
    return fits


def _solve_least_squares(
    moments: np.ndarray, offsets: np.ndarray
) -> tuple[float, list[float]]:
    """Return the least-squares intercept and weights. Constant features get a weight of 0."""
    shifted_means = moments[0, 1:]
    second_moments = moments[1:, 1:]
    covariance = second_moments - np.outer(shifted_means, shifted_means)
    variances = np.diag(covariance)[:-1]
    nonconstant = np.flatnonzero(
        variances > NUMERICAL_TOLERANCE * np.diag(second_moments)[:-1]
    )
    scale = np.sqrt(variances[nonconstant])
    correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(scale, scale)
    standardized = np.linalg.lstsq(
        correlation, covariance[nonconstant, -1] / scale, rcond=NUMERICAL_TOLERANCE
    )[0]
    weights = np.zeros(len(variances))
    weights[nonconstant] = standardized / scale
    means = shifted_means + offsets
    return float(means[-1] - means[:-1] @ weights), weights.tolist()
