"""Jobs that train and compare demand models and bundle the best one for serving.

All jobs take their examples from a persisted ``demand_features`` table.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, map_from_arrays, when

from tillbook.concurrency import run_concurrently
from tillbook.modelling.bundle import ModelBundle
from tillbook.modelling.evaluation import best_model, regression_metrics
from tillbook.modelling.examples import (
    KEYS,
    TARGET,
    TEST,
    TRAIN,
    LabelEncodings,
    TrainTestSplit,
    feature_inputs,
    random_split,
    time_split,
)
from tillbook.modelling.models import (
    BOOSTED,
    FOREST,
    LINEAR,
    TREE_PARAMS,
    FeatureMatrix,
    Model,
    TreeModel,
    assemble_features,
    binned_fitter,
    fit_linear,
    fit_trees,
    should_use_binning,
    default_num_partitions,
)
from tillbook.modelling.scoring import sanity_checks
from tillbook.sources import files
from tillbook.sources.csv import write_csv
from tillbook.sources.tables import PARQUET, from_records, write_table
from tillbook.sources.workspace import ScratchDir

log = logging.getLogger(__name__)

# Feature values for a typical busy day, used to sanity-check a model before bundling.
SANITY_CHECK_INPUT = {
    "Year": 2010,
    "Month": 11,
    "WeekOfYear": 46,
    "DayOfWeek": 3,
    "AvgUnitPrice": 3.75,
    "NumInvoices": 5,
    "UniqueCustomers": 4,
    "TotalRevenue": 185.0,
    "StockCode_idx": 42,
    "Country_idx": 0,
}


@dataclass(frozen=True)
class ModelCandidate:
    """A candidate model's name, prediction column, model type and hyperparameters."""

    name: str
    column: str
    kind: str
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def parameters(self) -> dict[str, Any]:
        """The model type and all hyperparameters, including defaults."""
        defaults = {} if self.kind == LINEAR else TREE_PARAMS
        return {"kind": self.kind, **defaults, **self.settings}

    def fit(self, matrix: FeatureMatrix) -> Model:
        """Fit the model on a feature matrix."""
        if self.kind == LINEAR:
            return fit_linear(matrix)
        return fit_trees(self.kind, matrix, **self.settings)

    def variant(self, name: str | None = None, **overrides: Any) -> ModelCandidate:
        """Return a copy with a different name or overridden hyperparameters."""
        return replace(
            self, name=name or self.name, settings={**self.settings, **overrides}
        )


LINEAR_REGRESSION = ModelCandidate("Linear Regression", "lr_prediction", LINEAR)
RANDOM_FOREST = ModelCandidate(
    "Random Forest", "rf_prediction", FOREST, {"numTrees": 100, "maxDepth": 8}
)
GRADIENT_BOOSTING = ModelCandidate(
    "Gradient Boosting",
    "gbt_prediction",
    BOOSTED,
    {"maxIter": 200, "maxDepth": 6, "stepSize": 0.1},
)
SUBSAMPLED_BOOSTING = GRADIENT_BOOSTING.variant(subsamplingRate=0.8)

COMPARISON_CANDIDATES = (LINEAR_REGRESSION, RANDOM_FOREST, SUBSAMPLED_BOOSTING)
PUBLICATION_CANDIDATES = (LINEAR_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)

# Spark limits tree depth to 30, and the whole forest must fit in one process's memory. Beyond the
# depth set here, holdout error barely improves while model size keeps growing.
RELEASE_FOREST_DEPTH = 12


def get_release_candidates(
    forest_depth: int = RELEASE_FOREST_DEPTH,
) -> tuple[ModelCandidate, ...]:
    """Return the candidates from which the serving model is selected."""
    return (
        LINEAR_REGRESSION.variant("LinearRegression"),
        RANDOM_FOREST.variant("RandomForest", maxDepth=forest_depth),
        GRADIENT_BOOSTING.variant("GradientBoosting", maxIter=100, maxDepth=3),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded train and test sets, with their row counts and label encodings.

    ``partitions`` is the partition count used to train tree models. It affects the fitted models
    unless the training set is large enough to be binned.
    """

    train: DataFrame
    test: DataFrame
    train_size: int
    test_size: int
    encodings: LabelEncodings
    partitions: int

    def fit(self, candidates: Sequence[ModelCandidate]) -> FittedCandidates:
        """Fit all candidates concurrently on all ten features."""
        matrix = assemble_features(self.train, feature_inputs(self.train))
        binned_candidates = [
            c
            for c in candidates
            if should_use_binning(c.kind, self.train_size, c.settings)
        ]
        with (
            binned_fitter(matrix) if binned_candidates else nullcontext()
        ) as fit_binned:
            if any(c.kind != LINEAR and c not in binned_candidates for c in candidates):
                matrix = matrix.laid_out(self.partitions)
            fit_tasks = {c.name: partial(c.fit, matrix) for c in candidates}
            fit_tasks |= {
                c.name: partial(fit_binned, c.kind, **c.settings)
                for c in binned_candidates
            }
            return FittedCandidates(
                candidates, run_concurrently(self.train.sparkSession, fit_tasks)
            )


@contextmanager
def training_set(
    examples: DataFrame, side: Column | None = None, partitions: int | None = None
) -> Iterator[TrainingSet]:
    """Encode persisted examples once and split them by ``side``, or 80/20 chronologically.

    The staged tables are deleted when the context exits.
    """
    with ScratchDir(examples.sparkSession, "training") as scratch:

        def split() -> TrainTestSplit:
            return (
                time_split(examples)
                if side is None
                else TrainTestSplit.counted(examples, side)
            )

        def encode() -> tuple[LabelEncodings, DataFrame]:
            encodings = LabelEncodings.fit(examples, scratch.new_dir())
            return encodings, scratch.stage(
                encodings.encode(examples.drop("description"))
            )

        results = run_concurrently(
            examples.sparkSession, {"encode": encode, "divide": split}
        )
        (encodings, encoded_df), (split_col, *sizes) = results.values()
        if not all(sizes):
            raise ValueError(
                f"{sum(sizes)} examples are too few for training and testing"
            )
        splits = encoded_df.filter(split_col == TRAIN), encoded_df.filter(
            split_col == TEST
        )
        yield TrainingSet(
            *splits, *sizes, encodings, partitions or default_num_partitions(sizes[0])
        )


@dataclass(frozen=True)
class FittedCandidates:
    """Candidate models fitted on the same training set."""

    candidates: Sequence[ModelCandidate]
    models: Mapping[str, Model]

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from candidate name to prediction column."""
        return {candidate.name: candidate.column for candidate in self.candidates}

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return each example's keys and target with every model's unclipped prediction."""
        predictions = examples
        for name, column in self.columns.items():
            predictions = self.models[name].predict(
                predictions, feature_inputs(examples), column
            )
        return predictions.select(*KEYS, TARGET, *self.columns.values())

    def evaluate(self, predictions: DataFrame) -> tuple[DataFrame, str]:
        """Return each model's regression metrics and the name of the best model."""
        lazy_metrics = regression_metrics(predictions, self.columns)
        metrics = from_records(
            predictions.sparkSession, lazy_metrics.collect(), lazy_metrics.schema
        )
        return metrics, best_model(metrics, self.columns).first().model_name


def compare_models(
    examples: DataFrame,
    out_dir: str,
    candidates: Sequence[ModelCandidate] = COMPARISON_CANDIDATES,
    partitions: int | None = None,
) -> DataFrame:
    """Train and evaluate candidates on a time-based split, saving every model and run record."""
    spark = examples.sparkSession
    with training_set(examples, partitions=partitions) as dataset:
        fitted = dataset.fit(candidates)
        metrics, best_name = fitted.evaluate(fitted.predict(dataset.test))
    for candidate in candidates:
        model = fitted.models[candidate.name]
        model.save(spark, files.join_path(out_dir, "models", candidate.column))
        if candidate.kind == BOOSTED:
            export_importances(
                spark, model, files.join_path(out_dir, "feature_importance")
            )
    return _record_runs(fitted, dataset, metrics, best_name, out_dir)


def publish_predictions(
    examples: DataFrame,
    out_dir: str,
    candidates: Sequence[ModelCandidate] = PUBLICATION_CANDIDATES,
    partitions: int | None = None,
    table_format: str = PARQUET,
) -> DataFrame:
    """Write each model's predictions and metrics for the test period, and bundle the best model."""
    spark = examples.sparkSession
    with training_set(examples, None, partitions) as dataset, ScratchDir(
        spark, "predicting"
    ) as scratch:
        fitted = dataset.fit(candidates)
        predictions = scratch.stage(fitted.predict(dataset.test))
        metrics, best_name = fitted.evaluate(predictions)
        _record_runs(fitted, dataset, metrics, best_name, out_dir)
        bundle = ModelBundle(best_name, fitted.models[best_name], dataset.encodings)
        bundle.save(spark, files.join_path(out_dir, "bundle"))
        output_df = predictions.withColumn("best_model", lit(best_name))
        path = files.join_path(out_dir, "predictions")
        return write_table(output_df, path, table_format=table_format)


def train_and_bundle(
    examples: DataFrame,
    out_dir: str,
    candidates: Sequence[ModelCandidate] = get_release_candidates(),
    partitions: int | None = None,
) -> DataFrame:
    """Train on a random split and bundle the best model, unless it fails a sanity check."""
    spark = examples.sparkSession
    sample_input = {name: lit(value) for name, value in SANITY_CHECK_INPUT.items()}
    with training_set(examples, random_split(), partitions) as dataset:
        fitted = dataset.fit(candidates)
        metrics, best_name = fitted.evaluate(fitted.predict(dataset.test))
        runs = _record_runs(fitted, dataset, metrics, best_name, out_dir)

        checks = sanity_checks(
            spark.range(1, numPartitions=1), fitted.models[best_name], sample_input
        )
        failed_checks = [
            check.check_name for check in checks.collect() if not check.passed
        ]
        if failed_checks:
            log.warning(
                "%s is not bundled because it failed %s",
                best_name,
                " and ".join(failed_checks),
            )
        else:
            bundle = ModelBundle(best_name, fitted.models[best_name], dataset.encodings)
            bundle.save(spark, files.join_path(out_dir, "bundle"))
    return runs.withColumn("sanity_passed", when(col("is_best"), not failed_checks))


def export_importances(spark: SparkSession, model: TreeModel, path: str) -> DataFrame:
    """Write a tree model's feature importances to a single CSV file, in ascending order."""
    sorted_importances = sorted(model.importances().items(), key=lambda item: item[1])
    importances_df = from_records(
        spark, sorted_importances, "feature_name string, importance double"
    )
    return write_csv(importances_df, path)


def _record_runs(
    fitted: FittedCandidates,
    dataset: TrainingSet,
    metrics: DataFrame,
    best_name: str,
    out_dir: str,
) -> DataFrame:
    """Append each candidate's parameters and metrics to the runs table, and return the metrics."""
    runs = metrics.select(
        "model_name",
        lit(dataset.train_size).cast("bigint").alias("train_size"),
        lit(dataset.test_size).cast("bigint").alias("test_size"),
        "rmse",
        "mae",
        "r2",
        (col("model_name") == best_name).alias("is_best"),
    )
    params_by_model = map_from_arrays(
        lit(list(fitted.columns)),
        lit([json.dumps(candidate.parameters) for candidate in fitted.candidates]),
    )
    runs_with_metadata = runs.withColumns(
        {
            "parameters": params_by_model[col("model_name")],
            "partitions": lit(dataset.partitions),
            "recorded_at": current_timestamp(),
        }
    )
    write_table(runs_with_metadata, files.join_path(out_dir, "runs"), mode="append")
    return runs
