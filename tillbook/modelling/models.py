"""Demand models, fitted with ``pyspark.ml`` or from binned examples, and applied inside the JVM.

Models reference features by name. Callers map each name to a column expression, so the same model
can score stored examples, request bodies and scenarios, in both batch and streaming jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when, xxhash64

from tillbook.modelling import ensembles
from tillbook.modelling.examples import SEED, TARGET
from tillbook.schemas import SERVED_WEIGHTS
from tillbook.sources.tables import from_records, read_table, write_table
from tillbook.sources.workspace import materialize_checkpoint

Inputs = Mapping[str, Column]

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"
INTERCEPT = "intercept"

# Weights are inlined as literals in the query plan, so larger weight tables are rejected.
MAX_TERMS = 1_000

TREE_PARAMS = {
    "seed": SEED,
    "featureSubsetStrategy": "all",
    # The default of 32 bins is too coarse for long-tailed prices and revenues.
    "maxBins": 64,
}

# These options only affect performance. Caching node IDs avoids traversing every tree again at
# each level, and checkpointing truncates the lineage shipped with each of boosting's many tasks.
TREE_ESTIMATORS = {
    FOREST: partial(RandomForestRegressor, cacheNodeIds=True),
    BOOSTED: partial(GBTRegressor, checkpointInterval=5),
}
TREE_MODEL_CLASSES = {FOREST: RandomForestRegressionModel, BOOSTED: GBTRegressionModel}

# Each level of each tree is a Spark job, so tasks must be large enough to offset startup overhead.
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 1_000_000

# At or above this row count, trees are trained on binned blocks. Below it, job startup overhead
# dominates and there is little to gain over the ``pyspark.ml`` estimators.
MIN_ROWS_FOR_BINNING = 500_000
BINNED_FIT_FUNCTIONS = {FOREST: ensembles.fit_forest, BOOSTED: ensembles.fit_boosted}
SUPPORTED_BINNED_PARAMS = {
    "seed",
    "numTrees",
    "maxIter",
    "maxDepth",
    "stepSize",
    "subsamplingRate",
}


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]
    kind = LINEAR

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> LinearModel:
        """Build a model from a table of ``term`` and ``weight``. The intercept defaults to 0."""
        rows = weights_df.select("term", "weight").take(MAX_TERMS + 1)
        if len(rows) > MAX_TERMS:
            raise ValueError(f"a linear model may have at most {MAX_TERMS} terms")
        terms = dict(sorted(rows))
        return cls(terms.pop(INTERCEPT, 0.0), terms)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a weights table that ``from_table`` can read."""
        terms = [(INTERCEPT, self.intercept), *self.weights.items()]
        return from_records(spark, terms, SERVED_WEIGHTS)

    def formula(self, inputs: Inputs) -> Column:
        """Return the unclipped prediction as a column expression."""
        terms = [
            inputs[name] * weight
            for name, weight in self.weights.items()
            if name in inputs
        ]
        return sum(terms, lit(self.intercept))

    def predict(self, df: DataFrame, inputs: Inputs, output_col: str) -> DataFrame:
        """Add the unclipped prediction. Missing features default to 0; nulls propagate."""
        return df.withColumn(output_col, self.formula(inputs))

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.to_table(spark), path)


@dataclass(frozen=True)
class TreeModel:
    """A random forest or a gradient-boosted ensemble."""

    kind: str
    features: tuple[str, ...]
    trees: RandomForestRegressionModel | GBTRegressionModel

    def predict(self, df: DataFrame, inputs: Inputs, output_col: str) -> DataFrame:
        """Add the unclipped prediction. Missing features default to 0; nulls propagate."""
        values = [inputs.get(name, lit(0)).cast("double") for name in self.features]
        vector = array_to_vector(
            array(*[coalesce(value, lit(0.0)) for value in values])
        )
        param_map = {
            self.trees.featuresCol: "_vector",
            self.trees.predictionCol: "_prediction",
        }
        scored_df = self.trees.transform(df.withColumn("_vector", vector), param_map)
        prediction = when(sum(values).isNotNull(), col("_prediction"))
        return scored_df.withColumn(output_col, prediction).drop(
            "_vector", "_prediction"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of the total impurity reduction."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().session(spark).overwrite().save(path)


Model = LinearModel | TreeModel


@dataclass(frozen=True)
class FeatureMatrix:
    """Examples as a ``features`` vector and a ``label``, with the feature names in vector order.

    ``arrays`` holds the same examples as plain arrays, which avoids creating an object per row.
    """

    rows: DataFrame
    names: tuple[str, ...]
    arrays: DataFrame

    def laid_out(self, num_partitions: int) -> FeatureMatrix:
        """Repartition and sort the matrix by row hash, then checkpoint it.

        Trees sample rows by position. With this deterministic layout, the same seed and partition
        count give the same model on any cluster, regardless of input order or task retries.
        """
        row_hash = xxhash64("features", "label")
        sorted_df = self.rows.repartition(
            num_partitions, row_hash
        ).sortWithinPartitions(row_hash)
        return replace(self, rows=materialize_checkpoint(sorted_df))


def default_num_partitions(num_rows: int) -> int:
    """Return the default partition count for ``FeatureMatrix.laid_out``."""
    return max(MIN_PARTITIONS, math.ceil(num_rows / ROWS_PER_PARTITION))


def assemble_features(
    examples: DataFrame, inputs: Inputs, target: str = TARGET, fill: float | None = None
) -> FeatureMatrix:
    """Build the feature matrix. Impute null features with ``fill`` if set, else drop their rows.

    The vector has no metadata, so trees treat label indexes as continuous rather than categorical.
    """
    numeric_df = examples.select(
        *[feature.cast("double").alias(name) for name, feature in inputs.items()],
        col(target).cast("double").alias("label"),
    )
    imputed_df = (
        numeric_df if fill is None else numeric_df.fillna(fill, subset=list(inputs))
    )
    arrays_df = imputed_df.dropna().select(array(*inputs).alias("features"), "label")
    vectors_df = arrays_df.withColumn("features", array_to_vector("features"))
    return FeatureMatrix(vectors_df, tuple(inputs), arrays_df)


def fit_linear(matrix: FeatureMatrix) -> LinearModel:
    """Fit ordinary least squares with an intercept, using the normal equations."""
    # The tolerance only matters for collinear features, where Spark uses an iterative solver.
    estimator = LinearRegression(
        solver="normal", regParam=0.0, tol=1e-15, maxIter=1_000
    )
    model = estimator.fit(matrix.rows)
    weights = dict(zip(matrix.names, model.coefficients.toArray().tolist()))
    return LinearModel(model.intercept, weights)


def fit_trees(kind: str, matrix: FeatureMatrix, **settings: Any) -> TreeModel:
    """Fit a forest or boosted ensemble on a ``laid_out`` matrix, with ``pyspark.ml`` params."""
    estimator = TREE_ESTIMATORS[kind](**{**TREE_PARAMS, **settings})
    return TreeModel(kind, matrix.names, estimator.fit(matrix.rows))


def should_use_binning(kind: str, num_rows: int, settings: Mapping[str, Any]) -> bool:
    """Return whether ``fit_binned_trees`` supports the settings and the row count justifies it."""
    is_supported = kind in BINNED_FIT_FUNCTIONS and SUPPORTED_BINNED_PARAMS.issuperset(
        settings
    )
    has_splits = 0 not in (settings.get("maxDepth"), settings.get("maxIter"))
    return is_supported and has_splits and num_rows >= MIN_ROWS_FOR_BINNING


def fit_binned_trees(kind: str, matrix: FeatureMatrix, **settings: Any) -> TreeModel:
    """Fit an ensemble like ``fit_trees``, for a large matrix with any partitioning or row order."""
    with binned_fitter(matrix) as fit:
        return fit(kind, **settings)


@contextmanager
def binned_fitter(matrix: FeatureMatrix) -> Iterator[Callable[..., TreeModel]]:
    """Yield a ``fit(kind, **settings)`` function that reuses one binned copy of the matrix."""
    with ensembles.binned_examples(matrix.arrays, TREE_PARAMS["maxBins"]) as examples:

        def fit(kind: str, **settings: Any) -> TreeModel:
            if unsupported := sorted(settings.keys() - SUPPORTED_BINNED_PARAMS):
                raise ValueError(
                    f"{', '.join(unsupported)} cannot be set for binned examples"
                )
            estimator = TREE_ESTIMATORS[kind](**{**TREE_PARAMS, **settings})
            return TreeModel(
                kind, matrix.names, BINNED_FIT_FUNCTIONS[kind](examples, estimator)
            )

        yield fit


def load_model(
    spark: SparkSession, path: str, kind: str, feature_names: Sequence[str]
) -> Model:
    """Load a model of the given kind from ``path``."""
    if kind == LINEAR:
        model = LinearModel.from_table(read_table(spark, path, SERVED_WEIGHTS))
        return LinearModel(
            model.intercept, {name: model.weights[name] for name in feature_names}
        )
    return TreeModel(kind, tuple(feature_names), TREE_MODEL_CLASSES[kind].load(path))
