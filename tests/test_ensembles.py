"""Compare tree ensembles trained on binned examples with ``pyspark.ml`` on synthetic data."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from tillbook.jobs import training
from tillbook.modelling import models
from tillbook.modelling.examples import TARGET, feature_inputs


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    units = rng.integers(1, 60, 3000)
    price = rng.uniform(1, 9, 3000)
    columns = {
        "year_no": 2011,
        "month_no": rng.integers(1, 13, 3000),
        "avg_unit_price": price,
        "total_revenue": units * price,
        TARGET: units,
    }
    return spark.createDataFrame(pd.DataFrame(columns)).localCheckpoint()


def build_feature_matrix(examples) -> models.FeatureMatrix:
    return models.assemble_features(examples, feature_inputs(examples))


def predictions(model, examples) -> np.ndarray:
    return (
        model.predict(examples, feature_inputs(examples), "fit")
        .toPandas()
        .fit.to_numpy()
    )


def fit_as_large_dataset(
    examples, candidates, monkeypatch
) -> training.FittedCandidates:
    """Fit via the large-dataset path, failing if the data is copied into the ``pyspark.ml`` layout."""
    monkeypatch.setattr(
        models.FeatureMatrix, "laid_out", lambda *_: pytest.fail("laid out")
    )
    return training.TrainingSet(examples, examples, 20_000_000, 1, None, 4).fit(
        candidates
    )


def test_large_dataset_random_forest_matches_spark_ml_accuracy(examples, monkeypatch):
    candidate = training.RANDOM_FOREST.variant(numTrees=20, maxDepth=5)
    reference_model = candidate.fit(build_feature_matrix(examples).laid_out(4))
    binned_model = fit_as_large_dataset(examples, [candidate], monkeypatch).models[
        candidate.name
    ]
    targets = examples.toPandas()[TARGET].to_numpy()
    errors = [
        np.abs(predictions(model, examples) - targets).mean()
        for model in (binned_model, reference_model)
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.1)
    assert [tree.depth for tree in binned_model.trees.trees] == [5] * 20
    assert len({tree.toDebugString for tree in binned_model.trees.trees}) == 20
