"""Demand predictions from the serving model and its heuristic fallback.

The model is loaded from the ``served_weights`` table unless a saved ``bundle`` directory is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.modelling import scoring
from tillbook.modelling.bundle import model_in_service
from tillbook.plans.features import encoded_examples
from tillbook.sources.tables import load, load_repartitioned


def score_request_bodies(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Score all logged single and batch prediction requests."""
    requests = load_repartitioned(spark, data_dir, "score_requests", "request_id")
    return scoring.score_request_bodies(
        requests, model_in_service(spark, data_dir, bundle)
    )


def score_scenarios(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Predict demand for the planners' what-if scenarios."""
    scenarios = load(spark, data_dir, "demand_scenarios")
    return scoring.score_scenarios(scenarios, model_in_service(spark, data_dir, bundle))


def heuristic_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand for the what-if scenarios without a model."""
    return scoring.heuristic_demand(load(spark, data_dir, "demand_scenarios"))


def model_sanity_check(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Check that predictions are non-negative and increase with revenue for all examples."""
    examples = encoded_examples(spark, data_dir)
    return scoring.sanity_checks(examples, model_in_service(spark, data_dir, bundle))
