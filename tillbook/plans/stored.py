"""Loaders for plan inputs that can optionally come from an upstream job's output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.features import demand_features
from tillbook.schemas import PAST_PREDICTIONS
from tillbook.sources.tables import load, load_repartitioned, open_table
from tillbook.sources.workspace import ScratchDir


@contextmanager
def stored_examples(
    spark: SparkSession, data_dir: str, path: str | None
) -> Iterator[DataFrame]:
    """Yield the feature table at ``path`` if given, otherwise build one from the invoice lines.

    A newly built table is staged in a scratch directory and is only valid inside the context.
    """
    if path:
        yield open_table(spark, path).drop("description")
        return
    lines = load_repartitioned(spark, data_dir, "invoice_lines", "invoice_no")
    with ScratchDir(spark, "examples") as scratch:
        yield scratch.stage(demand_features(lines).drop("description"))


def load_predictions(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    """Load predictions from ``path`` if given, otherwise from the ``past_predictions`` table."""
    if path:
        return open_table(spark, path).select(*PAST_PREDICTIONS.names)
    return load(spark, data_dir, "past_predictions")
