"""Feature tables, label encodings and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs.reports import refresh_features
from tillbook.modelling import examples
from tillbook.modelling.examples import KEYS, SEED, TARGET, LabelEncodings
from tillbook.operators import features as demand
from tillbook.operators.profiling import numeric_summary
from tillbook.plans.stored import stored_examples
from tillbook.sources import files
from tillbook.sources.tables import from_records, load, load_repartitioned, write_table
from tillbook.sources.workspace import ScratchDir, new_dir, materialize


def demand_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training table of demand per product, country and day."""
    path = files.join_path(out_dir or new_dir(spark, "features"), "demand_features")
    return write_table(
        demand.demand_features(_load_invoice_lines(spark, data_dir)), path
    )


def demand_target_summary(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Return summary statistics and exact quartiles of units sold in a stored feature table."""
    with stored_examples(spark, data_dir, features) as examples_df:
        summary = numeric_summary(examples_df, {TARGET: col(TARGET)})
        return from_records(spark, summary.collect(), summary.schema.toNullable())


def product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product, country and day, including rows with a null country."""
    return demand.product_daily(_load_invoice_lines(spark, data_dir))


def feature_batch_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lag feature, country, daily and monthly tables, and return the lag features."""
    lines = load(spark, data_dir, "invoice_lines")
    return refresh_features(lines, out_dir or new_dir(spark, "features"))[
        "lag_features"
    ]


def feature_stats(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return lag feature means for the top ``k`` countries by feature row count."""
    daily = demand.daily_units(load(spark, data_dir, "invoice_lines"))
    return demand.feature_stats(demand.lag_features(daily), k)


def encode_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply label encodings that index products and countries in sort order."""
    keys = materialize(_load_demand_targets(spark, data_dir).select(*KEYS), "examples")
    path = files.join_path(out_dir or new_dir(spark, "labels"), "encodings")
    return LabelEncodings.fit(keys, path).encode(keys)


def encoded_examples(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Return every example with its target and all ten features, encoded as model input."""
    with stored_examples(spark, data_dir, features) as examples_df, ScratchDir(
        spark, "labels"
    ) as scratch:
        return materialize(
            LabelEncodings.fit(examples_df, scratch.new_dir()).encode(examples_df),
            "encoded",
        )


def time_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Split the examples chronologically so that models are tested on later sales."""
    targets = materialize(_load_demand_targets(spark, data_dir), "examples")
    return targets.withColumn(
        "split_name", examples.time_split(targets, train_share).side
    )


def random_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign a random train/test split that is deterministic for a given seed."""
    targets = _load_demand_targets(spark, data_dir)
    return targets.withColumn("split_name", examples.random_split(test_share, seed))


def _load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "invoice_lines", "invoice_no")


def _load_demand_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_targets(load(spark, data_dir, "invoice_lines"))
