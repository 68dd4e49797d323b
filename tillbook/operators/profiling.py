"""Data profiling: missing values, summary statistics and revenue distribution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)

from tillbook.functions.money import line_revenue
from tillbook.functions.numbers import rounded_percent
from tillbook.functions.parsing import expand_struct_once
from tillbook.operators.combine import stack_aggregates
from tillbook.operators.distributions import exact_quantiles, histograms
from tillbook.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
OUTLIER_SHARE = 0.99

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_500


def null_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any.

    Empty strings count as missing, since CSV does not distinguish them from nulls.
    """

    def build_aggs(col: Column, dtype: str) -> list[Column]:
        null_count = count_if(
            col.isNull() | (col == "") if dtype == "string" else col.isNull()
        )
        null_pct = rounded_percent(null_count, count("*"))
        return [null_count.alias("null_count"), null_pct.alias("null_pct")]

    aggs = {name: build_aggs(df[i], dtype) for i, (name, dtype) in enumerate(df.dtypes)}
    return stack_aggregates(df, aggs, "column_name").filter(F.col("null_count") > 0)


def numeric_summary(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for each named expression."""
    numeric_df = _as_doubles(df, exprs)
    unpivoted = numeric_df.unpivot([], list(exprs), "column_name", "value")
    quartiles = exact_quantiles(unpivoted, "value", QUARTILES, ["column_name"])
    return (
        stack_aggregates(
            numeric_df,
            {name: _summary_aggregates(name) for name in exprs},
            "column_name",
        )
        .join(quartiles, "column_name", "left")
        .select(*_summary_columns(*QUARTILES))
    )


def approx_numeric_summary(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Like ``numeric_summary`` but in a single pass, with approximate quartiles and p99."""
    probabilities = {**QUARTILES, "p99": OUTLIER_SHARE}

    def build_aggs(name: str) -> list[Column]:
        sketch = percentile_approx(
            name, list(probabilities.values()), PERCENTILE_ACCURACY
        )
        return [*_summary_aggregates(name), sketch.alias("percentiles")]

    numeric_df = _as_doubles(df, exprs)
    stats = stack_aggregates(
        numeric_df, {name: build_aggs(name) for name in exprs}, "column_name"
    )
    percentiles = [
        F.col("percentiles")[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return stats.select(*_summary_columns(*percentiles))


def revenue_histogram(
    lines: DataFrame, bins: int = 50, cap_quantile: float = OUTLIER_SHARE
) -> DataFrame:
    """Count lines per equal-width revenue bin, clipping outliers to the exact ``cap_quantile``."""
    counts = lines.groupBy("quantity", "unit_price").count()
    revenues = materialize(
        counts.select(line_revenue().alias("revenue"), "count"), "revenues"
    )
    probabilities = {"low": 0, "cap": cap_quantile}
    low, cap = exact_quantiles(
        revenues, "revenue", probabilities, weight="count"
    ).first()
    capped = revenues.withColumn("revenue", least("revenue", lit(cap)))
    return histograms(capped, {"revenue": (low, cap)}, bins, weight="count").select(
        "bin_no", "lower_edge", "upper_edge", F.col("row_count").alias("line_count")
    )


def _as_doubles(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    doubles = [expr.cast("double").alias(name) for name, expr in exprs.items()]
    return df.select(expand_struct_once(struct(*doubles)))


def _summary_aggregates(name: str) -> list[Column]:
    return [
        count(name).alias("value_count"),
        avg(name).alias("mean_value"),
        stddev_samp(name).alias("std_value"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
    ]


def _summary_columns(*percentiles: Column | str) -> list[Column | str]:
    leading_cols = [
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
    ]
    return [*leading_cols, *percentiles, "max_value"]
