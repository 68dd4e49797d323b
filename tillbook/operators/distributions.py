"""Exact quantiles and equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillbook.operators.ordering import with_offsets

Number = float | Decimal


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, with one column for each named probability.

    The quantile for probability ``p`` is the value at position ``p * (n - 1)``, using linear
    interpolation. Nulls are ignored, and ``weight`` names an optional frequency column. Spark's
    ``percentile`` gives the same results but holds all distinct values of a group in one task.
    """

    def get_position(p: float, total: Column) -> Column:
        return lit(Decimal(str(p))) * (total - 1)

    def get_bounding_offsets(total: Column) -> list[Column]:
        positions = [get_position(p, total) for p in probabilities.values()]
        return [
            round_fn(position) for position in positions for round_fn in (floor, ceil)
        ]

    def interpolate_quantile(p: float) -> Column:
        position = get_position(p, col("total"))
        lower = F.max(when(col("offset") <= floor(position), col(value_col)))
        upper = F.max(when(col("offset") <= ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position % 1)

    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(_weighted_count(weight))
    )
    ranked = with_offsets(
        counts, [value_col], group_cols, weight="count", near=get_bounding_offsets
    )
    return ranked.groupBy(*group_cols).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def histograms(
    df: DataFrame,
    ranges: Mapping[str, tuple[Number | None, Number | None]],
    bins: int,
    weight: str | None = None,
) -> DataFrame:
    """Compute equal-width histograms for several columns over the given ranges in a single pass.

    Returns ``column_name``, ``bin_no`` (1-based), both edges and ``row_count``, including empty
    bins. Bins include their lower edge, and the last also counts values at or above its upper edge.
    A zero-width range is widened by 0.5 on each side, and a null range produces no rows.
    """
    bin_structs, range_structs = [], []
    for name, (start, end) in ranges.items():
        low, high = lit(start), lit(end)
        if start == end:
            low = low - Decimal("0.5")
            high = high + Decimal("0.5")
        label = lit(name).alias("column_name")
        bin_structs.append(
            struct(label, _bin_number(col(name), low, high, bins).alias("bin_no"))
        )
        range_structs.append(
            struct(
                label,
                low.cast("double").alias("low"),
                high.cast("double").alias("high"),
            )
        )

    def get_bin_edge(edge_index: Column) -> Column:
        edge = col("low") + (col("high") - col("low")) * edge_index / bins
        return when(edge_index == bins, col("high")).otherwise(edge)

    binned = df.select("*", inline(array(*bin_structs)))
    counts = binned.groupBy("column_name", "bin_no").agg(_weighted_count(weight))
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).select(
        col("id").cast("int").alias("bin_no"), inline(array(*range_structs))
    )
    return (
        all_bins.filter(col("low").isNotNull())
        .join(counts, ["column_name", "bin_no"], "left")
        .select(
            "column_name",
            "bin_no",
            get_bin_edge(col("bin_no") - 1).alias("lower_edge"),
            get_bin_edge(col("bin_no")).alias("upper_edge"),
            coalesce("count", lit(0)).alias("row_count"),
        )
    )


def _weighted_count(weight: str | None) -> Column:
    return (F.sum(weight) if weight else count("*")).alias("count")


def _bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    # Scale and subtract the remainder before dividing to avoid rounding errors at or near bin edges.
    scaled = (value - low) * bins
    range_width = high - low
    bin_index = F.round((scaled - scaled % range_width) / range_width).cast("int")
    return when(value >= high, bins).when(value >= low, least(bin_index + 1, lit(bins)))
