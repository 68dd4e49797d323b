"""Helpers for unioning DataFrames and stacking aggregates as rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def stack(dfs_by_name: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_batches(
        *[
            df.select(lit(name).alias(name_column), "*")
            for name, df in dfs_by_name.items()
        ]
    )


def stack_aggregates(
    df: DataFrame, aggs_by_name: Mapping[str, Sequence[Column]], name_column: str
) -> DataFrame:
    """Return one row for each named list of global aggregates.

    All aggregates are computed in a single pass. Every row is returned even if the input is empty.
    """
    structs = [
        struct(lit(name).alias(name_column), *aggs)
        for name, aggs in aggs_by_name.items()
    ]
    return df.agg(array(*structs).alias("parts")).select(inline("parts"))
