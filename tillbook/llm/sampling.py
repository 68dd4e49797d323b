"""Bounded, hash-based samples for model fitting. They depend on row values, not on partitioning."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)


def hash_uniform(*keys: str | Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def downsample(df: DataFrame, size: int, *keys: str | Column) -> DataFrame:
    """Sample about ``size`` rows, or all rows if there are fewer, without repartitioning."""
    return df.filter(hash_uniform(*keys) < size / max(df.count(), 1))


def downsample_balanced(
    df: DataFrame,
    size: int,
    label_col: str,
    label_counts: Mapping[str, int],
    *keys: str | Column,
) -> DataFrame:
    """Like ``downsample``, but stratified by ``label_col`` with the same target size per label.

    ``label_counts`` maps each label to its row count.
    """
    fractions = lit(
        [size / len(label_counts) / count for count in label_counts.values()]
    ).cast("array<double>")
    fraction_by_label = map_from_arrays(
        lit(list(label_counts)).cast("array<string>"), fractions
    )
    return df.filter(hash_uniform(*keys) < fraction_by_label[col(label_col)])


def collect_sample(df: DataFrame, size: int, *keys: str | Column) -> pa.Table:
    """Collect at most ``size`` rows to the driver as an Arrow table, ordered by key hash."""
    return (
        downsample(df, 2 * size, *keys)
        .orderBy(hash_uniform(*keys))
        .limit(size)
        .toArrow()
    )
