"""Single-pass exact distinct counts for high-cardinality, possibly skewed grouping keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, size, when

BUCKET = "bucket"


def totals_by_bucket(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    distinct: Mapping[str, str],
    buckets: int,
) -> DataFrame:
    """Compute additive partial ``measures`` and non-null distinct counts per group and hash bucket.

    Each value hashes to one ``bucket``, which spreads skewed groups across tasks without double
    counting. Each row is replicated for every additional distinct column, with everything but the
    keys and that column set to null, so the measures must ignore nulls. This also works on
    streaming DataFrames, which do not support ``countDistinct``.
    """
    col_indices = {column: index for index, column in enumerate(distinct.values())}
    non_key_cols = [name for name in df.columns if name not in keys]
    expanded = df.select(
        "*", explode(lit(list(col_indices.values()))).alias("_turn")
    ).select(
        *keys,
        *[
            when(col("_turn") == col_indices.get(name, 0), col(name)).alias(name)
            for name in non_key_cols
        ],
    )
    bucketed = expanded.withColumn(BUCKET, pmod(F.hash(*col_indices), buckets))
    distinct_counts = [
        size(collect_set(name)).cast("long").alias(alias)
        for alias, name in distinct.items()
    ]
    return bucketed.groupBy(*keys, BUCKET).agg(*measures, *distinct_counts)
