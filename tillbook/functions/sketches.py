"""Approximate distinct counts in a fixed amount of memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64


def distinct_sketch(value: Column, precision: int) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch with 2**precision registers.

    Values are hashed first because the sketch ignores empty strings and supports only a few types.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)
