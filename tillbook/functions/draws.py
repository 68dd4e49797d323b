"""Deterministic pseudorandom values derived by hashing a seed and a row's keys.

Unlike ``rand``, results are stable across repartitioning and task retries.
``salt`` distinguishes draws that share the same seed and keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys, salt and seed to a uniformly distributed 64-bit integer."""
    return xxhash64(*keys, lit(f"{salt}:{seed}"))


def uniform(bits: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Map random bits to a double between ``low`` (inclusive) and ``high`` (exclusive)."""
    fraction = shiftrightunsigned(bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
    return fraction * (high - low) + low


def uniform_int(bits: Column, low: int, high: int) -> Column:
    """Map random bits to an integer between ``low`` and ``high``, both inclusive."""
    return pmod(bits, high - low + 1) + low
