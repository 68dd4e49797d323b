"""Revenue and price aggregations for invoice lines.

Prices with cent precision are summed as 64-bit integers. This is exact, so totals and ties don't
depend on partitioning, and it is about twice as fast as Spark's high-precision decimals. A total
above 9e16 currency units may raise an overflow error under ANSI mode. Other price types are
summed without conversion, so doubles of any magnitude are supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide
from pyspark.sql.types import DecimalType

# Quantities are split into three digits in this base and summed separately, so no single line can
# overflow, even if a barcode was entered in the wrong field.
QUANTITY_BASE = 1 << 21


def line_revenue() -> Column:
    """Return quantity times unit price, without casting the price."""
    return col("quantity") * col("unit_price")


def revenue_sum(lines: DataFrame) -> Column:
    """Return an aggregate expression for the total revenue of ``lines``, as a double."""
    if not _has_cent_precision(lines):
        return F.sum(line_revenue()).cast("double")
    place_values = [QUANTITY_BASE**exponent for exponent in range(3)]
    digits = {
        place: expr(f"quantity div {place} % {QUANTITY_BASE}") for place in place_values
    }
    return (
        sum(
            F.sum(digit * _unit_price_cents()) * float(place)
            for place, digit in digits.items()
        )
        / 100
    )


def as_subtotal(revenue: Column, lines: DataFrame) -> Column:
    """Cast a ``revenue_sum`` to decimal for further aggregation if prices have cent precision."""
    return revenue.cast("decimal(38,2)") if _has_cent_precision(lines) else revenue


def price_sum(lines: DataFrame) -> Column:
    """Return an aggregate expression for the sum of unit prices in ``lines``, as a double."""
    return (
        F.sum(_unit_price_cents()) / 100
        if _has_cent_precision(lines)
        else F.sum("unit_price").cast("double")
    )


def mean_price(lines: DataFrame) -> Column:
    """Return an aggregate expression for the mean unit price, not weighted by quantity."""
    return try_divide(price_sum(lines), count("unit_price"))


def _has_cent_precision(lines: DataFrame) -> bool:
    price_type = lines.schema["unit_price"].dataType
    return isinstance(price_type, DecimalType) and price_type.scale <= 2


def _unit_price_cents() -> Column:
    return (col("unit_price") * 100).cast("bigint")
