"""Arithmetic helpers that avoid floating-point error and dependence on row order."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    try_divide,
    try_sum,
    when,
)

EXACT_DECIMAL_TYPE = "decimal(32,6)"

# Relative tolerance for the error accumulated when summing doubles.
FLOAT_TOLERANCE = 1e-12


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return (_to_column(value) > float("-inf")) & (_to_column(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _to_column(value))


def exact(amount: Column | str) -> Column:
    """Cast to a decimal with scale 6, or return null if not representable within tolerance."""
    as_decimal = _to_column(amount).try_cast(EXACT_DECIMAL_TYPE)
    as_double = _to_column(amount).cast("double")
    return when(
        F.abs(as_decimal.cast("double") - as_double)
        <= FLOAT_TOLERANCE * F.abs(as_double),
        as_decimal,
    )


def exact_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum doubles, avoiding floating-point error if ``exact`` can convert all of them."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    as_decimal = exact(amount)
    all_exact = apply_window(count(as_decimal)) == apply_window(count(amount))
    decimal_sum = when(all_exact, apply_window(try_sum(as_decimal)).cast("double"))
    return coalesce(decimal_sum, apply_window(F.sum(amount)).cast("double"))


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract doubles, avoiding floating-point error if ``exact`` can convert both."""
    return coalesce((exact(left) - exact(right)).cast("double"), left - right)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2, factor: int = 1
) -> Column:
    """Return ``factor`` times the quotient, rounded half away from zero, or null if undefined.

    Dividing and then rounding causes double rounding, which can round up a value just below the
    midpoint. Truncating the exact quotient at one extra decimal place avoids this. Falls back to
    doubles for amounts that ``exact`` cannot convert, and for quotients too large for a double to
    represent their fractional part.
    """
    scale = 10 ** (places + 1)
    dividend = _to_column(numerator)
    divisor = _to_column(denominator)
    approx_ratio = try_divide(dividend.cast("double"), divisor.cast("double")) * factor
    truncated = call_function("div", exact(dividend) * (scale * factor), exact(divisor))
    exact_ratio = when(
        F.abs(approx_ratio) * scale < 1e18, F.round(truncated, -1) / scale
    )
    return coalesce(exact_ratio, F.round(approx_ratio, places))


def rounded_percent(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in ``rounded_ratio``."""
    return rounded_ratio(part, total, places, factor=100)
