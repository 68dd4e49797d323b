"""Strict string parsers that return null for malformed input instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    inline,
    json_array_length,
    length,
    lit,
    regexp_extract,
    rpad,
    schema_of_variant,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
)

from tillbook.functions.calendar import TIME_FORMAT
from tillbook.functions.numbers import finite_or_null

NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
SCIENTIFIC_PATTERN = r"([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)"

US_TIME_FORMAT = "M/d/yyyy H:mm"

# Validation regex for each supported timestamp format. Year 0 is rejected.
TIME_PATTERNS = {
    TIME_FORMAT: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    US_TIME_FORMAT: r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z",
}

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column) -> Column:
    """Parse a finite number as a double, allowing a sign, an exponent and surrounding spaces."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a number as a bigint, truncating the fractional part. Return null on overflow.

    The digits are never converted through a double, so identifiers above 2**53 keep full precision.
    """
    magnitude = F.abs(text.try_cast("double"))
    has_exponent = text.contains("e") | text.contains("E")
    # Append ".0" so that inputs such as ".5" still contain a digit after truncation.
    truncated = concat(substring_index(trim(text), ".", 1), lit(".0"))
    integer_part = (
        when(magnitude < 1, 0)
        .when(~has_exponent, truncated.try_cast("decimal(19,0)").try_cast("bigint"))
        .when(magnitude < 1e19, _scientific_integer_part(text).try_cast("bigint"))
    )
    return when(text.rlike(NUMBER_PATTERN), integer_part)


def _scientific_integer_part(text: Column) -> Column:
    """Return the signed integer part of a number in scientific notation, as a string."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, SCIENTIFIC_PATTERN, n) for n in range(1, 5)
    )
    digits = rpad(
        concat(integer_part, fraction),
        length(integer_part) + exponent.try_cast("int"),
        "0",
    )
    return concat(sign, lit("0"), digits)


def parse_utc_time(text: Column, *formats: str) -> Column:
    """Parse a UTC timestamp in any of ``formats``, which must be keys of ``TIME_PATTERNS``."""
    utc_text = concat(text, lit("Z"))
    attempts = [
        when(text.rlike(TIME_PATTERNS[fmt]), try_to_timestamp(utc_text, lit(f"{fmt}X")))
        for fmt in formats
    ]
    return coalesce(*attempts)


def parse_json(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value as ``data_type``. Fields with a type mismatch become null.

    ``from_json`` ignores trailing content and accepts a single object as an array, so the input is
    wrapped in an envelope ending in a sentinel field that must be parsed. It can also treat a
    syntax error as a type mismatch, so corrupt records get a separate syntax check. A suffix such
    as ``,"x":1`` is valid inside the envelope, so the input must also parse as one array element.
    """
    envelope = concat(lit('{"body":'), text, lit(',"complete":true}'))
    parsed = from_json(
        envelope,
        f"body {data_type}, complete boolean, flawed string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"},
    )
    has_valid_syntax = from_json(envelope, "complete boolean", STRICT_JSON_OPTIONS)[
        "complete"
    ]

    def extract_body(record: Column) -> Column:
        is_complete = when(record["flawed"].isNull(), record["complete"]).otherwise(
            has_valid_syntax
        )
        return when(is_complete, record["body"])

    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, transform(array(parsed), extract_body)[0])


def json_string_or_null(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced.

    With a plain projection, Spark would inline the expression into every filter that uses it.
    A generator acts as a barrier to predicate pushdown.
    """
    return explode(array(expr))


def expand_struct_once(expr: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row as in ``evaluate_once``."""
    return inline(array(expr))
