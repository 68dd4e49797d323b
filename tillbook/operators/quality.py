"""Data quality checks that validate stored invoice lines for reporting and training."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    least,
    lit,
)
from pyspark.sql.types import StructType

from tillbook.functions.calendar import timestamp_literal, add_seconds
from tillbook.functions.numbers import rounded_percent
from tillbook.schemas import INVOICE_LINES


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and expected schema for the data quality checks."""

    more_rows_than: int = 100_000
    minimum_rows: int = 500_000
    max_age: timedelta = timedelta(hours=24)
    never_null: tuple[str, ...] = (
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
    )
    schema: StructType = field(default_factory=lambda: INVOICE_LINES)


def validity_metrics(lines: DataFrame) -> DataFrame:
    """Return one row: line count, highest column null percentage and non-positive value counts."""
    min_non_null_count = least(*[count(name) for name in lines.columns])
    return lines.agg(
        count("*").alias("line_count"),
        rounded_percent(count("*") - min_non_null_count, count("*")).alias(
            "max_null_pct"
        ),
        count_if(col("quantity") <= 0).alias("nonpositive_quantities"),
        count_if(col("unit_price") <= 0).alias("nonpositive_prices"),
    )


def quality_report(
    lines: DataFrame,
    as_of: datetime | str | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per check with its result and the overall pass rate, in a single scan.

    Freshness is evaluated at ``as_of``, which defaults to now. A missing or mistyped column fails
    the checks that depend on it instead of raising.
    """
    actual_types = {
        struct_field.name: struct_field.dataType for struct_field in lines.schema
    }

    def col_or_null(name: str) -> Column:
        return col(name) if name in actual_types else lit(None)

    def has_expected_type(name: str) -> bool:
        return actual_types.get(name) == rules.schema[name].dataType

    now = timestamp_literal(as_of) if as_of else current_timestamp()
    latest = F.max("invoice_date") if has_expected_type("invoice_date") else lit(None)
    has_null = reduce(
        or_, [col_or_null(name).isNull() for name in rules.never_null], lit(False)
    )
    checks = {
        "record_count_check": count("*") > rules.more_rows_than,
        "minimum_records": count("*") >= rules.minimum_rows,
        "data_freshness": latest
        >= add_seconds(now, -int(rules.max_age.total_seconds())),
        "schema_validation": lit(all(map(has_expected_type, rules.schema.names))),
        "null_check": count_if(has_null) == 0,
    }
    score = sum(col(name).cast("int") for name in checks) / len(checks)
    return (
        lines.agg(
            *[coalesce(check, lit(False)).alias(name) for name, check in checks.items()]
        )
        .withColumn("quality_score", score)
        .unpivot("quality_score", list(checks), "check_name", "passed")
        .select("check_name", "passed", "quality_score")
    )
