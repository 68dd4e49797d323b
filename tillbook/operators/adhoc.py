"""Read-only ad hoc SQL queries over named views, with results formatted for display."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DataType, DecimalType, FractionalType

MAX_ROWS = 20

# Query plan nodes that can have side effects: shell scripts and Java method calls.
SIDE_EFFECT_CLASS_SUFFIXES = (
    ".ScriptTransformation",
    ".CallMethodViaReflection",
    ".TryReflect",
)


class QueryRejectedError(ValueError):
    """Raised when the SQL is not a single read-only query."""


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame under its name as a session-scoped temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def describe_view(spark: SparkSession, name: str) -> str:
    """Return a one-line description of a view's name and schema."""
    columns = ", ".join(
        f"{column} {data_type}" for column, data_type in spark.table(name).dtypes
    )
    return f"{name}({columns})"


def run_sql(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    max_rows: int | None = MAX_ROWS,
) -> DataFrame:
    """Return up to ``max_rows`` rows of a query, rounded to two decimals and with NaN as null.

    ``:name`` markers are bound to ``parameters`` as values. ``max_rows`` applies on top of any
    limit in the query, and ``None`` disables it. A query can read anything the session can.
    """
    # Spark's grammar only accepts a query inside parentheses, so commands fail before executing.
    wrapped_sql = f"(\n{sql.strip().removesuffix(';')}\n)"
    try:
        result_df = spark.sql(wrapped_sql, args=dict(parameters or {}))
    except ParseException as error:
        raise QueryRejectedError(
            "only a single, well-formed query is allowed"
        ) from error
    plan = result_df._jdf.queryExecution().analyzed().toJSON()
    if any(f'{suffix}"' in plan for suffix in SIDE_EFFECT_CLASS_SUFFIXES):
        raise QueryRejectedError("a query may not run scripts or call Java methods")

    limited_df = result_df if max_rows is None else result_df.limit(max_rows)
    # The result may have duplicate column names, so reference columns by position.
    renamed_df = limited_df.toDF(
        *[f"_{position}" for position in range(len(limited_df.columns))]
    )
    normalized_cols = [
        _normalize_value(col(field.name), field.dataType) for field in renamed_df.schema
    ]
    return renamed_df.select(*normalized_cols).toDF(*limited_df.columns)


def _normalize_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return F.round(value, 2).cast("double")
    if isinstance(data_type, FractionalType):
        # Cast via string so that a 32-bit float keeps its displayed digits when widened to double.
        return when(~isnan(value), F.round(value.cast("string").cast("double"), 2))
    return value
