"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import INPUT_TABLES


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL on DuckDB, with a view for each input table present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_naive_utc(table: pa.Table | DataFrame) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving order."""
    return list(zip(*[column.to_pylist() for column in to_naive_utc(table).columns]))


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = sorted(rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        is_equal = left == right or (
            len(left) == len(right) and all(map(_close, left, right))
        )
        assert is_equal, f"{left} instead of {right}"


def assert_matches_sql(actual: pa.Table | DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result."""
    actual_table = to_naive_utc(actual)
    expected_table = to_naive_utc(run_duckdb_sql(data_dir, sql))
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, rows(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
