"""Table file statistics, version history, and scaled-up or synthetic sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import synthetic
from tillbook.operators.lines import filter_sales
from tillbook.sources import files
from tillbook.sources.csv import write_csv
from tillbook.sources.tables import (
    file_stats,
    input_path,
    load,
    read_table,
    write_table,
)
from tillbook.sources.versions import SnapshotTable
from tillbook.sources.workspace import new_dir


def table_file_stats(
    spark: SparkSession, data_dir: str, table: str = "invoice_lines"
) -> DataFrame:
    """Return an input table's row, column and file counts and its size in bytes."""
    return file_stats(read_table(spark, input_path(data_dir, table)))


def table_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all lines to a versioned table, overwrite it with sales only and return its history."""
    lines = load(spark, data_dir, "invoice_lines")
    table = SnapshotTable(
        spark, files.join_path(out_dir or new_dir(spark, "versions"), "lines")
    )
    table.overwrite(lines)
    table.overwrite(filter_sales(lines))
    return table.history()


def scale_up_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_rows: int = 15_000_000,
    seed: int = 42,
) -> DataFrame:
    """Write shifted copies of the history to reach ``target_rows`` and return totals per copy."""
    scaled_lines = synthetic.scale_up(
        load(spark, data_dir, "invoice_lines"), target_rows, seed
    )
    path = files.join_path(out_dir or new_dir(spark, "scaled"), "lines")
    return synthetic.copy_totals(write_table(scaled_lines, path))


def synthesize_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Write clean synthetic sales as CSV. ``size`` defaults to the source table's row count."""
    lines = load(spark, data_dir, "invoice_lines")
    synthetic_lines = synthetic.synthesize_lines(
        lines, lines.count() if size is None else size, seed
    )
    write_csv(
        synthetic_lines, files.join_path(out_dir or new_dir(spark, "stand-in"), "lines")
    )
    return synthetic_lines
