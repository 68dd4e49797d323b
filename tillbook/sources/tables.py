"""Table readers and writers. Defaults to Parquet, but supports any format with a connector."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tillbook.concurrency import run_concurrently
from tillbook.schemas import INPUT_TABLES, FLEXIBLE_TYPE_COLUMNS
from tillbook.session import SHUFFLE_PARTITIONS
from tillbook.sources import files

PARQUET, ORC, DELTA = "parquet", "orc", "delta"
FEW_SPLITS_THRESHOLD = 2
MAX_SAMPLED_FILES = 64


def input_path(data_dir: str, name: str, table_format: str = PARQUET) -> str:
    """Return a table's path in ``data_dir``: ``<name>.parquet``, or ``<name>`` in other formats."""
    return files.join_path(
        data_dir, f"{name}.parquet" if table_format == PARQUET else name
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from ``data_dir`` using its declared schema."""
    (path, table_format), schema = (
        _find_input(spark, data_dir, name),
        INPUT_TABLES[name],
    )
    if name in FLEXIBLE_TYPE_COLUMNS:
        stored_schema = read_table(spark, path, table_format=table_format).schema
        overrides = {
            field.name: field
            for field in stored_schema
            if field.name in FLEXIBLE_TYPE_COLUMNS[name]
        }
        schema = StructType([overrides.get(field.name, field) for field in schema])
    return read_table(spark, path, schema, table_format)


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Load an input table from ``data_dir``, inferring the schema from its files."""
    path, table_format = _find_input(spark, data_dir, name)
    return read_table(spark, path, table_format=table_format)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, detecting whether it is Parquet, ORC or Delta."""
    return read_table(spark, path, table_format=detect_table_format(spark, path))


def detect_table_format(spark: SparkSession, path: str) -> str:
    """Detect a table's format from its files."""
    if files.exists(spark, files.join_path(path, "_delta_log")):
        return DELTA
    return ORC if files.find_first_data_file(spark, path).endswith(".orc") else PARQUET


def _find_input(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    parquet_path = input_path(data_dir, name)
    bare_path = files.join_path(data_dir, name)
    if not files.exists(spark, bare_path):
        return parquet_path, PARQUET
    if files.exists(spark, parquet_path):
        raise ValueError(
            f"both {parquet_path} and {bare_path} exist; remove the one that is out of date"
        )
    return bare_path, detect_table_format(spark, bare_path)


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Load an input table and repartition it by ``key`` if it has few input splits."""
    return repartition_small_scan(load(spark, data_dir, name), key)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table scan for expensive per-row work, such as parsing or writing text.

    A scan that would run in only one or two tasks is repartitioned by ``key`` across all cores.
    Larger tables already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, key) if has_few_splits(df) else df


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into partitions small enough to sort without spilling.

    Adaptive query execution coalesces small partitions but does not split large ones, so this uses
    more than the session's shuffle partition count if each would exceed ``bytes_per_task`` of input.
    """
    num_partitions = math.ceil(_estimate_input_bytes(rows) / bytes_per_task)
    is_large = num_partitions > int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        rows.repartition(num_partitions, *keys) if is_large else rows.repartition(*keys)
    )


def _estimate_input_bytes(rows: DataFrame) -> float:
    """Estimate the total size of a DataFrame's input files from a sample."""
    paths = sorted(rows.inputFiles())
    sizes = []
    for uri in paths[:: len(paths) // MAX_SAMPLED_FILES + 1]:
        fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, unquote(uri))
        sizes.append(fs.getFileStatus(hadoop_path).getLen())
    return sum(sizes) / max(len(sizes), 1) * len(paths)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a table scan has so few input splits that most cores would be idle."""
    return df.rdd.getNumPartitions() <= FEW_SPLITS_THRESHOLD


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    table_format: str = PARQUET,
) -> DataFrame:
    """Read a table. Passing ``schema`` skips inference from file footers and sets column order."""
    reader = spark.read.format(table_format)
    if schema is None:
        return reader.load(path)
    if table_format != DELTA:
        reader = reader.schema(schema)
    return reader.load(path).to(schema)


def from_records(
    spark: SparkSession, records: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame of literals from a few records, such as scores or coefficients.

    Unlike ``createDataFrame`` on a list, this needs no Python workers and yields one partition.
    """
    struct_type = (
        schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    )
    structs = [
        struct(*[lit(value) for value in record]).cast(struct_type)
        for record in records
    ]
    struct_array = array(*structs).cast(ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(struct_array))


def stream_table(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet table as a stream: existing files first, then new files as they arrive."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    table_format: str = PARQUET,
) -> DataFrame:
    """Write ``rows`` to ``path`` and read the table back, truncating the lineage."""
    writer = (
        rows.write.format(table_format)
        .mode(mode)
        .option("partitionOverwriteMode", "static")
    )
    writer.save(path, partitionBy=list(partition_by) or None)
    return read_table(rows.sparkSession, path, rows.schema.toNullable(), table_format)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, table_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Overwrite the named tables under ``folder`` concurrently and read them back."""
    write_tasks = {
        name: partial(
            write_table, df, files.join_path(folder, name), table_format=table_format
        )
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)


def append_table(
    batch_df: DataFrame, path: str, table_format: str = PARQUET
) -> DataFrame:
    """Append a batch to an unpartitioned table, casting columns by name to the table's schema."""
    target_schema = read_table(
        batch_df.sparkSession, path, table_format=table_format
    ).schema
    aligned_df = batch_df.select(
        *[col(field.name).cast(field.dataType) for field in target_schema]
    )
    return write_table(aligned_df, path, mode="append", table_format=table_format)


def file_stats(df: DataFrame) -> DataFrame:
    """Return one row of size and layout statistics for a direct table scan. Reads no column data."""
    per_file_df = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    return per_file_df.agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("file_count"),
        coalesce(F.sum("file_size"), lit(0)).alias("total_bytes"),
        coalesce(F.max("count"), lit(0)).alias("largest_file_rows"),
    )
