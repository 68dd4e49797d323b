"""Utilities for running NumPy code in Spark tasks on bounded-size Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import chunk_by_size, find_run_offsets

ColumnArrays = Mapping[str, Any]

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Spark's default is 64 MB, but each task holds several off-heap copies of a batch.
BATCH_BYTES = 4 * CHUNK_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless a limit is already configured.

    Rows are never split. Spark reads the setting at execution time, so it is not restored.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``chunk_bytes`` each, without splitting any text."""
    return chunk_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 64, chunk_bytes
    )


def make_text_udf(
    func: Callable[[pa.Array], ColumnArrays],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that maps each text to a struct described by ``schema_ddl``.

    ``func`` receives a chunk of non-null texts and returns one array per field.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        table = pa.Table.from_batches(
            [to_record_batch(result, arrow_schema) for result in results], arrow_schema
        )
        return table.to_struct_array().combine_chunks()

    return lambda column: arrow_udf(process_texts, spark_schema)(sanitize_text(column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.drop(*field_names).select(
        "*", *[struct[name].alias(name) for name in field_names]
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields arrays keyed by column name."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns listed in ``schema``."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            combined = pa.concat_batches(pending)
            last_group_start = find_group_offsets(combined, *keys)[-2]
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def find_group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the group boundary offsets of a batch sorted by integer ``keys``."""
    return find_run_offsets(*[batch[key].to_numpy() for key in keys])


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(binary_type, len(matrix), buffers).cast(pa.binary())


def from_binary(column: pa.Array, dtype) -> np.ndarray:
    """Deserialize the output of ``to_binary`` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(column.to_numpy(False)), dtype).reshape(
        len(column), -1
    )
