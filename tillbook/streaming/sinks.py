"""Streaming sinks. Each sink configures the writer's destination and starts the query."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.calendar import utc_date
from tillbook.operators.grouping import BUCKET
from tillbook.sources import files
from tillbook.sources.tables import PARQUET, read_table
from tillbook.streaming.aggregates import merge_partials

PERIOD, PARTS = "period", "parts"

# Some clusters disable the _SUCCESS marker, but it is needed to detect a completed staging write.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Sink(Protocol):
    """A destination for a stream."""

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start the streaming query. ``checkpoint`` is its checkpoint directory."""


class DisplaySink(Sink, Protocol):
    """A sink for inspecting a stream, which also accepts individual micro-batches."""

    def show(
        self, batch_df: DataFrame, batch_id: int, spark: SparkSession, checkpoint: str
    ) -> None:
        """Display one micro-batch. ``spark`` is the session that started the stream."""


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of each micro-batch to the console without truncating values."""

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        return writer.format("console").option("truncate", False).start()

    def show(
        self, batch_df: DataFrame, batch_id: int, spark: SparkSession, checkpoint: str
    ) -> None:
        batch_df.show(truncate=False)


@dataclass(frozen=True)
class MemorySink:
    """Exposes all output rows through a named temporary view.

    ``show`` appends each batch exactly once to a Parquet table in the checkpoint directory, which
    backs the view. ``start`` uses Spark's memory sink, which is only suitable for experimenting
    with small streams.
    """

    name: str

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        return writer.format("memory").queryName(self.name).start()

    def show(
        self, batch_df: DataFrame, batch_id: int, spark: SparkSession, checkpoint: str
    ) -> None:
        table_dir = files.join_path(checkpoint, "shown")
        batch_dir = files.join_path(table_dir, f"batch_id={batch_id}")
        if not files.exists(spark, batch_dir):
            # Write to a temporary directory and rename it, so an interrupted batch can be retried.
            temp_dir = files.join_path(checkpoint, "drafts", uuid4().hex)
            batch_df.write.parquet(temp_dir)
            files.move(spark, temp_dir, batch_dir)
        read_table(
            spark, table_dir, batch_df.schema.toNullable()
        ).createOrReplaceTempView(self.name)


@dataclass(frozen=True)
class AppendSink:
    """Appends to a table with exactly-once semantics across restarts.

    If ``name`` is set, the table is also registered in the catalog and can be queried while the
    stream runs. Use ``REFRESH TABLE`` to pick up batches added since the last query.
    """

    path: str
    partition_by: Sequence[str] = ()
    name: str | None = None
    table_format: str = PARQUET

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        writer = writer.format(self.table_format).partitionBy(*self.partition_by)
        return (
            writer.toTable(self.name, path=self.path)
            if self.name
            else writer.start(self.path)
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all committed batches."""
        return read_table(spark, self.path, schema.toNullable(), self.table_format)


@dataclass(frozen=True)
class UpsertSink:
    """Upserts into a plain Parquet table, keeping the latest row for each key.

    The table is partitioned by the UTC day or month of ``dated_by``, which must be one of the
    keys. Each batch rewrites only the affected partitions, and applying a batch is idempotent.

    If ``totals`` is set, the stream contains partial aggregates. The table stores each row's latest
    partials in an extra column and recomputes the totals when one changes. ``on_change`` is called
    with the resulting rows and the batch ID.
    """

    path: str
    keys: Sequence[str]
    dated_by: str
    by_month: bool = False
    totals: Mapping[str, str] = field(default_factory=dict)
    on_change: Callable[[DataFrame, int], None] | None = None

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        stage = files.join_path(checkpoint, "stage")
        return writer.foreachBatch(partial(self.apply, stage=stage)).start()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table using the stream's schema. The result is empty before the first batch."""
        existing_paths = [self.path] if files.exists(spark, self.path) else []
        return (
            spark.read.schema(schema)
            .parquet(*existing_paths)
            .select(*schema.names)
            .drop(BUCKET)
        )

    def apply(self, updates_df: DataFrame, batch_id: int, stage: str) -> None:
        """Upsert one micro-batch into the table.

        Partition overwrites are not atomic, so merged rows are first written to the ``stage``
        directory. An interrupted batch is recovered from there without needing the original rows.
        """
        spark = updates_df.sparkSession
        is_date = dict(updates_df.dtypes)[self.dated_by] == "date"
        day = col(self.dated_by) if is_date else utc_date(self.dated_by)
        period = (trunc(day, "month") if self.by_month else day).cast("string")
        batch_df = updates_df.withColumn(PERIOD, period).persist()
        try:
            # This action also consumes the whole batch, which Spark requires to commit its state.
            affected_partitions = {
                f"{PERIOD}={value}"
                for value in batch_df.agg(collect_set(PERIOD)).first()[0]
            }
            existing_partitions = (
                files.list_subfolders(spark, self.path)
                if files.exists(spark, self.path)
                else []
            )
            merge_paths = [
                files.join_path(self.path, name)
                for name in affected_partitions.intersection(existing_partitions)
            ]
            if merge_paths and not _is_batch_staged(spark, stage, batch_id):
                self._merge_into(stage, merge_paths, batch_df, batch_id)
            if _is_batch_staged(spark, stage, batch_id):
                self._replace_periods(
                    read_table(spark, stage, batch_df.schema.toNullable())
                )
            elif affected_partitions:
                # All affected partitions are new, so a direct write cannot lose existing rows.
                self._replace_periods(batch_df)
            if self.on_change and affected_partitions:
                target_df = self.read(spark, updates_df.schema)
                self.on_change(
                    target_df.join(
                        batch_df,
                        _build_null_safe_join_conditions(
                            self.keys, target_df, batch_df
                        ),
                        "semi",
                    ),
                    batch_id,
                )
        finally:
            batch_df.unpersist()

    def _merge_into(
        self, stage: str, partition_paths: list[str], batch_df: DataFrame, batch_id: int
    ) -> None:
        reader = batch_df.sparkSession.read.schema(self._whole(batch_df).schema)
        existing_df = reader.option("basePath", self.path).parquet(*partition_paths)
        join_keys = self.keys
        if self.totals:
            existing_df = (
                existing_df.drop(*self.totals).select("*", inline(PARTS)).drop(PARTS)
            )
            join_keys = [*join_keys, BUCKET]
        merged_df = batch_df.unionByName(
            existing_df.join(
                batch_df,
                _build_null_safe_join_conditions(join_keys, existing_df, batch_df),
                "anti",
            )
        )
        writer = merged_df.withColumn("batch_id", lit(batch_id)).write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            stage, "overwrite", "batch_id"
        )

    def _whole(self, df: DataFrame) -> DataFrame:
        partials_col = collect_list(struct(BUCKET, *self.totals)).alias(PARTS)
        return merge_partials(df, self.totals, partials_col) if self.totals else df

    def _replace_periods(self, df: DataFrame) -> None:
        writer = self._whole(df).hint("rebalance", PERIOD).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=PERIOD)


def _build_null_safe_join_conditions(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> list[Column]:
    return [left[key].eqNullSafe(right[key]) for key in keys]


def _is_batch_staged(spark: SparkSession, stage: str, batch_id: int) -> bool:
    required_entries = (f"batch_id={batch_id}", "_SUCCESS")
    return all(
        files.exists(spark, files.join_path(stage, entry)) for entry in required_entries
    )
