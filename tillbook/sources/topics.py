"""Keyed message topics, backed by Kafka or by a directory that emulates a broker.

Both accept ``message_key`` and ``payload`` columns and return the ``INVOICE_MESSAGES`` schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    encode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
)

from tillbook.schemas import INVOICE_MESSAGES
from tillbook.session import changed_settings
from tillbook.sources import files
from tillbook.sources.tables import read_table, stream_table

# A Kafka message ID stores the partition in this many low bits and the offset in the rest.
PARTITION_BITS = 16

# Limit on open files per publishing task. They split the memory of one default-sized row group.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 128 << 20


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish compressed messages, partitioned by message key."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic, starting from the earliest."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet table, for archiving and for running without a broker.

    Concurrent publishers are not supported. ``options`` are passed to the file stream source, e.g.
    ``maxBytesPerTrigger`` to split a large backlog into several micro-batches.
    """

    path: str
    partitions: int = 3
    compression: str = "zstd"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        first_id = self._next_id(messages.sparkSession)
        # Every task writes its own files into each partition, so a hot key needs no shuffle.
        records_df = messages.select(
            (monotonically_increasing_id() + first_id).alias("message_id"),
            pmod(F.hash("message_key"), self.partitions).alias("topic_partition"),
            current_timestamp().alias("arrived_at"),
            "message_key",
            "payload",
        )
        writer = records_df.write.partitionBy("topic_partition")
        settings = {}
        if self.partitions <= MAX_OPEN_FILES:
            # One open writer per partition avoids buffering and sorting all of a task's messages.
            # Spark falls back to sorting as soon as the limit is reached, so allow one extra.
            settings["spark.sql.maxConcurrentOutputFileWriters"] = str(
                self.partitions + 1
            )
            writer = writer.option(
                "parquet.block.size", ROW_GROUP_BYTES // self.partitions
            )
        with changed_settings(messages.sparkSession, settings):
            writer.parquet(self.path, mode="append", compression=self.compression)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, INVOICE_MESSAGES)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_table(spark, self.path, INVOICE_MESSAGES, **self.options)

    def _next_id(self, spark: SparkSession) -> int:
        if not files.exists(spark, self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("message_id") + 1, lit(0))).first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. for security, rate limits or offsets.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        options = self._options({"topic": self.name, "kafka.compression.type": "gzip"})
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._source_options(spark, "earliest")
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._source_options(spark, "latest")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _source_options(
        self, spark: SparkSession, starting_offsets: str
    ) -> dict[str, str]:
        # Topics have few partitions and one holds the hot key, so split offset ranges across tasks.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        defaults = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": min_partitions,
        }
        return self._options(defaults)

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encode messages as the UTF-8 ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages.select(
        encode("message_key", "UTF-8").alias("key"),
        encode("payload", "UTF-8").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )
