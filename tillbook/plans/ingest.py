"""Ingest and publish sales data across CSV exports, the message topic and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs.chains import run_csv_to_lakehouse
from tillbook.jobs.ingest import load_csv_export, load_topic
from tillbook.operators import cleaning, messages
from tillbook.operators.lines import with_calendar, with_double_money, with_revenue
from tillbook.operators.periods import monthly_control_totals
from tillbook.sources import files
from tillbook.sources.csv import EXPORT_HEADERS, write_csv
from tillbook.sources.tables import (
    ORC,
    append_table,
    input_path,
    load,
    load_repartitioned,
    write_table,
)
from tillbook.sources.topics import FolderTopic, Topic
from tillbook.sources.workspace import ScratchDir, new_dir, materialize


def clean_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the stored raw export, with typed columns and revenue."""
    return cleaning.clean_raw(load(spark, data_dir, "raw_invoice_lines"))


def csv_load_and_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw export to CSV files, load them, and store the valid lines with revenue."""
    out_dir = out_dir or new_dir(spark, "csv-load")
    export_path = _write_csv_export(spark, data_dir, files.join_path(out_dir, "export"))
    return load_csv_export(spark, export_path, out_dir).table


def calendar_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all lines to CSV with revenue and calendar columns, and read them back."""
    lines = load_repartitioned(spark, data_dir, "invoice_lines", "invoice_no")
    path = files.join_path(out_dir or new_dir(spark, "csv"), "lines")
    return write_csv(with_calendar(with_double_money(with_revenue(lines))), path)


def append_cleaned_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invoice history, append the cleaned export, and return monthly control totals."""
    path = files.join_path(out_dir or new_dir(spark, "append"), "lines")
    # Use doubles because exports have sub-cent prices that the history's decimal type would round.
    write_table(with_double_money(load(spark, data_dir, "invoice_lines")), path)
    batch = cleaning.clean_raw(load(spark, data_dir, "raw_invoice_lines"))
    return monthly_control_totals(append_table(batch, path))


def publish_invoice_messages(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the invoice history as JSON messages keyed by product, and read them back."""
    topic = topic or FolderTopic(new_dir(spark, "topic"))
    lines = load_repartitioned(spark, data_dir, "invoice_lines", "invoice_no")
    topic.publish(messages.encode_messages(lines))
    delivered = messages.with_payload_fields(
        topic.read(spark).select("message_key", "payload")
    )
    return delivered.withColumn("customer_id", col("customer_id").try_cast("bigint"))


def topic_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery statistics and malformed message counts per sales topic partition."""
    return messages.delivery_check(load(spark, data_dir, "invoice_messages"))


def topic_to_lakehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fully refresh the line, feature and summary tables from the topic, and return the lines."""
    topic = FolderTopic(input_path(data_dir, "invoice_messages"))
    return load_topic(spark, topic, out_dir or new_dir(spark, "lakehouse"))["lines"]


def export_to_lakehouse_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_format: str = ORC,
) -> DataFrame:
    """Ingest the raw export through a topic into tables and reports, and reconcile the stages."""
    out_dir = out_dir or new_dir(spark, "lakehouse")
    with ScratchDir(spark, "transit") as scratch:
        export_path = _write_csv_export(spark, data_dir, scratch.new_dir())
        topic = FolderTopic(scratch.new_dir())
        return materialize(
            run_csv_to_lakehouse(spark, export_path, topic, out_dir, table_format),
            "stages",
        )


def _write_csv_export(spark: SparkSession, data_dir: str, path: str) -> str:
    raw = load_repartitioned(spark, data_dir, "raw_invoice_lines", "invoice")
    write_csv(raw.toDF(*EXPORT_HEADERS), path)
    return path
