"""Run the streaming jobs over stored messages and requests until all input is processed."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.modelling.bundle import model_in_service
from tillbook.operators import monitoring
from tillbook.operators.messages import parse_messages
from tillbook.schemas import INPUT_TABLES
from tillbook.sources import files
from tillbook.sources.tables import has_few_splits, input_path, load, stream_table
from tillbook.sources.topics import FolderTopic
from tillbook.sources.workspace import ScratchDir, new_dir
from tillbook.streaming import aggregates, jobs
from tillbook.streaming.replay import bucket_by_period, bucket_by_equal_spans, replay

_archive_windows = partial(jobs.country_windows, by_month=True)


def stream_country_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue, lines and customers by country in 1-hour windows sliding by 30 minutes."""
    messages = _read_input_stream(spark, data_dir, "invoice_messages")
    return (
        _archive_windows(messages, out_dir or new_dir(spark, "windows")).run().result()
    )


def stream_country_windows_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the country windows with approximate customer counts to bound per-window state."""
    messages = _read_input_stream(spark, data_dir, "invoice_messages")
    job = _archive_windows(messages, out_dir or new_dir(spark, "windows"), exact=False)
    return job.run().result()


def country_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the country windows in batch, including late events that streaming would drop."""
    return aggregates.country_windows(
        parse_messages(load(spark, data_dir, "invoice_messages"))
    )


def stream_parse_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Decode the messages into a named table without cleaning them."""
    name = name or f"parsed_messages_{uuid.uuid4().hex}"
    messages = _read_input_stream(spark, data_dir, "invoice_messages")
    jobs.decode_messages(messages, out_dir or new_dir(spark, "parsed"), name).run()
    spark.catalog.refreshTable(name)
    return spark.table(name)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Score a stream of single prediction requests with the serving model."""
    model = model_in_service(spark, data_dir, bundle)
    requests = _read_input_stream(spark, data_dir, "score_requests")
    return (
        jobs.score_requests(requests, model, out_dir or new_dir(spark, "answers"))
        .run()
        .result()
    )


def message_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the topic's hourly message counts and average throughput since the first message."""
    messages = FolderTopic(input_path(data_dir, "invoice_messages")).stream(spark)
    hourly_counts = (
        jobs.arrivals(messages, out_dir or new_dir(spark, "arrivals")).run().result()
    )
    return monitoring.message_throughput(hourly_counts)


def stream_windows_with_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Replay the messages through the country windows, dropping late events for closed windows."""
    archive = load(spark, data_dir, "invoice_messages")
    return _replay_job(_archive_windows, archive, bucket_by_period(period), out_dir)


def stream_ingest_invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Clean and ingest replayed messages as invoice lines, exactly once across restarts."""
    archive = load(spark, data_dir, "invoice_messages")
    return _replay_job(
        jobs.ingest_lines, archive, bucket_by_equal_spans(archive, deliveries), out_dir
    )


def stream_daily_summary_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the messages and upsert the daily summary, updating earlier days for late events."""
    archive = load(spark, data_dir, "invoice_messages")
    return _replay_job(
        jobs.daily_summary, archive, bucket_by_equal_spans(archive, deliveries), out_dir
    )


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, repartitioning by ID to use all cores if it has few splits."""
    stream = stream_table(spark, input_path(data_dir, name), INPUT_TABLES[name])
    if has_few_splits(load(spark, data_dir, name)):
        return stream.repartition(
            spark.sparkContext.defaultParallelism, stream.columns[0]
        )
    return stream


def _replay_job(
    job_factory: Callable[[DataFrame, str], jobs.StreamJob],
    archive: DataFrame,
    batch_key: Column,
    out_dir: str | None,
) -> DataFrame:
    """Restart a job from its checkpoint for each replay batch and return its output table.

    If ``out_dir`` is set, the batches are also persisted there, so a later call resumes where the
    previous one stopped.
    """
    spark = archive.sparkSession
    job_dir = out_dir or new_dir(spark, "replay")
    with ScratchDir(spark, "deliveries") as scratch:
        batches_dir = (
            files.join_path(out_dir, "deliveries") if out_dir else scratch.new_dir()
        )
        for topic in replay(archive, batches_dir, batch_key):
            job = job_factory(topic.stream(spark), job_dir).run()
    return job.result()
