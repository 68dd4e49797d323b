"""Sales analytics on Spark: run a query or batch job, load an export, or start a streaming job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Sequence
from functools import partial
from threading import Event
from typing import Any

from pyspark.sql import SparkSession

from tillbook.jobs.ingest import load_csv_export, load_topic
from tillbook.plans.catalog import all_plans
from tillbook.session import LARGE_STATE_SETTINGS, build_session
from tillbook.sources import files
from tillbook.sources.tables import PARQUET, write_table
from tillbook.sources.topics import FolderTopic, KafkaTopic, Topic
from tillbook.streaming import jobs
from tillbook.streaming.sinks import ConsoleSink

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "country-windows": jobs.country_windows,
    "country-windows-approx": partial(jobs.country_windows, exact=False),
    "daily-summary": jobs.daily_summary,
    "arrivals": jobs.arrivals,
    "ingest-lines": jobs.ingest_lines,
    "decode-messages": jobs.decode_messages,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using the given SparkSession or creating one if needed."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:34}{inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    settings = LARGE_STATE_SETTINGS if options.command == "stream" else {}
    options.action(spark or build_session(options.master, settings), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_plans()[options.name](spark, options.data, **dict(options.set))
    if options.save:
        result_df = write_table(result_df, options.save, mode="errorifexists")
    result_df.show(options.show, truncate=False)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    multiline = not options.single_line
    load_csv_export(
        spark, options.csv, options.out, options.encoding, options.format, multiline
    )


def _load_topic(spark: SparkSession, options: argparse.Namespace) -> None:
    load_topic(spark, _build_topic(options), options.out, options.format)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stop_event = (
        None
        if options.catch_up
        else _register_stop_signals(signal.SIGINT, signal.SIGTERM)
    )
    job = STREAM_JOBS[options.job](_build_topic(options).stream(spark), options.out)
    if options.console:
        job = job.to(ConsoleSink(), files.join_path(options.out, "console-checkpoint"))
    job.run(live=not options.catch_up, stop=stop_event)
    log.info("stopped; the next start will carry on from %s", job.checkpoint)


def _register_stop_signals(*signals: signal.Signals) -> Event:
    """Register handlers for the given signals and return the event they set.

    PySpark's default handler would break the blocking call that waits for the query.
    """
    stop_event = Event()
    for signum in signals:
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _build_topic(options: argparse.Namespace) -> Topic:
    source_options = dict(option.split("=", 1) for option in options.option)
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic, source_options)
    return FolderTopic(options.topic, options=source_options)


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all queries and batch jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a query or batch job on a data folder"
    )
    run_parser.set_defaults(action=_run_query)
    run_parser.add_argument("name", choices=all_plans(), metavar="NAME")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as k=5 or out_dir=/reports",
    )
    run_parser.add_argument(
        "--save", help="new folder in which to store the whole result"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )

    csv_parser = subparsers.add_parser(
        "load-csv", help="clean a CSV export into a table"
    )
    csv_parser.set_defaults(action=_load_csv)
    csv_parser.add_argument("csv", help="file or folder of the export")
    csv_parser.add_argument("--encoding", default="UTF-8")
    csv_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break, so large files can be read in parallel",
    )

    topic_parser = subparsers.add_parser(
        "load-topic", help="rebuild the stored tables from a whole topic"
    )
    topic_parser.set_defaults(action=_load_topic)

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job on a topic"
    )
    stream_parser.set_defaults(action=_run_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--console", action="store_true", help="print instead of storing"
    )
    stream_parser.add_argument(
        "--catch-up", action="store_true", help="stop once all messages are read"
    )

    for subparser in (topic_parser, stream_parser):
        subparser.add_argument(
            "topic", help="folder of messages, or a topic's name with --kafka"
        )
        subparser.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        subparser.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an option of Spark's source, such as maxOffsetsPerTrigger=1000000",
        )
    for subparser in (csv_parser, topic_parser):
        subparser.add_argument(
            "--format", default=PARQUET, help="table format, such as orc or delta"
        )
    for subparser in (csv_parser, topic_parser, stream_parser):
        subparser.add_argument("--out", required=True, help="where to write")
    return parser
