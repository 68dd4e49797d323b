"""Streaming jobs. Each can run indefinitely, or process the available data and then stop.

Each job records its progress in a checkpoint directory. Restarting from the same checkpoint
resumes the job without losing or duplicating messages.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.modelling.models import Model
from tillbook.modelling.scoring import score_single_requests
from tillbook.operators.cleaning import clean_ingested
from tillbook.operators.messages import parse_messages, sales_from_messages
from tillbook.schemas import LINE_PARTITION_COLUMNS
from tillbook.session import (
    LARGE_STATE_SETTINGS,
    changed_settings,
    get_state_partition_settings,
)
from tillbook.sources import files
from tillbook.sources.tables import input_path
from tillbook.streaming import aggregates
from tillbook.streaming.aggregates import DAILY_TOTALS, WINDOW_TOTALS, Windowing
from tillbook.streaming.sinks import AppendSink, DisplaySink, Sink, UpsertSink

UPDATE_INTERVAL = "30 seconds"
APPEND_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its target table and write configuration."""

    rows: DataFrame
    table: AppendSink | UpsertSink
    checkpoint: str
    output_mode: str
    interval: str
    sink: Sink | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def to(self, sink: DisplaySink, checkpoint: str) -> StreamJob:
        """Return a copy that writes to another sink, such as the console, with its own checkpoint.

        Partial aggregates are merged first, in a table under the checkpoint directory.
        """
        if isinstance(self.table, UpsertSink) and self.table.totals:
            show = partial(
                sink.show, spark=self.rows.sparkSession, checkpoint=checkpoint
            )
            table = replace(
                self.table, path=files.join_path(checkpoint, "table"), on_change=show
            )
            return replace(self, table=table, checkpoint=checkpoint)
        return replace(self, sink=sink, checkpoint=checkpoint)

    def start(self, live: bool = True) -> StreamingQuery:
        """Start in the background, triggering every interval if ``live``, else ``availableNow``."""
        trigger = {"processingTime": self.interval} if live else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", self.checkpoint)
        spark = self.rows.sparkSession
        with changed_settings(
            spark, {**get_state_partition_settings(spark), **self.settings}
        ):
            return (self.sink or self.table).start(writer, self.checkpoint)

    def run(self, live: bool = False, stop: Event | None = None) -> StreamJob:
        """Run until the available data is processed or, if ``live``, until ``stop`` is set.

        Query failures propagate to the caller, and the query is always stopped on exit.
        """
        query = self.start(live)
        try:
            while not query.awaitTermination(timeout=1):
                if stop and stop.is_set():
                    break
        finally:
            query.stop()
        return self

    def result(self) -> DataFrame:
        """Read the current contents of the target table."""
        return self.table.read(self.rows.sparkSession, self.rows.schema)


def country_windows(
    messages: DataFrame,
    out_dir: str,
    windowing: Windowing = Windowing(),
    exact: bool = True,
    by_month: bool = False,
) -> StreamJob:
    """Build a job that upserts revenue, line and customer counts per country and sliding window.

    The table is partitioned by day so that live micro-batches rewrite little data. Use
    ``by_month`` when batches span months, as they do for an archive.
    """
    aggregate_fn = (
        aggregates.country_window_parts if exact else aggregates.approx_country_windows
    )
    windows_df = aggregate_fn(parse_messages(messages), windowing)
    totals = WINDOW_TOTALS if exact else {}
    return _build_update_job(
        windows_df, out_dir, "window_start", "country", by_month=by_month, totals=totals
    )


def daily_summary(messages: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that upserts the daily summary, updating earlier days when late sales arrive.

    Its state is unbounded, so it always uses a disk-backed state store.
    """
    partials_df = aggregates.compute_daily_partials(
        clean_ingested(parse_messages(messages))
    )
    job = _build_update_job(
        partials_df, out_dir, "sale_date", by_month=True, totals=DAILY_TOTALS
    )
    return replace(job, settings=LARGE_STATE_SETTINGS)


def arrivals(messages: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that upserts message counts per hour of arrival."""
    return _build_update_job(
        aggregates.arrivals(messages), out_dir, "window_start", by_month=True
    )


def ingest_lines(messages: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that appends cleaned sales with calendar columns to ``invoice_lines``."""
    sink = AppendSink(
        input_path(out_dir, "invoice_lines"), partition_by=LINE_PARTITION_COLUMNS
    )
    return _build_append_job(sales_from_messages(messages), out_dir, sink)


def decode_messages(
    messages: DataFrame, out_dir: str, name: str | None = None
) -> StreamJob:
    """Build a job that appends parsed, uncleaned messages to a table with an optional ``name``."""
    sink = AppendSink(files.join_path(out_dir, "table"), name=name)
    return _build_append_job(parse_messages(messages), out_dir, sink)


def score_requests(requests: DataFrame, model: Model, out_dir: str) -> StreamJob:
    """Build a job that scores single prediction requests and appends the results."""
    sink = AppendSink(files.join_path(out_dir, "table"))
    return _build_append_job(score_single_requests(requests, model), out_dir, sink)


def _build_update_job(
    df: DataFrame, out_dir: str, date_col: str, *keys: str, **sink_kwargs
) -> StreamJob:
    sink = UpsertSink(
        files.join_path(out_dir, "table"), (date_col, *keys), date_col, **sink_kwargs
    )
    return StreamJob(
        df, sink, files.join_path(out_dir, "checkpoint"), "update", UPDATE_INTERVAL
    )


def _build_append_job(df: DataFrame, out_dir: str, sink: AppendSink) -> StreamJob:
    return StreamJob(
        df, sink, files.join_path(out_dir, "checkpoint"), "append", APPEND_INTERVAL
    )
