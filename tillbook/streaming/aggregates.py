"""Stateful aggregations over parsed sales, with identical results in batch and streaming.

Aggregations with exact distinct counts emit partial aggregates, one per ``bucket`` of the counted
values. This way no state row holds all customers of a high-volume country, and each message is
read once. Partials have the result's columns, and the ``*_TOTALS`` expressions merge them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, window

from tillbook.functions.calendar import add_seconds, utc_date
from tillbook.functions.sketches import distinct_sketch
from tillbook.operators.grouping import BUCKET, totals_by_bucket

# HLL sketches with 2**12 registers take at most about 4 KB and have a standard error of 1.6%.
WINDOW_SKETCH_BITS = 12

WINDOW_TOTALS = {
    "hourly_revenue": "round(sum(hourly_revenue), 2)",
    "transaction_count": "sum(transaction_count)",
    "unique_customers": "sum(unique_customers)",
}
DAILY_TOTALS = {
    "daily_revenue": "sum(daily_revenue)",
    "invoice_count": "sum(invoice_count)",
    "customer_count": "sum(customer_count)",
}


@dataclass(frozen=True)
class Windowing:
    """Size, slide and allowed lateness of sliding event-time windows.

    Spark's initial watermark is the Unix epoch, so any sale before 1970 would count as late. Event
    times are therefore shifted forward by a whole number of slides, about 1,970 years.
    Progress reports show the shifted watermark.
    """

    size: timedelta = timedelta(hours=1)
    slide: timedelta = timedelta(minutes=30)
    lateness: timedelta = timedelta(minutes=10)

    def assign(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and ``window`` containing it. Lines with no date are dropped."""
        durations = self.size, self.slide, self.lateness
        size, slide, lateness = (
            f"{int(duration.total_seconds())} seconds" for duration in durations
        )
        shifted_df = lines.withColumn(
            "invoice_date", add_seconds(lines.invoice_date, self._lead)
        )
        return shifted_df.withWatermark("invoice_date", lateness).select(
            window("invoice_date", size, slide),
            *[name for name in lines.columns if name != "invoice_date"],
        )

    def bounds(self) -> list[Column]:
        """Return the unshifted ``window_start`` and ``window_end`` of an assigned window."""
        return _window_bounds(self._lead)

    @property
    def _lead(self) -> int:
        num_slides = (datetime(1970, 1, 1) - datetime.min) // self.slide + 1
        return num_slides * int(self.slide.total_seconds())


def country_window_parts(
    lines: DataFrame, windowing: Windowing = Windowing(), buckets: int = 64
) -> DataFrame:
    """Compute partial revenue, line counts and exact distinct customers per window and country."""
    measures = [
        F.sum("revenue").alias("hourly_revenue"),
        count("invoice_no").alias("transaction_count"),
    ]
    distinct_columns = {"unique_customers": "customer_id"}
    windowed_df = windowing.assign(lines)
    partials_df = totals_by_bucket(
        windowed_df, ["window", "country"], measures, distinct_columns, buckets
    )
    return partials_df.select(*windowing.bounds(), "country", BUCKET, *WINDOW_TOTALS)


def country_windows(lines: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Merge the partials from ``country_window_parts`` into final totals, for batch input."""
    return merge_partials(country_window_parts(lines, windowing), WINDOW_TOTALS)


def approx_country_windows(
    lines: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Aggregate like ``country_windows``, but estimate distinct customers to bound state size."""
    approx_customers = hll_sketch_estimate(
        distinct_sketch(col("customer_id"), WINDOW_SKETCH_BITS)
    )
    totals_df = (
        windowing.assign(lines)
        .groupBy("window", "country")
        .agg(
            F.round(F.sum("revenue"), 2).alias("hourly_revenue"),
            count("invoice_no").alias("transaction_count"),
            approx_customers.alias("approx_customers"),
        )
    )
    return totals_df.select(*windowing.bounds(), "*").drop("window")


def compute_daily_partials(lines: DataFrame, buckets: int = 1024) -> DataFrame:
    """Compute partial revenue and exact distinct invoice and customer counts per UTC day.

    There is no watermark, so late sales are always counted and the state grows without bound.
    """
    return totals_by_bucket(
        lines.withColumn("sale_date", utc_date("invoice_date")),
        keys=["sale_date"],
        measures=[F.sum("revenue").alias("daily_revenue")],
        distinct={"invoice_count": "invoice_no", "customer_count": "customer_id"},
        buckets=buckets,
    )


def arrivals(messages: DataFrame, window_duration: str = "1 hour") -> DataFrame:
    """Return the message count and first arrival per arrival-time window, including late data."""
    counts_df = messages.groupBy(window("arrived_at", window_duration)).agg(
        count("*").alias("message_count"), F.min("arrived_at").alias("first_arrival")
    )
    return counts_df.select(*_window_bounds(), "message_count", "first_arrival")


def merge_partials(
    partials_df: DataFrame, totals: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates into final rows, also computing any ``extra_aggs`` over them."""
    group_keys = [name for name in partials_df.columns if name not in (BUCKET, *totals)]
    total_aggs = [F.expr(expr).alias(name) for name, expr in totals.items()]
    return partials_df.groupBy(*group_keys).agg(*total_aggs, *extra_aggs)


def _window_bounds(offset_seconds: int = 0) -> list[Column]:
    bounds = {
        bound: add_seconds(col("window")[bound], -offset_seconds)
        for bound in ("start", "end")
    }
    return [timestamp.alias(f"window_{bound}") for bound, timestamp in bounds.items()]
