"""Jobs that ingest sales from a CSV export or the sales topic.

Both overwrite the ``invoice_lines`` table in their output directory, which can then be used as the
data directory for reports and models.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillbook.concurrency import run_concurrently
from tillbook.jobs.reports import refresh_summaries
from tillbook.operators.cleaning import clean_raw
from tillbook.operators.features import demand_features
from tillbook.operators.messages import sales_from_messages
from tillbook.schemas import LINE_PARTITION_COLUMNS
from tillbook.sources import files
from tillbook.sources.csv import read_raw_csv
from tillbook.sources.tables import (
    PARQUET,
    input_path,
    repartition_small_scan,
    write_table,
    write_tables,
)
from tillbook.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvLoadResult:
    """The cleaned output table, with row counts before and after cleaning."""

    table: DataFrame
    rows_before: int
    rows_after: int


def load_csv_export(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    encoding: str = "UTF-8",
    table_format: str = PARQUET,
    multiline: bool = True,
) -> CsvLoadResult:
    """Overwrite ``invoice_lines`` with the valid rows of a CSV export, parsing the files once."""
    raw_observation = Observation()
    clean_observation = Observation()
    row_count = count("*").alias("rows")
    raw_df = read_raw_csv(spark, csv_path, encoding, multiline).observe(
        raw_observation, row_count
    )
    path = input_path(out_dir, "invoice_lines", table_format)
    table = write_table(
        clean_raw(raw_df).observe(clean_observation, row_count),
        path,
        table_format=table_format,
    )
    result = CsvLoadResult(
        table, raw_observation.get.get("rows", 0), clean_observation.get.get("rows", 0)
    )
    log.info("cleaning kept %d of %d lines", result.rows_after, result.rows_before)
    return result


def load_topic(
    spark: SparkSession, topic: Topic, out_dir: str, table_format: str = PARQUET
) -> dict[str, DataFrame]:
    """Overwrite ``invoice_lines`` from the full topic, then rebuild features and summaries.

    The derived tables read the persisted lines, so the topic is consumed and parsed only once.
    """
    lines = write_table(
        sales_from_messages(repartition_small_scan(topic.read(spark), "message_id")),
        input_path(out_dir, "invoice_lines", table_format),
        partition_by=LINE_PARTITION_COLUMNS,
        table_format=table_format,
    )
    features = {"demand_features": demand_features(lines)}
    summary_dir = files.join_path(out_dir, "summaries")
    derived_tables = run_concurrently(
        spark,
        {
            "features": lambda: write_tables(features, out_dir, table_format),
            "summaries": lambda: refresh_summaries(lines, summary_dir, table_format),
        },
    )
    return {"lines": lines} | derived_tables["features"] | derived_tables["summaries"]
