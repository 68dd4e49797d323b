"""Multi-job pipelines in which each job reads only the persisted output of upstream jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.calendar import TIME_FORMAT, format_month, utc_date
from tillbook.functions.parsing import parse_utc_time
from tillbook.jobs.ingest import load_csv_export, load_topic
from tillbook.jobs.reports import run_batch_reports
from tillbook.jobs.training import (
    PUBLICATION_CANDIDATES,
    ModelCandidate,
    publish_predictions,
)
from tillbook.modelling import evaluation
from tillbook.modelling.examples import month_start
from tillbook.operators.combine import stack
from tillbook.operators.messages import encode_messages, with_payload_fields
from tillbook.operators.quality import QualityRules, quality_report
from tillbook.schemas import LINE_SCHEMAS
from tillbook.sources import files
from tillbook.sources.tables import PARQUET, write_tables
from tillbook.sources.topics import Topic

log = logging.getLogger(__name__)


def run_csv_to_lakehouse(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    out_dir: str,
    table_format: str = PARQUET,
) -> DataFrame:
    """Load a CSV export into invoice line, feature, summary and report tables via an empty topic.

    Returns monthly row counts, quantities and revenue per stage, for reconciling dropped sales.
    """
    csv_result = load_csv_export(
        spark, csv_path, files.join_path(out_dir, "clean"), "UTF-8", table_format
    )
    topic.publish(encode_messages(csv_result.table))
    tables = load_topic(spark, topic, out_dir, table_format)
    run_batch_reports(
        tables["lines"], files.join_path(out_dir, "reports"), table_format
    )

    payload_date = utc_date(parse_utc_time(col("invoice_date"), TIME_FORMAT))
    column_mapping = {"total_quantity": "quantity", "total_revenue": "revenue"}
    examples = tables["demand_features"].withColumnsRenamed(column_mapping)
    stage_totals = {
        "clean": _aggregate_by_month(csv_result.table, utc_date("invoice_date")),
        "topic": _aggregate_by_month(
            with_payload_fields(topic.read(spark)), payload_date
        ),
        "lines": _aggregate_by_month(tables["lines"], utc_date("invoice_date")),
        "features": _aggregate_by_month(examples, month_start()),
    }
    return stack(stage_totals, "stage_name")


def run_topic_to_accuracy_report(
    spark: SparkSession,
    topic: Topic,
    out_dir: str,
    table_format: str = PARQUET,
    candidates: Sequence[ModelCandidate] = PUBLICATION_CANDIDATES,
) -> DataFrame:
    """Load a topic, run data quality checks, train models, then publish and evaluate predictions.

    Failed quality checks are reported but do not stop the run. Returns model accuracy by country.
    """
    tables = load_topic(spark, topic, out_dir, table_format)
    report_dir = files.join_path(out_dir, "reports")
    checks = quality_report(
        tables["lines"], rules=QualityRules(schema=LINE_SCHEMAS["topic"])
    )
    checks = write_tables({"quality": checks}, report_dir, table_format)["quality"]
    for check in checks.filter("not passed").collect():
        log.warning("the quality check %s failed", check.check_name)

    examples = tables["demand_features"]
    predictions = publish_predictions(
        examples, out_dir, candidates, table_format=table_format
    )
    best_name = lit(predictions.first().best_model)
    reports = {
        "regression_metrics": evaluation.regression_metrics(predictions),
        "residual_histogram": evaluation.residual_histogram(predictions),
        "error_by_country": evaluation.error_by_country(predictions),
        "weekly_actual_vs_predicted": evaluation.weekly_actual_vs_predicted(
            predictions
        ),
        "accuracy": evaluation.prediction_accuracy(predictions).withColumn(
            "best_model", best_name
        ),
    }
    return write_tables(reports, report_dir, table_format)["accuracy"]


def _aggregate_by_month(df: DataFrame, date_col: Column) -> DataFrame:
    return df.groupBy(format_month(date_col).alias("month_str")).agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("revenue"),
    )
