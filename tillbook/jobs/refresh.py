"""Periodic refresh job: check data quality, rebuild reports and features, retrain and validate.

This module implements a single run. Use cron or an orchestrator to schedule it every few hours.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp, lit

from tillbook.jobs.training import LINEAR_REGRESSION, training_set
from tillbook.modelling.evaluation import ValidationGate, regression_metrics
from tillbook.operators import countries, periods, products
from tillbook.operators.features import demand_features
from tillbook.operators.lines import filter_sales
from tillbook.operators.quality import QualityRules, quality_report
from tillbook.sources import files
from tillbook.sources.tables import (
    from_records,
    repartition_small_scan,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

T = TypeVar("T")


def run_refresh(
    lines: DataFrame,
    out_dir: str,
    as_of: datetime | str | None = None,
    rules: QualityRules = QualityRules(),
    validation_gate: ValidationGate = ValidationGate(),
    retry_delay: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Run all stages in order and return the persisted single-row summary.

    Quality check and model validation failures are reported in the summary; only an exception stops
    the run. Every stage overwrites its output, so a failed stage is safely retried once.
    """

    def run_stage(name: str, action: Callable[[], T]) -> T:
        try:
            return action()
        except Exception:
            log.warning(
                "the stage %r failed and is tried once more", name, exc_info=True
            )
            time.sleep(retry_delay.total_seconds())
            return action()

    record_count = run_stage("ingestion", lines.count)
    quality_score = run_stage(
        "quality", lambda: _compute_quality_score(lines, as_of, rules)
    )
    run_stage("reports", lambda: _write_reports(filter_sales(lines), out_dir))
    examples = run_stage("features", lambda: _write_features(lines, out_dir))
    example_count, r2, rmse = run_stage("training", lambda: _train_and_score(examples))

    metrics = from_records(lines.sparkSession, [(r2, rmse)], "r2 double, rmse double")
    summary = validation_gate.apply(metrics).select(
        lit(record_count).cast("bigint").alias("record_count"),
        lit(quality_score).alias("quality_score"),
        lit(example_count).cast("bigint").alias("example_count"),
        col("r2").alias("model_r2"),
        col("rmse").alias("model_rmse"),
        "validation_status",
        current_timestamp().alias("run_time"),
    )
    return run_stage(
        "summary", lambda: write_table(summary, files.join_path(out_dir, "run_summary"))
    )


def _compute_quality_score(
    lines: DataFrame, as_of: datetime | str | None, rules: QualityRules
) -> float:
    checks: list[Row] = quality_report(lines, as_of, rules).collect()
    if failed_checks := [check.check_name for check in checks if not check.passed]:
        log.warning("quality checks failed: %s", ", ".join(failed_checks))
    return checks[0].quality_score


def _write_reports(sales: DataFrame, out_dir: str) -> None:
    reports = {
        "daily_revenue": periods.daily_summary(sales),
        "country_stats": countries.country_stats(sales),
        "product_ranking": products.country_products_by_revenue(sales),
    }
    daily_revenue = write_tables(reports, out_dir)["daily_revenue"]
    write_table(
        periods.daily_moving_average(daily_revenue),
        files.join_path(out_dir, "moving_average"),
    )


def _write_features(lines: DataFrame, out_dir: str) -> DataFrame:
    examples = demand_features(repartition_small_scan(lines, "invoice_no"))
    return write_table(examples, files.join_path(out_dir, "demand_features"))


def _train_and_score(examples: DataFrame) -> tuple[int, float | None, float | None]:
    """Return the example count and a linear model's R-squared and RMSE on a time-based holdout."""
    example_count = examples.count()
    if example_count < 2:
        return example_count, None, None
    with training_set(examples) as dataset:
        fitted = dataset.fit([LINEAR_REGRESSION])
        metrics = regression_metrics(
            fitted.predict(dataset.test), fitted.columns
        ).first()
    return example_count, metrics.r2, metrics.rmse
