"""Test that each stage can read the output of upstream stages in any table format."""

import pytest

from tests.comparing import assert_matches_sql, rows
from tillbook.jobs import training
from tillbook.plans import (
    features,
    ingest,
    ingest_sql,
    profiling,
    year_end,
)
from tillbook.sources.tables import (
    ORC,
    input_path,
    load,
    detect_table_format,
    write_table,
)
from tillbook.sources.topics import FolderTopic

SMALL_CANDIDATES = (
    training.LINEAR_REGRESSION,
    training.RANDOM_FOREST.variant(numTrees=5),
    training.GRADIENT_BOOSTING.variant(maxIter=4),
)


def collect_check_results(report) -> dict[str, bool]:
    return dict(rows(report.select("check_name", "passed")))


def test_second_export_overwrites_first(spark, small_dir, awkward_dir, tmp_path):
    for data_dir in (small_dir, awkward_dir):
        stages = ingest.export_to_lakehouse_run(spark, data_dir, str(tmp_path))
    assert_matches_sql(stages, awkward_dir, ingest_sql.EXPORT_TO_LAKEHOUSE_RUN)
    assert not list(tmp_path.rglob("*.parquet"))
    report = profiling.quality_report(spark, str(tmp_path / "clean"), origin="export")
    assert collect_check_results(report)["schema_validation"]


def test_freshness_check_uses_current_time_unless_as_of_is_set(spark, small_dir):
    assert not collect_check_results(profiling.quality_report(spark, small_dir))[
        "data_freshness"
    ]
    as_of_report = profiling.quality_report(
        spark, small_dir, as_of=f"{year_end.YEAR}-06-01 00:00:00"
    )
    assert collect_check_results(as_of_report)["data_freshness"]


def test_load_rejects_table_stored_in_two_formats(spark, seven_lines, tmp_path):
    for table_format in ("parquet", ORC):
        path = input_path(str(tmp_path), "invoice_lines", table_format)
        write_table(seven_lines, path, table_format=table_format)
    with pytest.raises(ValueError, match="out of date"):
        load(spark, str(tmp_path), "invoice_lines")


def test_delta_table_is_not_detected_as_parquet(spark, seven_lines, tmp_path):
    write_table(seven_lines, str(tmp_path))
    (tmp_path / "_delta_log").mkdir()
    assert detect_table_format(spark, str(tmp_path)) == "delta"
