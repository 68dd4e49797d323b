"""Tests for running queries, batch loads and streaming jobs through the CLI."""

from tests.comparing import assert_rows_equal, rows, run_duckdb_sql
from tillbook.cli import main
from tillbook.plans import streams_sql
from tillbook.plans.catalog import all_plans
from tillbook.sources.tables import load, write_table


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_plans())


def test_run_accepts_parameters_and_saves_full_result(
    spark, small_dir, tmp_path, capsys
):
    output_path = str(tmp_path / "saved")
    options = [
        "--data",
        small_dir,
        "--set",
        "k=3",
        "--save",
        output_path,
        "--show",
        "1",
    ]
    main(["run", "top_countries", *options], spark)
    assert "total_revenue" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 3


def test_load_csv_writes_invoice_lines(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Quantity,InvoiceDate,Price\n2,1/2/2011 3:04,2\n"
    )
    main(["load-csv", str(tmp_path / "export.csv"), "--out", str(tmp_path)], spark)
    assert (
        spark.read.parquet(str(tmp_path / "invoice_lines.parquet")).first().revenue == 4
    )


def test_stream_splits_backlog_into_micro_batches(spark, small_dir, tmp_path):
    topic = str(tmp_path / "topic")
    output_dir = tmp_path / "out"
    messages = write_table(
        load(spark, small_dir, "invoice_messages").repartition(3), topic
    )
    options = [
        "--out",
        str(output_dir),
        "--catch-up",
        "--option",
        "maxFilesPerTrigger=1",
    ]
    main(["stream", "arrivals", topic, *options], spark)
    assert len(list((output_dir / "checkpoint" / "commits").glob("[0-9]"))) == 3
    hourly_counts = spark.read.parquet(str(output_dir / "table")).collect()
    assert sum(row.message_count for row in hourly_counts) == messages.count()


def test_reports_run_on_lines_loaded_or_streamed_from_topic(spark, small_dir, tmp_path):
    topic = f"{small_dir}/invoice_messages.parquet"
    batch_dir = str(tmp_path / "batch")
    stream_dir = str(tmp_path / "stream")
    main(["load-topic", topic, "--out", batch_dir], spark)
    main(["stream", "ingest-lines", topic, "--out", stream_dir, "--catch-up"], spark)
    expected = rows(run_duckdb_sql(small_dir, streams_sql.STREAM_DAILY_SUMMARY_UPSERT))
    for data_dir in (batch_dir, stream_dir):
        assert_rows_equal(all_plans()["daily_summary"](spark, data_dir), expected)


def test_scheduled_refresh_runs_on_lines_loaded_from_csv(spark, small_dir, tmp_path):
    loaded = all_plans()["csv_load_and_clean"](spark, small_dir, str(tmp_path))
    output_path = str(tmp_path / "summary")
    main(
        [
            "run",
            "scheduled_refresh_run",
            "--data",
            str(tmp_path),
            "--save",
            output_path,
        ],
        spark,
    )
    summary = spark.read.parquet(output_path).first()
    assert summary.record_count == loaded.count() and summary.model_rmse > 0
