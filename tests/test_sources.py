"""Tests for table I/O, CSV ingestion, topics, table versioning and the shared directory."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.comparing import assert_rows_equal, rows
from tests.tables import utc
from tillbook.jobs.ingest import load_csv_export
from tillbook.operators.messages import encode_messages
from tillbook.plans import storage
from tillbook.sources import tables, topics, workspace
from tillbook.sources.versions import SnapshotTable


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_append_aligns_schema_and_preserves_existing_files(
    seven_lines, tmp_path, table_format
):
    tables.write_table(seven_lines, str(tmp_path), table_format=table_format)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.glob("part-*")}
    reordered_df = seven_lines.select(
        *reversed(seven_lines.columns), lit(1).alias("extra")
    )
    batch_df = reordered_df.withColumn("quantity", col("quantity").cast("int"))
    assert_rows_equal(
        tables.append_table(batch_df, str(tmp_path), table_format),
        rows(seven_lines) * 2,
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}


def test_overwrite_replaces_all_partitions(seven_lines, tmp_path):
    tables.write_table(seven_lines, str(tmp_path), partition_by=["stock_code"])
    subset_df = seven_lines.filter("stock_code = 'B'")
    assert_rows_equal(
        tables.write_table(subset_df, str(tmp_path), partition_by=["stock_code"]),
        rows(subset_df),
    )


def test_file_stats_match_files_on_disk(spark, seven_lines, tmp_path):
    table_dir = tmp_path / "invoice_lines.parquet"
    seven_lines.coalesce(1).write.option("maxRecordsPerFile", 3).parquet(str(table_dir))
    total_bytes = sum(path.stat().st_size for path in table_dir.glob("*.parquet"))
    expected = (7, 8, ",".join(seven_lines.columns), 3, total_bytes, 3)
    assert rows(storage.table_file_stats(spark, str(tmp_path))) == [expected]


@pytest.mark.parametrize(
    "header",
    [
        "Description,Invoice,Quantity,InvoiceDate,Price,Customer ID",
        "Description,InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID",
        "description,invoice_no,quantity,invoice_date,unit_price,customer_id",
    ],
)
def test_csv_load_handles_header_variants_and_latin1(spark, tmp_path, header):
    # Synthetic Latin-1 export with CRLF line endings. The last two records are invalid.
    records = [
        '"café, ""2""",007,3,1/2/2011 3:04,1.5,9.0',
        "x,8,-1,1/2/2011 3:04,1,9",
        "cut",
    ]
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes("\r\n".join([header, *records]).encode("latin-1"))
    result = load_csv_export(
        spark, str(csv_path), str(tmp_path / "clean"), encoding="ISO-8859-1"
    )
    assert (result.rows_before, result.rows_after) == (3, 1)
    assert rows(result.table) == [
        ('café, "2"', "007", 3, datetime(2011, 1, 2, 3, 4), 1.5, 9, 4.5)
    ]


def test_csv_load_keeps_rows_when_customer_column_is_missing(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Quantity,InvoiceDate,Price\n1,1/2/2011 3:04,2\n"
    )
    assert (
        load_csv_export(spark, str(tmp_path / "export.csv"), str(tmp_path)).rows_after
        == 1
    )


def test_messages_are_plain_json_with_explicit_nulls(seven_lines):
    [(key, payload)] = rows(encode_messages(seven_lines.filter("stock_code = 'E'")))
    assert key == "E"
    assert json.loads(payload) == {
        "InvoiceNo": "I6",
        "StockCode": "E",
        "Description": "epsilon",
        "Quantity": 1,
        "InvoiceDate": "2011-03-01 08:20:00",
        "UnitPrice": 10.0,
        "CustomerID": None,
        "Country": "ES",
        "Revenue": 10.0,
    }


def test_folder_topic_partitions_by_key_and_assigns_unique_ids(
    spark, seven_lines, tmp_path
):
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(encode_messages(seven_lines))
    messages = topic.read(spark).collect()
    assert len({message.message_id for message in messages}) == 14
    assert (
        len({(message.message_key, message.topic_partition) for message in messages})
        == 5
    )
    metadata = pq.read_metadata(next(tmp_path.rglob("*.parquet")))
    assert metadata.row_group(0).column(0).compression != "UNCOMPRESSED"


@pytest.mark.parametrize(
    ("partitions", "is_sorted"), [(1, False), (3, False), (40, True)]
)
def test_publish_sorts_only_when_topic_has_many_partitions(
    spark, tmp_path, partitions, is_sorted
):
    # Synthetic messages, each sent twice, including null and empty keys and payloads.
    records = [
        (key, payload) for key in [None, "", *"ABCDEFG"] for payload in (None, "", "{}")
    ] * 2
    messages_df = spark.createDataFrame(
        records, "message_key string, payload string"
    ).coalesce(1)
    topic = topics.FolderTopic(str(tmp_path / "topic"), partitions)
    conf_before = spark.conf.getAll
    topic.publish(messages_df.limit(0))
    topic.publish(messages_df)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert "WriteFiles" in last_execution.physicalPlanDescription()
    assert (") Sort" in last_execution.physicalPlanDescription()) == is_sorted
    assert (
        rows(topic.read(spark).orderBy("message_id").select(*messages_df.columns))
        == records
    )
    assert spark.conf.getAll == conf_before


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = spark.createDataFrame(
        [("é", "\U0001f381")], "message_key string, payload string"
    )
    records_df = topics.to_kafka_records(messages_df)
    assert rows(records_df) == [("é".encode(), "\U0001f381".encode())]
    broker_columns = {
        "offset": lit(2**40),
        "partition": lit(2),
        "timestamp": lit(utc("2011-01-01")),
    }
    expected = (2**56 + 2, 2, datetime(2011, 1, 1), "é", "\U0001f381")
    assert rows(topics.from_kafka_records(records_df.withColumns(broker_columns))) == [
        expected
    ]


def test_kafka_source_receives_topic_and_caller_options():
    session = MagicMock(**{"sparkContext.defaultParallelism": 12})
    topics.KafkaTopic("broker:9092", "sales", {"startingOffsets": "earliest"}).stream(
        session
    )
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "minPartitions": "12",
    }


def test_each_overwrite_creates_new_version(spark, small_dir, tmp_path):
    lines_df = tables.load(spark, small_dir, "invoice_lines")
    sales_df = lines_df.filter("quantity > 0 AND unit_price > 0")
    first, second = sorted(
        rows(storage.table_version_history(spark, small_dir, str(tmp_path)))
    )
    assert first[:4] == (0, "WRITE", lines_df.count(), False)
    assert second[:4] == (1, "WRITE", sales_df.count(), True)
    assert first[4] <= second[4]
    table = SnapshotTable(spark, str(tmp_path / "lines"))
    assert_rows_equal(table.read(), rows(sales_df))
    assert_rows_equal(table.read(version_no=0), rows(lines_df))


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(LookupError):
        table.read()
    table.overwrite(spark.range(3))
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "interrupted").isNull()
    )
    with pytest.raises(Exception, match="interrupted"):
        table.overwrite(failing_df)
    assert table.read().count() == 3
    table.overwrite(spark.range(5))
    assert_rows_equal(
        table.history().select("version_no", "row_count"), [(0, 3), (1, 5)]
    )


def test_materialize_writes_to_session_shared_dir(spark):
    [file_path] = workspace.materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    assert (
        Path(workspace.resolve_shared_dir(spark).removeprefix("file:")).as_posix()
        in file_path
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.resolve_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
