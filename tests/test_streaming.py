"""Lateness, restarts, state and sinks of the streaming jobs."""

import re
from dataclasses import replace
from datetime import date
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, length, to_json

from tests.comparing import assert_matches_sql, assert_rows_equal, rows, run_duckdb_sql
from tests.tables import (
    WEIGHTS,
    make_arrow_table,
    make_dataframe,
    payload,
    utc,
    write_tables,
)
from tillbook.modelling.models import LinearModel
from tillbook.operators.messages import parse_messages
from tillbook.plans import streams, streams_sql
from tillbook.schemas import SCORE_REQUESTS
from tillbook.session import SHUFFLE_PARTITIONS
from tillbook.sources.tables import stream_table
from tillbook.sources.topics import FolderTopic
from tillbook.streaming import aggregates, jobs
from tillbook.streaming.replay import bucket_by_equal_spans, replay
from tillbook.streaming.sinks import ConsoleSink, MemorySink, UpsertSink


class StreamHarness:
    """A topic to which a test delivers messages, and a folder for the job that reads it."""

    def __init__(self, spark, folder):
        self._folder = folder / "topic"
        self._folder.mkdir()
        self._sent = 0
        self.messages = FolderTopic(str(self._folder)).stream(spark)
        self.out = str(folder / "out")

    def deliver(self, *payloads):
        numbered = enumerate(payloads, start=self._sent)
        batch = [
            (message_id, 0, utc("2012-01-01"), "A", text)
            for message_id, text in numbered
        ]
        pq.write_table(
            make_arrow_table("invoice_messages", batch), self._folder / "_partial"
        )
        (self._folder / "_partial").rename(self._folder / f"{self._sent}.parquet")
        self._sent += len(payloads)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_sale_payload(clock: str, **changes) -> str:
    return payload(f"2011-10-01 {clock}:00", **changes)


def collect_window_counts(windows) -> dict[str, tuple]:
    return {f"{row[0]:%H:%M}": row[-2:] for row in rows(windows)}


@pytest.mark.parametrize("exact", [True, False])
def test_late_sales_count_only_in_windows_that_are_still_open(feed, exact):
    job = jobs.country_windows(feed.messages, feed.out, exact=exact)
    steps = [
        (make_sale_payload("09:10"), {"08:30": (1, 1), "09:00": (1, 1)}),
        (
            make_sale_payload("09:45", CustomerID=None),
            {"08:30": (1, 1), "09:00": (2, 1), "09:30": (1, 0)},
        ),
        (
            make_sale_payload("09:15", CustomerID=8),
            {"08:30": (1, 1), "09:00": (3, 2), "09:30": (1, 0)},
        ),
        (
            make_sale_payload("08:05"),
            {"08:30": (1, 1), "09:00": (3, 2), "09:30": (1, 0)},
        ),
        (
            make_sale_payload("09:31"),
            {"08:30": (1, 1), "09:00": (4, 2), "09:30": (2, 1)},
        ),
    ]
    for message, expected in steps:
        feed.deliver(message)
        assert collect_window_counts(job.run().result()) == expected


@pytest.mark.parametrize("exact", [True, False])
def test_sales_from_before_1970_are_not_late(spark, feed, tmp_path, exact):
    feed.deliver(
        payload("1969-07-20 20:17:00"),
        payload("0001-01-01 03:00:00"),
        make_sale_payload("09:10"),
    )
    streamed = jobs.country_windows(feed.messages, feed.out, exact=exact).run().result()
    archive = FolderTopic(str(tmp_path / "topic")).read(spark)
    assert_rows_equal(
        streamed, rows(aggregates.country_windows(parse_messages(archive)))
    )
    assert {str(row[0])[:16] for row in rows(streamed)} == {
        *["0001-01-01 02:30", "0001-01-01 03:00"],
        *["1969-07-20 19:30", "1969-07-20 20:00"],
        *["2011-10-01 08:30", "2011-10-01 09:00"],
    }


def test_an_old_sale_is_late_only_after_a_newer_delivery(spark, tmp_path):
    old = payload("1969-07-20 20:17:00")
    sent = [
        ("2011-10-01", old),
        ("2011-10-02", make_sale_payload("09:10")),
        ("2011-11-01", old),
    ]
    stored = [
        (number, 0, utc(day), "A", text) for number, (day, text) in enumerate(sent)
    ]
    data_dir = write_tables(tmp_path, invoice_messages=stored)
    windows = streams.stream_windows_with_lateness(spark, data_dir)
    starts = ["19:30", "20:00", "08:30", "09:00"]
    assert collect_window_counts(windows) == dict.fromkeys(starts, (1, 1))


def test_an_archive_of_one_instant_still_comes_in_two_deliveries(spark, tmp_path):
    stored = [(2**62 + number, 0, utc("2011-10-01"), None, None) for number in range(4)]
    archive = make_dataframe(spark, "invoice_messages", stored)
    topics = replay(archive, str(tmp_path), bucket_by_equal_spans(archive, 2))
    assert [topic.read(spark).count() for topic in topics] == [2, 4]


def test_a_stopped_replay_resumes_in_its_folder(
    spark, small_dir, tmp_path, monkeypatch
):
    run, runs = jobs.StreamJob.run, []

    def stop_at_the_second(job):
        runs.append(job)
        if len(runs) == 2:
            raise OSError("stopped")
        return run(job)

    monkeypatch.setattr(jobs.StreamJob, "run", stop_at_the_second)
    with pytest.raises(OSError, match="stopped"):
        streams.stream_daily_summary_upsert(spark, small_dir, str(tmp_path))
    resumed = streams.stream_daily_summary_upsert(spark, small_dir, str(tmp_path))
    assert len(runs) == 4
    assert_matches_sql(resumed, small_dir, streams_sql.STREAM_DAILY_SUMMARY_UPSERT)


def test_a_replay_releases_its_deliveries_in_order_of_arrival(spark, tmp_path):
    days = [30, 1, 11, 2, 20, 12]
    stored = [(day, 0, utc(f"2011-10-{day:02d}"), None, None) for day in days]
    archive = make_dataframe(spark, "invoice_messages", stored)
    held = [
        sorted(message.message_id for message in topic.read(spark).collect())
        for topic in replay(archive, str(tmp_path), bucket_by_equal_spans(archive, 3))
    ]
    assert held == [[1, 2], [1, 2, 11, 12, 20], sorted(days)]


def test_closed_windows_leave_no_state(feed):
    feed.deliver(
        *[make_sale_payload(f"0{hour}:10", CustomerID=hour) for hour in range(8)],
        make_sale_payload("20:10"),
    )
    query = jobs.country_windows(feed.messages, feed.out).start(live=False)
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2]


def test_a_busy_customers_lines_are_read_once_and_combined_before_the_shuffle(
    feed, capsys
):
    feed.deliver(*[make_sale_payload("09:10")] * 30_000)
    job = jobs.country_windows(feed.messages, feed.out)
    query = job.start(live=False)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 30_000
    assert set(collect_window_counts(job.result()).values()) == {(30_000, 1)}
    query.explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"Exchange.*\n.*partial_collect_set", plan)
        and plan.count("Exchange") == 1
    )
    assert not re.search("Arrow|Python|Union", plan)


def test_a_busy_countrys_customers_are_spread_over_small_state_rows(feed):
    job = jobs.country_windows(feed.messages, feed.out)
    for first in (0, 1_000):
        feed.deliver(
            *[
                make_sale_payload("09:10", CustomerID=own)
                for own in range(first, first + 3_000)
            ]
        )
        query = job.start(live=False)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2 * 64
    assert set(collect_window_counts(job.result()).values()) == {(6_000, 4_000)}


def test_the_daily_summary_reads_once_and_keeps_its_state_on_disk(spark, feed):
    feed.deliver(make_sale_payload("09:10"), make_sale_payload("09:20"))
    query = jobs.daily_summary(feed.messages, feed.out).start(live=False)
    query.awaitTermination()
    [progress] = query.recentProgress
    assert progress.numInputRows == 2
    assert "rocksdbSstFileSize" in progress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_a_local_stream_has_no_more_state_partitions_than_cores(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, 1_000)
    feed = StreamHarness(session, tmp_path)
    feed.deliver(make_sale_payload("09:10"))
    query = jobs.arrivals(feed.messages, feed.out).start(live=False)
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert state.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert session.conf.get(SHUFFLE_PARTITIONS) == "1000"


def test_a_live_job_emits_only_the_windows_that_changed(spark, feed, tmp_path):
    job = jobs.country_windows(feed.messages, feed.out)
    assert job.interval == "30 seconds"
    watched = job.to(MemorySink("window_updates"), str(tmp_path / "watched"))
    query = replace(watched, interval="50 milliseconds").start()
    try:
        for clock in ("09:10", "09:35"):
            feed.deliver(make_sale_payload(clock))
            query.processAllAvailable()
    finally:
        query.stop()
    updates = [
        (f"{row[0]:%H:%M}", row[4]) for row in rows(spark.table("window_updates"))
    ]
    assert sorted(updates) == [("08:30", 1), ("09:00", 1), ("09:00", 2), ("09:30", 1)]


@pytest.mark.parametrize(
    ("make_job", "size"), [(jobs.country_windows, 2), (jobs.daily_summary, 1)]
)
def test_watched_rows_are_stored_once_in_the_checkpoint(
    spark, feed, tmp_path, make_job, size
):
    name = f"watched_{make_job.__name__}"
    checkpoint = tmp_path / "watched"
    watched = make_job(feed.messages, feed.out).to(MemorySink(name), str(checkpoint))

    def show_and_fail(*batch):
        watched.table.on_change(*batch)
        raise OSError("stopped before the commit")

    feed.deliver(make_sale_payload("09:10"))
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        replace(watched, table=replace(watched.table, on_change=show_and_fail)).run()
    feed.deliver(make_sale_payload("09:20"))
    watched.run()
    shown = spark.table(name)
    assert shown.count() == 2 * size
    assert watched.result().exceptAll(shown).isEmpty()
    assert shown.inputFiles() and all(
        str(checkpoint) in path for path in shown.inputFiles()
    )


def test_the_console_sink_takes_every_update(feed, tmp_path):
    feed.deliver(make_sale_payload("09:10"))
    job = jobs.country_windows(feed.messages, feed.out, exact=False)
    query = job.to(ConsoleSink(), str(tmp_path / "console")).start(live=False)
    query.awaitTermination()
    assert sum(progress.sink.numOutputRows for progress in query.recentProgress) == 2


def test_the_console_shows_whole_rows_of_exact_windows(feed, tmp_path, capsys):
    feed.deliver(
        *[make_sale_payload("09:10", CustomerID=customer) for customer in range(9)]
    )
    jobs.country_windows(feed.messages, feed.out).to(
        ConsoleSink(), str(tmp_path / "console")
    ).run()
    shown = re.findall(r"Veldmark *\|(\S+) *\|(\d+) *\|(\d+)", capsys.readouterr().out)
    assert shown == [("45.0", "9", "9")] * 2


def test_a_named_table_can_be_queried_while_its_stream_runs(spark, feed):
    job = jobs.decode_messages(feed.messages, feed.out, name="live_lines")
    query = replace(job, interval="50 milliseconds").start()
    try:
        for expected in (2, 4):
            feed.deliver(make_sale_payload("09:10"), None)
            query.processAllAvailable()
            spark.sql("REFRESH TABLE live_lines")
            assert query.isActive and spark.table("live_lines").count() == expected
    finally:
        query.stop()


def test_a_restart_lands_each_message_once(feed):
    job = jobs.ingest_lines(feed.messages, feed.out)
    feed.deliver(
        make_sale_payload("09:10"),
        make_sale_payload("09:10"),
        make_sale_payload("09:10", Quantity=-1),
    )
    assert job.run().result().count() == 2
    assert job.run().result().count() == 2
    feed.deliver(payload("2009-01-01 00:00:00"))
    landed = job.run().result().select("message_id", "year_no")
    assert_rows_equal(landed, [(0, 2011), (1, 2011), (3, 2009)])


def test_a_restart_answers_each_request_once(spark, tmp_path):
    model = LinearModel.from_table(make_dataframe(spark, "served_weights", WEIGHTS))
    log = str(tmp_path / "log")
    for request_id in (1, 2):
        request = (request_id, utc("2012-03-01"), "/predict", '{"Month": 12}', 200, 0.1)
        make_dataframe(spark, "score_requests", [request]).write.parquet(
            log, mode="append"
        )
        requests = stream_table(spark, log, SCORE_REQUESTS)
        answers = (
            jobs.score_requests(requests, model, str(tmp_path / "out")).run().result()
        )
    assert_rows_equal(
        answers.drop("received_at"), [(n, "ok", 25.5, "Peak Season") for n in (1, 2)]
    )


def test_a_stop_in_the_middle_of_an_upsert_loses_and_repeats_nothing(feed, monkeypatch):
    job = jobs.daily_summary(feed.messages, feed.out)
    feed.deliver(payload("2011-10-01 09:00:00"), payload("2011-10-02 09:00:00"))
    job.run()

    replace_periods = UpsertSink._replace_periods

    def lose_the_month(sink, merged):
        replace_periods(sink, merged.filter("sale_date = DATE'2011-10-02'"))
        raise OSError("stopped halfway")

    feed.deliver(payload("2011-10-02 10:00:00", InvoiceNo="I2"))
    with monkeypatch.context() as patch:
        patch.setattr(UpsertSink, "_replace_periods", lose_the_month)
        with pytest.raises(StreamingQueryException, match="stopped halfway"):
            job.run()
    expected = [(date(2011, 10, 1), 5.0, 1, 1), (date(2011, 10, 2), 10.0, 2, 1)]
    assert_rows_equal(job.run().result(), expected)


def test_upserts_replace_by_key_and_can_be_repeated(spark, tmp_path):
    sink = UpsertSink(str(tmp_path / "table"), ["day", "country"], "day")
    january = date(2011, 1, 1)
    february = date(2011, 2, 1)
    batches = [
        [(january, None, 1), (january, "UK", 1), (february, None, 1)],
        [(january, None, 2), (january, "FR", 2)],
    ]
    for batch_id in (0, 0, 1, 1):
        updates = spark.createDataFrame(
            batches[batch_id], "day date, country string, n int"
        )
        sink.apply(updates, batch_id, str(tmp_path / "stage"))
    assert_rows_equal(sink.read(spark, updates.schema), [*batches[0][1:], *batches[1]])


def test_a_live_job_stops_when_asked_and_can_carry_on(spark, feed):
    feed.deliver(make_sale_payload("09:10"))
    job = jobs.daily_summary(feed.messages, feed.out)
    stop = Event()
    stop.set()
    job.run(live=True, stop=stop)
    assert spark.streams.active == []
    assert_rows_equal(job.run().result(), [(date(2011, 10, 1), 5.0, 1, 1)])


def test_a_failure_is_passed_on_and_leaves_no_query_running(spark, feed):
    feed.deliver(make_sale_payload("09:10"))
    poisoned = feed.messages.filter(
        assert_true(col("message_id") < 0, "poisoned").isNull()
    )
    with pytest.raises(StreamingQueryException, match="poisoned"):
        jobs.ingest_lines(poisoned, feed.out).run()
    assert spark.streams.active == []


def test_approximate_windows_have_exact_totals_and_close_customer_counts(
    spark, medium_dir
):
    windows = run_duckdb_sql(medium_dir, streams_sql.STREAM_COUNTRY_WINDOWS)
    exact = {row[:3]: row[3:] for row in rows(windows)}
    found = rows(streams.stream_country_windows_approx(spark, medium_dir))
    assert len(found) == len(exact)
    for row in found:
        revenue, lines, customers = exact[row[:3]]
        assert row[3:5] == (revenue, lines)
        assert abs(row[5] - customers) <= (max(3, 0.1 * customers) if customers else 0)


def test_a_crowded_window_keeps_a_small_state(spark, feed):
    feed.deliver(
        *[make_sale_payload("09:10", CustomerID=customer) for customer in range(30_000)]
    )
    job = jobs.country_windows(feed.messages, feed.out, exact=False).run()
    for _, customers in collect_window_counts(job.result()).values():
        assert customers == pytest.approx(30_000, rel=0.1)
    state = spark.read.format("statestore").load(job.checkpoint)
    assert 0 < state.agg(F.max(length(to_json("value")))).first()[0] < 8_000
