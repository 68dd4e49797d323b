"""Tests that every query with reference SQL matches DuckDB on typical, edge case and empty data."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql
from tillbook.concurrency import run_concurrently
from tillbook.plans import ingest, ingest_sql, streams, streams_sql, year_end
from tillbook.plans.catalog import all_plans


def _load_sql_statements() -> dict[str, str]:
    statements = {}
    for name, plan in all_plans().items():
        sql_module = f"{plan.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            statements[name] = sql
    return statements


SQL_STATEMENTS = _load_sql_statements()


@pytest.fixture
def on_all_data(spark, small_dir, awkward_dir, empty_dir):
    """Run a plan on all three datasets concurrently, in separate sessions to isolate temp views."""

    def run(plan) -> dict[str, pa.Table]:
        def run_on_dataset(data_dir: str) -> pa.Table:
            return plan(spark.newSession(), data_dir).toArrow()

        data_dirs = (small_dir, awkward_dir, empty_dir)
        return run_concurrently(
            spark, {path: partial(run_on_dataset, path) for path in data_dirs}
        )

    return run


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(on_all_data, name):
    plan = getattr(year_end, name, all_plans()[name])
    for data_dir, result in on_all_data(plan).items():
        assert_matches_sql(result, data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    ("plan", "free_column", "sql"),
    [
        (ingest.publish_invoice_messages, "payload", ingest_sql.DELIVERED_FIELDS),
        (ingest.topic_to_lakehouse_load, "processed_at", ingest_sql.LANDED_LINES),
        (streams.stream_ingest_invoice_lines, "processed_at", ingest_sql.LANDED_LINES),
        (streams.stream_parse_messages, "processed_at", streams_sql.DECODED_MESSAGES),
    ],
    ids=["publish", "topic load", "stream ingest", "stream parse"],
)
def test_query_matches_reference_sql_ignoring_excluded_column(
    on_all_data, plan, free_column, sql
):
    for data_dir, result in on_all_data(plan).items():
        assert result[free_column].null_count == 0
        assert_matches_sql(result.drop_columns(free_column), data_dir, sql)


def test_new_sessions_use_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    )
