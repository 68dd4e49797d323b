"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import tables
from tillbook.session import build_session


def get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must be UTC in any session, so test in a zone with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    rows_by_table = {name: [] for name in tables.EDGE_CASE_TABLES} | {
        "served_weights": tables.WEIGHTS
    }
    return tables.write_tables(tmp_path_factory.mktemp("empty"), **rows_by_table)


@pytest.fixture(scope="session")
def seven_lines(spark):
    return tables.make_dataframe(spark, "invoice_lines", tables.BASE_LINES)
