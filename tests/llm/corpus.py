"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import assert_rows_equal, rows
from tillbook.llm.tables import CORPUS_TABLES

SYLLABLES = {
    "de": "sch ung keit ver ge ach tz pf ü ein".split(),
    "en": "th ing ed wh ly sh ou ea nd st".split(),
    "es": "ción ñ ado ll rr os ez ja bo í".split(),
    "fr": "eau é è oi aux ç ment ier que ê".split(),
}

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\U0001f381 é x\x00 \x1c", "x" * 70_000]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return "".join(words).strip()


def replace_words(text: str, positions: Iterable[int], marker: object = "") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"changed{marker}x{position}"
    return " ".join(words)


def make_arrow_table(name_or_ddl: str, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table for a corpus table name or DDL schema, padding short rows with nulls."""
    schema = to_arrow_schema(
        StructType.fromDDL(CORPUS_TABLES.get(name_or_ddl, name_or_ddl))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def table(
    spark: SparkSession, name_or_ddl: str, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name_or_ddl, records)).coalesce(2)


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    for name in CORPUS_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*column_names.split(), "odd name.x"]}
    )


def assert_agrees_with_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, rows(expected))
