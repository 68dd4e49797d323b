"""Tests for the size of Arrow batches passed to Python workers, using synthetic text."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lpad

from tillbook.llm.batches import map_batches, make_text_udf, with_struct_fields
from tillbook.session import changed_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SIZE_STATS_SCHEMA = "length long, held long"


def measure_batch_sizes(spark, mode: str, num_rows: int, text_length: int):
    """Return the row count, total text length and largest batch size in bytes."""

    def get_sizes(texts):
        return {
            "length": pc.binary_length(texts),
            "held": [texts.buffers()[2].size] * len(texts),
        }

    text_col = lpad(col("id").cast("string"), text_length, "x").alias("text")
    docs = spark.range(num_rows, numPartitions=1).select(text_col)
    if mode == "column":
        sizes_df = with_struct_fields(
            docs, make_text_udf(get_sizes, SIZE_STATS_SCHEMA)("text")
        )
    else:
        sizes_df = map_batches(
            docs,
            lambda batches: (get_sizes(batch["text"]) for batch in batches),
            SIZE_STATS_SCHEMA,
        )
    return sizes_df.agg(count("*"), F.sum("length"), F.max("held")).first()


@pytest.mark.parametrize("way", ["column", "partition"])
def test_default_limit_caps_batch_size_for_long_texts(spark, way):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    num_rows, total_length, max_batch_bytes = measure_batch_sizes(
        spark, way, 2_000, 10_000
    )
    assert (num_rows, total_length) == (2_000, 20_000_000)
    assert max_batch_bytes < 2_200_000


def test_text_exceeding_batch_limit_is_not_split(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert measure_batch_sizes(spark, "column", 3, 5_000_000) == (
        3,
        15_000_000,
        5_000_000,
    )


def test_respects_session_batch_limit(spark):
    with changed_settings(spark, {MAX_BATCH_BYTES_KEY: "8m"}):
        *_, max_batch_bytes = measure_batch_sizes(spark, "column", 2_000, 10_000)
    assert 8_000_000 < max_batch_bytes < 8_500_000
