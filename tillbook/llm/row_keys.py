"""Row keys for joining results computed on narrow tables back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

BITMAP_WORDS = 1 << 20


def row_key() -> Column:
    """Build a join key that handles duplicate or null ids. Rows with equal id and text share it."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, with all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    Only the possible matches then need to be shuffled for a join. Membership is tested against a
    Bloom-style broadcast bitmap of at most ``BITMAP_WORDS`` rows. With hundreds of millions of
    keys, the bitmap saturates and every row is a possible match.
    """
    word_idx = pmod(shiftright(xxhash64("key"), 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), F.hash("key").bitwiseAND(63)
    )
    bitmap_df = keys_df.groupBy(word_idx.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_idx == col("word"), "left")
    might_match = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)
