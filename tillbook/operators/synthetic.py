"""Scaled-up and synthetic sales data for load tests and demos, reproducible from a seed."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    getbit,
    least,
    lit,
    rint,
    sequence,
    xxhash64,
)

from tillbook.concurrency import run_concurrently
from tillbook.functions import calendar
from tillbook.functions.draws import random_bits, uniform, uniform_int
from tillbook.functions.money import mean_price
from tillbook.operators.lines import with_revenue
from tillbook.operators.ordering import with_offsets
from tillbook.sources.workspace import materialize

ROWS_PER_TASK = 4_000_000

# Jitter applied to each copied line: a delay in whole hours and a price multiplier.
DELAY_HOURS = (0, 23)
PRICE_JITTER = (0.95, 1.05)

# A few copies are generated within the input partitions. For more, each line is shuffled once per
# batch of copies and exploded only after the shuffle. A batch (run) has one copy per bit of a long.
MAX_COPIES_WITHOUT_SHUFFLE = 4
COPIES_PER_RUN = 64

# Parameters for synthetic lines. All ranges are inclusive.
LINES_PER_INVOICE = 5
FIRST_DAY = date(2009, 12, 1)
LAST_DAY = date(2011, 12, 9)
TRADING_MINUTES = (7 * 60, 20 * 60 + 59)
CUSTOMER_ID_RANGE = (12_000, 18_500)
QUANTITY_RANGE = (1, 12)
PRICE_SPREAD = (0.9, 1.1)


def scale_up(lines: DataFrame, target_rows: int, seed: int = 42) -> DataFrame:
    """Return the fewest full copies of ``lines`` that reach the target, numbered by ``copy_no``.

    Copy ``i`` is shifted forward by ``i`` months, and each line gets a random delay and price
    jitter. The jitter is derived from a hash of the line's values, so duplicates remain duplicates.
    """
    if target_rows < 1:
        raise ValueError("the target must be at least one row")
    source_rows = lines.count()
    last_copy = (target_rows - 1) // source_rows if source_rows else 0
    batch_start = col("run_start")
    batch_end = least(batch_start + (COPIES_PER_RUN - 1), lit(last_copy))
    batch_starts = sequence(lit(0), lit(last_copy), lit(COPIES_PER_RUN))
    batches = (
        lines.withColumn("fingerprint", xxhash64(*lines.columns))
        .withColumn("unit_price", col("unit_price").cast("double"))
        .withColumn("run_start", explode(batch_starts))
    )
    if last_copy >= MAX_COPIES_WITHOUT_SHUFFLE:
        batches = batches.repartition(
            _num_partitions(lines, source_rows * (last_copy + 1))
        )
    copies = batches.withColumn("copy_no", explode(sequence(batch_start, batch_end)))

    delay = uniform_int(
        random_bits(seed, "delay", "fingerprint", "copy_no"), *DELAY_HOURS
    )
    price_factor = uniform(
        random_bits(seed, "price", "fingerprint", "copy_no"), *PRICE_JITTER
    )
    shifted_date = calendar.add_utc_months("invoice_date", col("copy_no"))
    jittered = copies.withColumns(
        {
            "invoice_date": calendar.add_seconds(
                shifted_date, delay * calendar.SECONDS_PER_HOUR
            ),
            "unit_price": col("unit_price") * price_factor,
        }
    )
    return with_revenue(jittered.select(*lines.columns, "copy_no"))


def copy_totals(scaled_df: DataFrame) -> DataFrame:
    """Return control totals for each copy in the output of ``scale_up``.

    Each invoice number appears in every copy. Tracking its copies in a bitmap shuffles it once
    per batch of copies, whereas ``countDistinct`` would shuffle it once per copy.
    """
    bit = col("copy_no") % COPIES_PER_RUN
    bitmaps = (
        scaled_df.filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no", (col("copy_no") - bit).alias("run_start"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias("seen")
        )
    )
    invoice_counts = (
        bitmaps.withColumn("place", explode(sequence(lit(0), lit(COPIES_PER_RUN - 1))))
        .groupBy((col("run_start") + col("place")).alias("copy_no"))
        .agg(F.sum(getbit("seen", "place")).alias("invoice_count"))
    )
    totals = scaled_df.groupBy("copy_no").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.join(invoice_counts, "copy_no", "left").select(
        "copy_no",
        "line_count",
        "total_quantity",
        coalesce("invoice_count", lit(0)).alias("invoice_count"),
        "first_sale",
        "last_sale",
        "revenue",
    )


def synthesize_lines(lines: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Generate ``size`` clean lines with the products, mean prices and country mix of ``lines``.

    Products are sampled uniformly per line; time, customer and country are sampled per invoice.
    """
    spark = lines.sparkSession
    priced_lines = lines.filter(col("unit_price") > 0)
    prices = priced_lines.groupBy("stock_code").agg(
        mean_price(priced_lines).alias("base_price")
    )
    country_counts = lines.filter(col("country").isNotNull()).groupBy("country").count()
    products, countries = run_concurrently(
        spark,
        {
            "products": lambda: _WeightedSampler(
                prices.withColumn("count", lit(1)), "stock_code"
            ),
            "countries": lambda: _WeightedSampler(country_counts, "country"),
        },
    ).values()
    if size and (products.is_empty or countries.is_empty):
        raise ValueError("there is no priced product or no country to draw")

    def hash_line(salt: str) -> Column:
        return random_bits(seed, salt, "line_no")

    def hash_invoice(salt: str) -> Column:
        return random_bits(seed, salt, "invoice")

    line_ids = (
        spark.range(0, size, numPartitions=_num_partitions(lines, size))
        .toDF("line_no")
        .withColumn("invoice", floor(col("line_no") / LINES_PER_INVOICE) + 1)
    )
    sampled = countries.draw(
        products.draw(line_ids, hash_line("product")), hash_invoice("country")
    )
    day = uniform_int(hash_invoice("day"), 0, (LAST_DAY - FIRST_DAY).days)
    minute = uniform_int(hash_invoice("time"), *TRADING_MINUTES)
    seconds = day * calendar.SECONDS_PER_DAY + minute * 60
    price = col("base_price") * uniform(hash_line("price"), *PRICE_SPREAD)
    return with_revenue(
        sampled.select(
            "line_no",
            col("invoice").cast("string").alias("invoice_no"),
            "stock_code",
            uniform_int(hash_line("quantity"), *QUANTITY_RANGE).alias("quantity"),
            calendar.add_seconds(
                calendar.timestamp_literal(str(FIRST_DAY)), seconds
            ).alias("invoice_date"),
            (rint(price * 100) / 100).alias("unit_price"),
            uniform_int(hash_invoice("customer"), *CUSTOMER_ID_RANGE).alias(
                "customer_id"
            ),
            "country",
        )
    )


class _WeightedSampler:
    """Weighted sampling with replacement from a table of any size, using ``count`` as the weight.

    Each row covers a range of the cumulative weight, so matching a random integer (``ticket``) to
    a row is a range join. To make it an equi-join, the total weight is split into as many
    equal-width buckets (``slot``) as there are rows, and each row is replicated to every bucket it
    overlaps. This at most doubles the table, and reduces skew by spreading a heavily weighted
    row's samples over many join keys.
    """

    def __init__(self, choices: DataFrame, key: str) -> None:
        offsets_df = materialize(with_offsets(choices, [key], weight="count"), key)
        row_count, total_weight = offsets_df.agg(count("*"), F.max("total")).first()
        self.is_empty = row_count == 0
        self._tickets = total_weight or 1
        self._slot_width = math.ceil(self._tickets / max(row_count, 1))
        start = col("offset")
        end = col("offset") + col("count") - 1
        self._slots = offsets_df.select(
            *choices.drop("count").columns,
            start.alias("first_ticket"),
            end.alias("last_ticket"),
            explode(sequence(self._slot_of(start), self._slot_of(end))).alias("slot"),
        )

    def draw(self, df: DataFrame, bits: Column) -> DataFrame:
        """Join each row of ``df`` to a choice sampled using its random ``bits``."""
        position = col("ticket")
        return (
            df.withColumn("ticket", uniform_int(bits, 0, self._tickets - 1))
            .withColumn("slot", self._slot_of(position))
            .join(self._slots, "slot")
            .filter(position.between(col("first_ticket"), col("last_ticket")))
            .drop("ticket", "slot", "first_ticket", "last_ticket")
        )

    def _slot_of(self, position: Column) -> Column:
        return floor(position / self._slot_width)


def _num_partitions(lines: DataFrame, num_rows: int) -> int:
    return max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_TASK),
    )
