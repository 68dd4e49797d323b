"""Training examples for demand models: feature columns, label encodings and train/test splits."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_date,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.draws import random_bits, uniform
from tillbook.operators.ordering import row_at, with_offsets
from tillbook.sources.tables import read_table, write_table

KEYS = ("stock_code", "country", "year_no", "month_no", "week_of_year", "day_of_week")
TARGET = "total_quantity"

# Maps each feature name, as used in requests and weight tables, to its column in the examples.
FEATURES = {
    "Year": "year_no",
    "Month": "month_no",
    "WeekOfYear": "week_of_year",
    "DayOfWeek": "day_of_week",
    "AvgUnitPrice": "avg_unit_price",
    "NumInvoices": "num_invoices",
    "UniqueCustomers": "unique_customers",
    "TotalRevenue": "total_revenue",
    "StockCode_idx": "stock_code_idx",
    "Country_idx": "country_idx",
}

# Maps each categorical column to its index column.
LABELS = {"stock_code": "stock_code_idx", "country": "country_idx"}
ENCODING_COLUMNS = "label string, value string, index int"

# The calendar year is paired with the ISO week, so early January days of week 52 or 53 sort last.
DAY_ORDER = ("year_no", "week_of_year", "day_of_week", "month_no")
CALENDAR_ORDER = (*DAY_ORDER, "stock_code", "country")

TRAIN, TEST = "train", "test"
SEED = 42


def feature_inputs(df: DataFrame) -> dict[str, Column]:
    """Map feature names to the columns present in ``df``. Models treat missing features as 0."""
    return {
        name: col(column) for name, column in FEATURES.items() if column in df.columns
    }


@dataclass(frozen=True)
class LabelEncodings:
    """A stored lookup table that indexes products and countries separately, in code point order.

    ``StringIndexer`` would hold every label in one process. As a stored table, the encodings are
    broadcast while they are under Spark's size threshold; above it they use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """

    numbered: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, path: str) -> LabelEncodings:
        """Index the distinct labels in ``examples`` in one pass and save them to ``path``."""
        distinct_values = (
            examples.unpivot([], list(LABELS), "label", "value").dropna().distinct()
        )
        ranked = with_offsets(distinct_values, ["value"], groups=["label"])
        index = col("offset").cast("int").alias("index")
        return cls(ranked.select("label", "value", index)).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncodings:
        """Load the encodings from ``path``."""
        return cls(read_table(spark, path, StructType.fromDDL(ENCODING_COLUMNS)))

    def save(self, path: str) -> LabelEncodings:
        """Save the encodings to ``path`` and return the stored copy."""
        return LabelEncodings(write_table(self.numbered, path))

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The value-to-index lookup table for each categorical column."""
        return {
            label: self.numbered.filter(col("label") == label)
            .drop("label")
            .toDF(label, index_col)
            for label, index_col in LABELS.items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the product and country index columns. Unseen labels get a null index."""
        encoded = df
        for label, lookup in self.tables.items():
            encoded = encoded.join(lookup, label, "left")
        return encoded.select(*df.columns, *LABELS.values())

    def encode_new(self, df: DataFrame) -> DataFrame:
        """Add both index columns, using the count of known labels as the index for unseen ones."""
        filled_indexes = {
            LABELS[label]: coalesce(
                LABELS[label], lookup.agg(count("*").cast("int")).scalar()
            )
            for label, lookup in self.tables.items()
        }
        return self.encode(df).withColumns(filled_indexes)


class TrainTestSplit(NamedTuple):
    """An expression assigning each example to the train or test set, and the size of each set."""

    side: Column
    train_size: int
    test_size: int

    @classmethod
    def counted(cls, examples: DataFrame, split_col: Column) -> TrainTestSplit:
        """Build a split from an arbitrary expression by counting the examples in each set."""
        return cls(
            split_col,
            *examples.agg(
                count_if(split_col == TRAIN), count_if(split_col == TEST)
            ).first(),
        )


def time_split(
    examples: DataFrame, train_fraction: float = 0.8, iso_years: bool = False
) -> TrainTestSplit:
    """Assign exactly the earliest ``train_fraction`` of ``examples``, rounded down, to training.

    This avoids a global sort. Daily counts locate the cutoff day, only that day is searched for
    the first test example, and every row is then compared with that example.
    With ``iso_years``, days around New Year are ordered by their ISO week-numbering year.
    """
    year = _iso_year() if iso_years else col("year_no")
    sort_cols = [year.alias("year_no"), *CALENDAR_ORDER[1:]]
    keys_df = examples.select(*sort_cols)
    # Safe to collect: one row per calendar day, regardless of the number of examples.
    daily_counts = sorted(keys_df.groupBy(*DAY_ORDER).count().collect())
    total = sum(day["count"] for day in daily_counts)
    train_size = remaining = int(total * Decimal(str(train_fraction)))
    for day in daily_counts:
        if remaining < day["count"]:
            is_cutoff_day = reduce(and_, [col(name) == day[name] for name in DAY_ORDER])
            first_test_row = row_at(
                keys_df.filter(is_cutoff_day), CALENDAR_ORDER, remaining
            )
            cutoff = struct(
                *[lit(first_test_row[name]).alias(name) for name in CALENDAR_ORDER]
            )
            split_col = when(struct(*sort_cols) < cutoff, TRAIN).otherwise(TEST)
            return TrainTestSplit(split_col, train_size, total - train_size)
        remaining -= day["count"]
    return TrainTestSplit(lit(TRAIN), total, 0)


def random_split(test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Return a split column assigning each example to test with probability ``test_fraction``."""
    random_value = uniform(random_bits(seed, "split", *KEYS))
    return when(random_value < test_fraction, TEST).otherwise(TRAIN)


def month_start() -> Column:
    """Return the first day of each example's month."""
    return make_date("year_no", "month_no", lit(1))


def _iso_year() -> Column:
    year = col("year_no")
    month = col("month_no")
    week = col("week_of_year")
    return (
        when((month == 1) & (week >= 52), year - 1)
        .when((month == 12) & (week == 1), year + 1)
        .otherwise(year)
    )
