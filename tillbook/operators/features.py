"""Demand per product, country and day: the tables that the models learn from."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    dayofweek,
    lag,
    least,
    lit,
    month,
    pmod,
    rint,
    size,
    struct,
    weekofyear,
    when,
    year,
)

from tillbook.functions.calendar import utc_date
from tillbook.functions.money import mean_price, revenue_sum
from tillbook.functions.numbers import exact_sum, rounded_ratio
from tillbook.operators.grouping import BUCKET
from tillbook.operators.lines import filter_sales, with_known_country
from tillbook.operators.ordering import top_k
from tillbook.operators.timeline import MOVING_AVERAGE_DAYS, trailing_week_window
from tillbook.session import SHUFFLE_PARTITIONS
from tillbook.sources.tables import repartition_by_size

# A series has one row per day, so even the busiest product's is no longer than the calendar.
SERIES = ("stock_code", "country")
PRODUCT_DAY = (*SERIES, "sale_date")

# A day's lines are dealt out by invoice into so many parts. Of a busy product's day, only the
# parts' totals and distinct customers meet in one task.
INVOICE_BUCKETS = 16

# A stored line takes about ten bytes, and several hundred while it is sorted and summed.
STORED_BYTES_PER_TASK = 6 << 20

# However large the table, a series of more lines than this is never summed in one task.
BUSY_SERIES_LINES = 50_000

# Series are weighed in so many hash buckets, which bounds the list of busy ones on any table.
SERIES_BUCKETS = 1 << 18


def daily_units(lines: DataFrame) -> DataFrame:
    """Units and revenue of the sales per product, country and UTC day."""
    sales = _dated_sales(lines)
    return sales.groupBy(*PRODUCT_DAY).agg(*_volume_aggregates(sales))


def product_daily(lines: DataFrame, by_series: bool = False) -> DataFrame:
    """``daily_units`` with the day's calendar, mean price, invoices, customers and description.

    Weekdays run from Sunday 1 to Saturday 7. The description is the earliest one typed that day.

    ``by_series`` gives the same rows from one shuffle, after which ``lag_features`` needs none. It
    sums a whole series in one task, so it suits only lines that are not ``in_busy_series``.
    """
    sales, invoices = (
        _partition_by_series(lines) if by_series else _partition_by_invoice(lines)
    )
    described = when(
        col("description").isNotNull(), struct("invoice_date", "description")
    )
    days = sales.groupBy(*PRODUCT_DAY).agg(
        *_volume_aggregates(sales),
        mean_price(sales).alias("avg_price"),
        invoices.alias("num_invoices"),
        _distinct_count("customer_id").alias("unique_customers"),
        F.min(described)["description"].alias("description"),
    )
    figures = days.drop(*PRODUCT_DAY).columns
    return days.select(*PRODUCT_DAY, *_calendar_columns(dayofweek), *figures)


def demand_targets(lines: DataFrame) -> DataFrame:
    """The keys and the units sold of ``demand_features``, which are cheaper on their own."""
    return daily_units(with_known_country(lines)).select(*_keys_and_target())


def demand_features(lines: DataFrame) -> DataFrame:
    """The training table: sales per product, known country and day, with Monday as weekday 0."""
    return product_daily(with_known_country(lines)).select(
        *_keys_and_target(),
        col("daily_revenue").alias("total_revenue"),
        col("avg_price").alias("avg_unit_price"),
        "num_invoices",
        "unique_customers",
        "description",
    )


def lag_features(daily: DataFrame) -> DataFrame:
    """Add to ``daily_units`` the previous selling day's figures and a rolling mean of units.

    The lags and the change are 0 on a series' first day. The mean includes the day itself.
    """

    def previous(name: str) -> Column:
        return lag(name).over(Window.partitionBy(*SERIES).orderBy("sale_date"))

    return daily.withColumns(
        {
            "prev_day_qty": coalesce(previous("daily_qty"), lit(0)),
            "prev_day_revenue": coalesce(previous("daily_revenue"), lit(0.0)),
            "qty_change": coalesce(col("daily_qty") - previous("daily_qty"), lit(0)),
            "avg_7day_qty": avg("daily_qty").over(trailing_week_window(*SERIES)),
        }
    )


def is_skewed_series(lines: DataFrame) -> Column:
    """Whether a line's series has too many sales among ``lines`` for one task. It counts them now.

    That is more than half of a shuffle partition's even share, or than ``BUSY_SERIES_LINES``.
    Series that share a hash bucket are weighed together, so a quiet one may pass for busy.
    """
    bucket = pmod(F.hash(*SERIES), SERIES_BUCKETS)
    sizes = filter_sales(lines).groupBy(bucket.alias(BUCKET)).count()
    parts = int(lines.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    share = sizes.agg(F.sum("count")).scalar() / parts
    busy = sizes.filter(
        col("count") > least(share / 2, lit(BUSY_SERIES_LINES))
    ).collect()
    return bucket.isin([row[BUCKET] for row in busy])


def product_daily_with_lags(lines: DataFrame, is_busy: Column) -> DataFrame:
    """The ``lag_features`` of ``product_daily``, with only the busy series spread over tasks.

    Spreading a series takes three shuffles, and keeping it together one. ``is_busy`` must be the
    same for all lines of a series and never null, as ``in_busy_series`` is. Run under
    ``SORTED_TOTALS_SETTINGS``, the lines are also sorted only once.
    """
    quiet = product_daily(lines.filter(~is_busy), by_series=True)
    busy = product_daily(lines.filter(is_busy))
    return lag_features(quiet).unionByName(lag_features(busy))


def feature_stats(features: DataFrame, k: int = 10) -> DataFrame:
    """Rounded means of the ``lag_features`` for the ``k`` countries that have the most rows."""
    # Each rolling mean is a whole number of these parts, which lets them be summed exactly.
    parts = math.lcm(*range(1, MOVING_AVERAGE_DAYS + 1))
    rolling_parts = rint(col("avg_7day_qty") * parts).cast("bigint")
    rows = count("*")
    stats = features.groupBy("country").agg(
        rows.alias("feature_rows"),
        rounded_ratio(F.sum("daily_qty"), rows).alias("avg_daily_qty"),
        rounded_ratio(exact_sum("daily_revenue"), rows).alias("avg_daily_revenue"),
        rounded_ratio(F.sum(rolling_parts), rows * parts).alias("avg_7day_qty"),
    )
    return top_k(stats, k, "feature_rows", ["country"])


def _dated_sales(lines: DataFrame) -> DataFrame:
    return filter_sales(lines).withColumn("sale_date", utc_date("invoice_date"))


def _partition_by_invoice(lines: DataFrame) -> tuple[DataFrame, Column]:
    """The dated sales with each day spread over tasks, and the aggregate that counts invoices."""
    sales = _dated_sales(lines).withColumn(
        BUCKET, pmod(F.hash("invoice_no"), INVOICE_BUCKETS)
    )
    # Most groups have a line or two, so totals taken before this shuffle would outweigh the lines.
    dealt = repartition_by_size(sales, ["sale_date", BUCKET], STORED_BYTES_PER_TASK)
    # The window sorts the lines in the order in which they are then summed.
    by_invoice = Window.partitionBy(*PRODUCT_DAY, BUCKET).orderBy("invoice_no")
    # Nulls sort first, and so never differ from the line before.
    is_new = ~col("invoice_no").eqNullSafe(lag("invoice_no").over(by_invoice))
    return dealt.withColumn("_new_invoice", is_new), count_if("_new_invoice")


def _partition_by_series(lines: DataFrame) -> tuple[DataFrame, Column]:
    """The dated sales with each series in one task, and the aggregate that counts invoices."""
    # What the lines of an invoice have in common stands side by side, where it compresses well.
    numbers = ["invoice_date", "customer_id", "quantity", "unit_price"]
    texts = ["stock_code", "description", "country", "invoice_no"]
    # Whole series fill the tasks less evenly than days do, so each task is planned half full.
    dealt = repartition_by_size(
        lines.select(*numbers, *texts), SERIES, STORED_BYTES_PER_TASK // 2
    )
    return _dated_sales(dealt), _distinct_count("invoice_no")


def _distinct_count(name: str) -> Column:
    return size(collect_set(name)).cast("bigint")


def _volume_aggregates(sales: DataFrame) -> list[Column]:
    return [
        F.sum("quantity").alias("daily_qty"),
        revenue_sum(sales).alias("daily_revenue"),
    ]


def _calendar_columns(weekday: Callable[[str], Column]) -> list[Column]:
    return [
        year("sale_date").alias("year_no"),
        month("sale_date").alias("month_no"),
        weekofyear("sale_date").alias("week_of_year"),
        weekday("sale_date").alias("day_of_week"),
    ]


def _keys_and_target() -> list[Column | str]:
    return [
        *SERIES,
        *_calendar_columns(F.weekday),
        col("daily_qty").alias("total_quantity"),
    ]
