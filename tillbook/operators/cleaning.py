"""Clean raw exports and decoded messages into valid sales lines. Rows are never deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from tillbook.functions import parsing
from tillbook.functions.calendar import TIME_FORMAT
from tillbook.functions.numbers import rounded_percent
from tillbook.operators.lines import filter_sales, with_revenue

# Maps export headers to standard column names.
STANDARD_NAMES = {
    "Invoice": "invoice_no",
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "UnitPrice": "unit_price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}


def standardize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename known headers to their standard names, ignoring case. Other columns are unchanged."""
    rename_map = {header.lower(): name for header, name in STANDARD_NAMES.items()}
    return raw_df.toDF(
        *[rename_map.get(header.lower(), header) for header in raw_df.columns]
    )


def coerce_types(raw_df: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric columns by standard name. Unparseable values become null."""
    parsers = {
        "quantity": parsing.parse_whole_number,
        "invoice_date": _parse_export_time,
        "unit_price": parsing.parse_number,
        "customer_id": parsing.parse_whole_number,
    }
    typed_cols = [
        (
            parsers[name](raw_df[position]).alias(name)
            if name in parsers
            else raw_df[position]
        )
        for position, name in enumerate(raw_df.columns)
    ]
    return raw_df.select(parsing.expand_struct_once(struct(*typed_cols)))


def clean_raw(raw_df: DataFrame) -> DataFrame:
    """Parse a raw export, drop invalid rows and add revenue.

    A valid row has a parseable timestamp and a positive quantity and price. It also needs a
    parseable customer ID, unless the export has no such column.
    """
    typed_df = coerce_types(standardize_columns(raw_df))
    return with_revenue(typed_df.filter(_is_usable(typed_df)))


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Count the rows that ``clean_raw`` keeps and drops in one pass, as a one-row summary."""
    typed_df = coerce_types(standardize_columns(raw_df))
    total_count = count("*")
    valid_count = count_if(_is_usable(typed_df))
    return typed_df.agg(
        total_count.alias("rows_before"),
        valid_count.alias("rows_after"),
        (total_count - valid_count).alias("rows_removed"),
        rounded_percent(total_count - valid_count, total_count, places=1).alias(
            "removed_pct"
        ),
    )


def clean_ingested(lines: DataFrame) -> DataFrame:
    """Filter decoded messages to sales with a stock code and timestamp, including guest sales."""
    return filter_sales(lines).dropna(subset=["stock_code", "invoice_date"])


def _parse_export_time(text: Column) -> Column:
    return parsing.parse_utc_time(text, TIME_FORMAT, parsing.US_TIME_FORMAT)


def _is_usable(typed_df: DataFrame) -> Column:
    is_valid = (
        col("invoice_date").isNotNull()
        & (col("quantity") > 0)
        & (col("unit_price") > 0)
    )
    return (
        is_valid & col("customer_id").isNotNull()
        if "customer_id" in typed_df.columns
        else is_valid
    )
