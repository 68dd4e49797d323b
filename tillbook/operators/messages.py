"""Serialize and deserialize invoice lines as JSON messages, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    struct,
    to_json,
    transform,
    when,
)

from tillbook.functions.calendar import TIME_FORMAT
from tillbook.functions.flat_json import parse_flat_json
from tillbook.functions.numbers import finite_or_null
from tillbook.functions.parsing import (
    json_string_or_null,
    evaluate_once,
    parse_json,
    parse_utc_time,
)
from tillbook.operators.cleaning import clean_ingested
from tillbook.operators.lines import with_calendar, with_processed_at, with_revenue

# Maps each invoice line column to its JSON payload field.
PAYLOAD_FIELDS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "revenue": "Revenue",
}

# Spark coerces any JSON value into a string field, whereas a variant preserves the original type.
PAYLOAD_SCHEMA = """struct<
    InvoiceNo: variant, StockCode: variant, Description: variant, Quantity: bigint,
    InvoiceDate: string, UnitPrice: double, CustomerID: string, Country: variant, Revenue: double
>"""

USUAL_PAYLOAD = """
    InvoiceNo string, StockCode string, Description string, Quantity bigint,
    InvoiceDate string, UnitPrice double, CustomerID bigint, Country string, Revenue double
"""

# Matches a JSON object, array or boolean that has been coerced to a string.
NEITHER_NUMBER_NOR_TEXT = r"\A([\[{]|true\z|false\z)"


def encode_messages(lines: DataFrame) -> DataFrame:
    """Serialize each line as a message keyed by product. Missing values are written as JSON null."""
    fields = [col(column).alias(field) for column, field in PAYLOAD_FIELDS.items()]
    options = {
        "timestampFormat": TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    return with_revenue(lines).select(
        col("stock_code").alias("message_key"),
        to_json(struct(*fields), options).alias("payload"),
    )


def with_payload_fields(messages: DataFrame) -> DataFrame:
    """Add the raw payload fields as columns, keeping the timestamp string and producer's revenue.

    Batch payloads in the standard layout use a vectorized fast path. Streams are parsed in the JVM.
    """
    record = _parse_validated_payload(col("payload"))
    if not messages.isStreaming:
        fast_path_record = parse_flat_json(col("payload"), USUAL_PAYLOAD)
        customer_id = fast_path_record["CustomerID"].cast("string")
        record = coalesce(fast_path_record.withField("CustomerID", customer_id), record)
    fields = [
        col("sent")[field].alias(column) for column, field in PAYLOAD_FIELDS.items()
    ]
    # Parse in a projection to use codegen; Spark would interpret the expression inside a generator.
    parsed = messages.withColumn("sent", record)
    return parsed.withColumn("sent", evaluate_once(col("sent"))).select(
        *messages.columns, *fields
    )


def _parse_validated_payload(payload: Column) -> Column:
    """Parse an arbitrary payload into a struct, validating its JSON syntax and field types."""

    def validate_types(record: Column) -> Column:
        # Preserve the customer ID's original digits. Reparse as a variant only if its type is suspect.
        customer_id = when(
            record["CustomerID"].rlike(NEITHER_NUMBER_NOR_TEXT),
            json_string_or_null(
                parse_json(payload, "struct<CustomerID: variant>")["CustomerID"]
            ),
        ).otherwise(record["CustomerID"])
        values = {field: record[field] for field in PAYLOAD_FIELDS.values()}
        string_fields = ("InvoiceNo", "StockCode", "Description", "Country")
        values |= {
            field: json_string_or_null(record[field]) for field in string_fields
        } | {"CustomerID": customer_id}
        return struct(*[value.alias(field) for field, value in values.items()])

    return transform(array(parse_json(payload, PAYLOAD_SCHEMA)), validate_types)[0]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed invoice line and recompute revenue, without cleaning.

    A missing or mistyped field becomes null without affecting the others. A malformed payload
    yields null for every field.
    """
    raw = with_payload_fields(messages.select("message_id", "payload")).drop(
        "payload", "revenue"
    )
    timestamped = raw.withColumn(
        "invoice_date", evaluate_once(parse_utc_time(raw["invoice_date"], TIME_FORMAT))
    )
    typed = timestamped.withColumns(
        {
            "quantity": col("quantity").try_cast("int"),
            "unit_price": finite_or_null("unit_price"),
        }
    )
    return with_processed_at(with_revenue(typed))


def sales_from_messages(messages: DataFrame) -> DataFrame:
    """Parse and clean messages into rows for the invoice line table, adding calendar columns."""
    sales = clean_ingested(parse_messages(messages)).drop("processed_at")
    widened = sales.withColumn("quantity", col("quantity").cast("bigint"))
    return with_processed_at(with_calendar(widened))


def delivery_check(messages: DataFrame) -> DataFrame:
    """Report message, key and malformed payload counts and arrival time range per topic partition.

    A payload is malformed if it is not a JSON object.
    """
    is_malformed = parse_json(col("payload"), "struct<InvoiceNo: string>").isNull()
    flagged = messages.withColumn("unreadable", is_malformed)
    return flagged.groupBy("topic_partition").agg(
        count("*").alias("message_count"),
        countDistinct("message_key").alias("key_count"),
        count_if("unreadable").alias("unreadable_count"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
