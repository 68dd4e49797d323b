"""Input table schemas. All timestamps are instants, reported in UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Typed sales history, with no primary key. Returns have a negative quantity, and guest purchases
# have a null customer_id.
INVOICE_LINES = _build_schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_date=TimestampType(),
    unit_price=DecimalType(10, 2),
    customer_id=LongType(),
    country=StringType(),
)

# Raw CSV export fields, before parsing.
RAW_INVOICE_LINES = _build_schema(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=StringType(),
    invoice_date=StringType(),
    price=StringType(),
    customer_id=StringType(),
    country=StringType(),
)

# Sales topic messages. Each payload is one invoice line as a JSON object.
INVOICE_MESSAGES = _build_schema(
    message_id=LongType(),
    topic_partition=IntegerType(),
    arrived_at=TimestampType(),
    message_key=StringType(),
    payload=StringType(),
)

# Actual quantity sold per product, country and day, with predictions from three models.
PAST_PREDICTIONS = _build_schema(
    stock_code=StringType(),
    country=StringType(),
    year_no=IntegerType(),
    month_no=IntegerType(),
    week_of_year=IntegerType(),
    day_of_week=IntegerType(),
    total_quantity=LongType(),
    lr_prediction=DoubleType(),
    rf_prediction=DoubleType(),
    gbt_prediction=DoubleType(),
)

# Gateway request log for the prediction service.
SCORE_REQUESTS = _build_schema(
    request_id=LongType(),
    received_at=TimestampType(),
    endpoint=StringType(),
    request_body=StringType(),
    http_status=IntegerType(),
    latency_seconds=DoubleType(),
)

# Linear model weights: one row for the intercept and one per feature.
SERVED_WEIGHTS = _build_schema(term=StringType(), weight=DoubleType())

# What-if inputs from planners.
DEMAND_SCENARIOS = _build_schema(
    scenario_id=LongType(),
    month_no=IntegerType(),
    day_of_week=IntegerType(),
    unit_price=DoubleType(),
    invoice_count=IntegerType(),
)

# Monitoring samples. Each time series is identified by (metric_name, instance_name).
METRIC_SAMPLES = _build_schema(
    metric_name=StringType(),
    instance_name=StringType(),
    sampled_at=TimestampType(),
    reading=DoubleType(),
)

INPUT_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "raw_invoice_lines": RAW_INVOICE_LINES,
    "invoice_messages": INVOICE_MESSAGES,
    "past_predictions": PAST_PREDICTIONS,
    "score_requests": SCORE_REQUESTS,
    "served_weights": SERVED_WEIGHTS,
    "demand_scenarios": DEMAND_SCENARIOS,
    "metric_samples": METRIC_SAMPLES,
}

# Exports and messages can have higher-precision prices and string customer IDs. These columns are
# read with their stored types so that tables ingested from those sources can also be queried.
FLEXIBLE_TYPE_COLUMNS = {"invoice_lines": ("unit_price", "customer_id")}

# Partition columns for invoice line tables ingested from the topic.
LINE_PARTITION_COLUMNS = ("year_no", "month_no")


def _override_line_types(**overrides: DataType) -> StructType:
    return _build_schema(
        **{field.name: field.dataType for field in INVOICE_LINES} | overrides
    )


# Expected invoice line schema for each source.
LINE_SCHEMAS = {
    "history": INVOICE_LINES,
    "export": _override_line_types(unit_price=DoubleType()),
    "topic": _override_line_types(unit_price=DoubleType(), customer_id=StringType()),
}
