"""Small input tables for tests. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import INPUT_TABLES

NAN, INF = float("nan"), float("inf")


def utc(timestamp: str, offset_seconds: float = 0) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc) + timedelta(
        seconds=offset_seconds
    )


def make_line(
    invoice_no,
    stock_code,
    description,
    quantity,
    timestamp,
    price,
    customer_id,
    country,
) -> tuple:
    return (
        invoice_no,
        stock_code,
        description,
        quantity,
        utc(timestamp),
        Decimal(price),
        customer_id,
        country,
    )


def payload(timestamp: str = "2011-10-01 09:10:00", **overrides) -> str:
    fields = {
        "InvoiceNo": "I1",
        "StockCode": "A",
        "Description": "alpha",
        "Quantity": 2,
        "InvoiceDate": timestamp,
        "UnitPrice": 2.5,
        "CustomerID": 7,
        "Country": "Veldmark",
        "Revenue": 99.0,
    }
    return json.dumps(fields | overrides)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


# Small enough to verify by hand. Covers ties, date gaps, a null customer and an ISO year boundary.
BASE_LINES = [
    make_line("I1", "A", "alpha", 2, "2010-12-30 09:10", "5.00", 1, "UK"),
    make_line("I1", "B", "beta", 1, "2010-12-30 09:10", "20.00", 1, "UK"),
    make_line("I2", "A", "alpha", 4, "2010-12-30 09:40", "2.50", 2, "UK"),
    make_line("I3", "A", "alpha", 3, "2011-01-02 10:00", "10.00", 1, "UK"),
    make_line("I4", "C", "gamma", 10, "2011-01-04 15:30", "2.00", 3, "FR"),
    make_line("I5", "D", "delta", 5, "2011-03-01 08:00", "4.00", 4, "DE"),
    make_line("I6", "E", "epsilon", 1, "2011-03-01 08:20", "10.00", None, "ES"),
]

# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        " padded ",
        "NULL",
        "007",
        "#hash",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
    ],
    *[
        "tab\t",
        "two\nlines",
        "dos\r\nlines",
        "\r",
        "\u00e9",
        "e\u0301",
        "\ufffd",
        "\U0001f381",
    ],
    "long " * 800,
]

LINES = [
    *BASE_LINES,
    *BASE_LINES[:2],
    # The number of tied products, countries and customers exceeds every top-N limit.
    *[
        make_line(
            f"T{n}",
            f"T{n}",
            "tied",
            3,
            "2011-06-05 23:59",
            "5.00",
            100 + n,
            f"Land {n}",
        )
        for n in range(25)
    ],
    *[
        make_line("V", f"V{n}", "tied", 3, "2011-12-31 00:00", "5.00", 9, "Veldmark")
        for n in range(12)
    ],
    *[
        make_line(text, text, text, 1, "2011-07-01 12:00", "0.99", 8, text)
        for text in EDGE_CASE_TEXTS
    ],
    *[
        make_line(
            "W",
            "W",
            None,
            n,
            f"2011-08-{2 * n:02d} 07:00:00.25",
            "1.01",
            2**62,
            "Veldmark",
        )
        for n in range(1, 11)
    ],
    # The earliest description is null, and the next two share a timestamp.
    make_line(None, "X", None, 1, "2009-12-31 01:00", "1.00", None, None),
    make_line(None, "X", "b", 1, "2009-12-31 02:00", "1.00", None, None),
    make_line(None, "X", "B", 1, "2009-12-31 02:00", "1.01", None, None),
    # A month with zero net revenue, then one whose mean line revenue is a rounding tie (-1.005).
    make_line("Z", "Z", "zero", 5, "2010-02-28 04:00", "3.00", 5, "uk"),
    make_line("RZ", "Z", "zero", -5, "2010-02-28 04:30", "3.00", 5, "uk"),
    make_line("R1", "Z", "zero", -1, "2010-03-14 05:30", "1.00", 6, "UK "),
    make_line("R2", "Z", "zero", 1, "2010-03-14 05:31", "-1.01", 6, "UK "),
    make_line("G", "G", "gift", 0, "2010-05-01 06:00", "0.00", 6, "UK"),
    make_line("H", "H", "bulk", 3_000_000_000, "2008-12-29 18:00", "9.99", 7, "FR"),
]

_NUMERIC_STRINGS = [
    *[
        "12",
        " 12 ",
        "12.0",
        "12.75",
        "0.5",
        ".5",
        "5.",
        "+3",
        "-3",
        "0",
        "1e2",
        "1.5E1",
        "1e-3",
    ],
    *[
        "1e999",
        "NaN",
        "inf",
        "12 pcs",
        "1,200",
        "12d",
        "0x10",
        "\t12",
        "12\n",
        "\u0661",
        "",
        None,
    ],
]
_TIMESTAMP_STRINGS = [
    *["2011-03-13 02:30:00", "1/2/2011 3:04", "12/31/2010 23:59", "02/03/2011 04:05"],
    *["2011-02-30 10:00:00", "2011-1-2 03:04:05", "2011-01-02", "2011-01-02T03:04:05"],
    *[
        " 2011-01-02 03:04:05",
        "13/1/2011 3:04",
        "0000-00-00 00:00:00",
        "soon",
        "",
        None,
    ],
]
_VALID_TIMESTAMP = "2011-01-02 03:04:05"

RAW_LINES = [
    *[
        ("1", "A", "a", text, _VALID_TIMESTAMP, "2.5", "7.0", "UK")
        for text in _NUMERIC_STRINGS
    ],
    *[
        ("2", "A", "a", "2", _VALID_TIMESTAMP, text, "7", "UK")
        for text in _NUMERIC_STRINGS
    ],
    *[
        ("3", "A", "a", "2", _VALID_TIMESTAMP, "2.5", text, "UK")
        for text in [*_NUMERIC_STRINGS, "1e30", "#7"]
    ],
    *[("4", "A", "a", "2", text, "2.5", "7", "UK") for text in _TIMESTAMP_STRINGS],
    *[
        (text, text, text, "1", _VALID_TIMESTAMP, "1", "1", text)
        for text in [*EDGE_CASE_TEXTS, None, None]
    ],
    (None,) * 8,
]

PAYLOADS = [
    *[
        payload(),
        payload(),
        payload(CustomerID="7"),
        payload(CustomerID=None, InvoiceNo=None),
    ],
    *[
        payload(Country=None),
        payload(Quantity=-2),
        payload(UnitPrice=0),
        payload(UnitPrice=3),
    ],
    *[
        payload(Quantity=value)
        for value in ("2", 2.0, 2.5, 2**31, 2**70, True, [2], {"n": 2})
    ],
    *[
        payload(UnitPrice=value, Country="Unpriced")
        for value in ("2.5", "NaN", "", None, [1])
    ],
    *[
        payload(InvoiceNo=5),
        payload(StockCode=5),
        payload(Description=["a"]),
        payload(Country={}),
    ],
    *[
        payload(CustomerID=value)
        for value in (True, "true", [7], "[7]", {"id": 7}, 7.5, "", 2**62)
    ],
    *[
        payload(InvoiceDate=value)
        for value in ("2011-02-30 10:00:00", "2011-10-01", 1317460200)
    ],
    *[payload(Description=text, Country=text) for text in EDGE_CASE_TEXTS],
    *[
        payload("2011-10-01 09:30:00"),
        payload(Till={"Country": "elsewhere", "Quantity": "x"}),
    ],
    *[
        payload().lower(),
        payload()[:-1],
        payload()[:70],
        payload() + " junk",
        payload() + "}",
    ],
    *[f" {payload()}\n", f"[{payload()}]", payload().replace('"', "'")],
    *["{}", "[]", "5", '"text"', "null", "heartbeat", "", None],
]

# The October batch ends at event time 23:40, so the window ending at 23:30 has just closed in November.
_ARRIVALS = [
    *[("2011-10-01 09:59:59.5", text) for text in PAYLOADS],
    ("2011-10-31 23:41:00", payload("2011-10-31 23:40:00")),
    ("2011-10-31 23:41:00", payload("2011-10-31 23:05:00")),
    ("2011-11-01 00:00:00", payload("2011-10-31 23:10:00", CustomerID=8)),
    ("2011-11-01 00:00:00", payload("2011-10-31 23:45:00")),
    ("2012-01-05 08:00:00", payload("2011-10-01 09:10:00", CustomerID=9)),
    ("2012-01-05 08:00:00", payload("2012-01-05 07:59:00")),
]
MESSAGES = [
    (
        1000 - index,
        index % 3,
        utc(arrival_time),
        [None, "A", "a", "A "][index % 4],
        text,
    )
    for index, (arrival_time, text) in enumerate(_ARRIVALS)
]

# Random forest and gradient boosting tie on error, and the linear model has a constant error.
PREDICTIONS = [
    *[
        (
            f"P{n}",
            f"Land {n % 12}",
            2008,
            12,
            [1, 52][n % 2],
            0,
            n,
            n + 40.0,
            0.5 * n,
            1.5 * n,
        )
        for n in range(30)
    ],
    ("Q1", "Land 0", 2009, 1, 2, 1, 5, NAN, 1.0, 1.0),
    ("Q2", "Land 0", 2009, 1, 2, 1, 5, 1.0, INF, 1.0),
    ("Q3", "Land 0", 2009, 1, 2, 1, 5, 1.0, 1.0, -INF),
]

WEIGHTS = [
    ("intercept", 1.5),
    ("Month", 2.0),
    ("TotalRevenue", 0.25),
    ("AvgUnitPrice", -3.0),
]

_JSON_OBJECTS = [
    *['{"Month": 11}', '{"Month": 7.0, "TotalRevenue": 1e2}', '{"Month": 11.5}', "{}"],
    *[
        '{"month": 11, "Year": "x", "Note": null}',
        '{"AvgUnitPrice": 100}',
        '{"Month": null}',
    ],
    *[
        '{"Month": "11"}',
        '{"Month": true}',
        '{"Month": [11]}',
        '{"Month": {"Month": 11}}',
    ],
    '{"Month": 1e308}',
]
_INVALID_BODIES = [
    None,
    "",
    "5",
    "null",
    '{"Month": 11',
    '{"Month": 11} junk',
    "[",
    "[5]",
    "[{}, null]",
]
_REQUEST_BODIES = [
    *[("/predict", body) for body in [*_JSON_OBJECTS, *_INVALID_BODIES, "[{}]", "[]"]],
    *[
        ("/batch_predict", body)
        for body in [f"[{', '.join(_JSON_OBJECTS)}]", "[]", "{}", *_INVALID_BODIES]
    ],
    *[("/batch_predict", body) for body in ['[{}, "{}"]', "[{}, [{}]]", "[{}, 5, {}]"]],
    *[("/Predict", "{}"), ("/predict ", "{}"), ("/health", None)],
]
REQUESTS = [
    (
        index,
        utc("2012-03-01", index * 0.25),
        endpoint,
        body,
        [200, 200, 429, None][index % 4],
        [0.01, 0.05, 0.3, 1.0, 7.5, None, NAN, INF, 0.05][index % 9],
    )
    for index, (endpoint, body) in enumerate(_REQUEST_BODIES)
]

SCENARIOS = [
    (index, month, None if index % 11 == 0 else index % 7, price, invoice_count)
    for index, (month, price, invoice_count) in enumerate(
        (month, price, invoice_count)
        for month in (None, 0, 1, 6, 8, 12)
        for price in (None, 0.0, -2.5, 0.25, 3.0, NAN, INF, 1e307)
        for invoice_count in (None, 0, -3, 1, 20, 2**31 - 1, -(2**31))
    )
]

_START_TIME = "2012-03-31 18:29:00"
# (offset in seconds, value) pairs with counter resets, a flat period, and gaps of exactly 60s and longer.
_COUNTER_READINGS = [
    *[
        (0, 10.0),
        (5.5, 20.0),
        (5.5, 20.0),
        (10, None),
        (15, NAN),
        (30, 20.0),
        (59.999, 3.0),
    ],
    *[
        (60, 8.0),
        (65.5, INF),
        (120, 8.0),
        (125, 8.0),
        (185.001, 30.0),
        (1900, 0.0),
        (1905, 4.0),
    ],
]
METRIC_SAMPLES = [
    *[
        (metric, instance, utc(_START_TIME, offset), value)
        for metric in ("messages_total", "api_latency_seconds_count")
        for instance in ("api-1", "API-1")
        for offset, value in _COUNTER_READINGS
    ],
    *[
        ("api_latency_seconds_sum", "api-1", utc(_START_TIME, offset), offset / 7)
        for offset in range(0, 200, 5)
    ],
    *[
        ("throughput_per_sec", f"api-{value}", utc(_START_TIME, offset), value)
        for value in (299.9, 300.0, 399.9, 400.0)
        for offset in (199.999, 200)
    ],
    ("throughput_per_sec", "api-300.0", utc(_START_TIME, 2000), None),
]

EDGE_CASE_TABLES = {
    "invoice_lines": LINES,
    "raw_invoice_lines": RAW_LINES,
    "invoice_messages": MESSAGES,
    "past_predictions": PREDICTIONS,
    "score_requests": REQUESTS,
    "served_weights": WEIGHTS,
    "demand_scenarios": SCENARIOS,
    "metric_samples": METRIC_SAMPLES,
}
