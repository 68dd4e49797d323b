"""Fuzz the parsers against pure-Python references using randomly corrupted synthetic input."""

import json
import math
import random
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, rows
from tests.tables import make_dataframe, utc
from tillbook.functions.parsing import parse_number, parse_whole_number
from tillbook.modelling.models import LinearModel
from tillbook.operators.messages import PAYLOAD_FIELDS, delivery_check, parse_messages

NUM_FUZZ_CASES = 4_000
NOW = utc("2012-01-01")

TRAILING_GARBAGE = [
    "}",
    "]",
    ",",
    " 1",
    "{}",
    ',"x":1',
    ',"complete":true} junk',
    "] junk",
    "],[1",
]

JSON_VALUES = [
    *[
        "null",
        "true",
        "0",
        "-7",
        "12",
        "2147483648",
        "1" * 45,
        "2.5",
        "-0.125",
        "[]",
        "{}",
    ],
    *[
        '""',
        '"7"',
        '"text"',
        '"NaN"',
        r'"\"Country\": 5"',
        r'"\u00e9\n"',
        '"{}"',
        '"false"',
    ],
    *['"2011-10-01 09:10:00"', '"2011-10-01 25:10:00"', '[1, [2, {"Month": 3}]]'],
    *[
        '{"Country": "inner", "Quantity": [1]}',
        '{"Month": 1, "Month": 2, "Country": "inner"}',
    ],
]


def random_json_object(rng: random.Random, field_names: list[str]) -> str:
    fields = [
        f'"{rng.choice(field_names)}": {rng.choice(JSON_VALUES)}' for _ in field_names
    ]
    unique_fields = {field.split(":")[0]: field for field in fields}
    return "{" + ", ".join(unique_fields.values()) + "}"


def maybe_corrupt(rng: random.Random, text: str) -> str:
    offset = rng.randrange(len(text))
    truncated = text[:offset]
    with_extra_char = text[:offset] + rng.choice('{}[],:"\\x') + text[offset:]
    return rng.choice(
        [text] * 6 + [truncated, with_extra_char, text + rng.choice(TRAILING_GARBAGE)]
    )


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def typed_value_or_none(value, *allowed_types: type):
    return value if type(value) in allowed_types else None


def decode(text: str) -> tuple:
    record = typed_value_or_none(try_parse_json(text), dict) or {}
    quantity = typed_value_or_none(record.get("Quantity"), int)
    price = typed_value_or_none(record.get("UnitPrice"), int, float)
    customer_id = typed_value_or_none(record.get("CustomerID"), int, float, str)
    has_valid_timestamp = record.get("InvoiceDate") == "2011-10-01 09:10:00"
    return (
        *[
            typed_value_or_none(record.get(name), str)
            for name in ("InvoiceNo", "StockCode", "Description")
        ],
        quantity if quantity is not None and abs(quantity) < 2**31 else None,
        datetime(2011, 10, 1, 9, 10) if has_valid_timestamp else None,
        None if price is None else float(price),
        None if customer_id is None else str(customer_id),
        typed_value_or_none(record.get("Country"), str),
    )


def answers(endpoint: str, body: str) -> list[tuple]:
    """Return the expected responses for a model that predicts ``100 + Month + 2 * month``."""
    items = [try_parse_json(body)] if endpoint == "/predict" else try_parse_json(body)
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return [(0, "invalid", None)]
    responses = []
    for index, item in enumerate(items):
        month_upper, month_lower = (
            typed_value_or_none(item.get(name, 0), int, float)
            for name in ("Month", "month")
        )
        if month_upper is None or month_lower is None:
            responses.append((index, "invalid", None))
        else:
            responses.append(
                (
                    index,
                    "ok",
                    math.floor((100 + month_upper + 2 * month_lower) * 100 + 0.5) / 100,
                )
            )
    return responses


def test_message_parsing_matches_python_reference(spark):
    rng = random.Random(1)
    field_names = [*PAYLOAD_FIELDS.values(), "Till"]
    payloads = [
        maybe_corrupt(rng, random_json_object(rng, field_names))
        for _ in range(NUM_FUZZ_CASES)
    ]
    input_rows = [(index, 0, NOW, None, text) for index, text in enumerate(payloads)]
    messages = make_dataframe(spark, "invoice_messages", input_rows)
    for index, *fields in rows(
        parse_messages(messages).drop("revenue", "processed_at")
    ):
        assert tuple(fields) == decode(payloads[index]), payloads[index]
    malformed_count = sum(
        not isinstance(try_parse_json(text), dict) for text in payloads
    )
    assert delivery_check(messages).first().unreadable_count == malformed_count


def test_number_parsing_matches_python_reference(spark):
    rng = random.Random(3)
    fragments = [*"0159.-+eE ", "00", "99999999999", "4611686018427387904", "d", ","]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5)))
        for _ in range(10 * NUM_FUZZ_CASES)
    }

    def build_expected_row(text: str) -> tuple:
        is_numeric = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip().lower()
        )
        if not is_numeric or math.isinf(number := float(text)):
            return text, None, None
        integer = int(Decimal(text)) if number else 0
        return text, number, integer if -(2**63) <= integer < 2**63 else None

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    text_col = col("text")
    assert_rows_equal(
        df.select(text_col, parse_number(text_col), parse_whole_number(text_col)),
        map(build_expected_row, texts),
    )
