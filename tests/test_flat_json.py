"""Tests that the flat JSON fast path matches the strict parser."""

import json

from pyspark.sql.functions import col, lit

from tests.comparing import rows
from tillbook.functions.flat_json import parse_flat_json
from tillbook.operators import messages

# All payloads are synthetic, and many are intentionally malformed.
SALE_VALUES = ("7", "A1", "CUP", 2, "2011-01-03 09:00:00", 1.25, 17, "UK", 2.5)
DEFAULT_JSON_FIELDS = dict(
    zip(messages.PAYLOAD_FIELDS.values(), map(json.dumps, SALE_VALUES))
)
EDGE_CASE_VALUES = r"""
    null true [] {} 0 -0 -0.0 007 1. 1.10 -3 1e3 0.30000000000000004 9007199254740993 NaN 'a'
    999999999999999999 9223372036854775808 "" "null" "true" "12" "È☕😀" "È\u0000" "\x"
    "\ud800" "😀" "a\"b\\" "\n\t\/" "a\" "}{" "￿"
""".split() + ['"a\nb"', json.dumps("long" * 300_000)]


def payload(**overrides: str) -> str:
    return (
        "{"
        + ", ".join(
            f'"{name}": {value}'
            for name, value in (DEFAULT_JSON_FIELDS | overrides).items()
        )
        + "}"
    )


def test_published_messages_decode_without_strict_parser(seven_lines, monkeypatch):
    published = messages.encode_messages(seven_lines)
    monkeypatch.setattr(
        messages, "parse_json", lambda _, schema: lit(None).cast(schema)
    )
    columns = ["invoice_no", "stock_code", "description", "quantity", "country"]
    decoded = messages.with_payload_fields(published)
    assert rows(decoded.select(columns)) == rows(seven_lines.select(columns))


def test_parsers_agree_on_typical_edge_case_and_malformed_payloads(spark, monkeypatch):
    texts = [
        payload(**{name: value})
        for name in DEFAULT_JSON_FIELDS
        for value in EDGE_CASE_VALUES
    ]
    texts += [
        "",
        "{}",
        payload()[:-1],
        payload() + "\n",
        payload() * 2,
        f"[{payload()}]",
    ]
    invalid_utf8 = [
        payload().encode().replace(b"CUP", bad_bytes)
        for bad_bytes in (b"\xff", b"\xed\xa0\x80")
    ]
    raw_payloads = [*[text.encode() for text in texts], *invalid_utf8, None]
    df = spark.createDataFrame(list(enumerate(raw_payloads)), "id int, payload binary")
    df = df.withColumn("payload", col("payload").cast("string"))
    fast_path_df = df.filter(
        parse_flat_json(col("payload"), messages.USUAL_PAYLOAD).isNotNull()
    )
    assert 50 < fast_path_df.count() < len(raw_payloads) / 2

    actual = rows(messages.with_payload_fields(df).drop("payload"))
    monkeypatch.setattr(
        messages,
        "parse_flat_json",
        lambda _, fields: lit(None).cast(f"struct<{fields}>"),
    )
    assert repr(actual) == repr(rows(messages.with_payload_fields(df).drop("payload")))
