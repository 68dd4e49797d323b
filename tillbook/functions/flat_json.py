"""Vectorized parsing of flat JSON objects with a fixed schema."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, is_valid_utf8, octet_length, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Match values that Arrow and Spark parse identically. They differ on surrogate escapes and
# oversized numbers.
ESCAPE_PATTERN = (
    r'\\(["\\/bfnrt]|u([0-9a-cefA-CEF][[:xdigit:]]|[dD][0-7])[[:xdigit:]]{2})'
)
INTEGER_PATTERN = r"(0|-?[1-9]\d{0,17})"
PATTERNS_BY_TYPE = {
    pa.string(): rf'"([^"\\\x00-\x1f]|{ESCAPE_PATTERN})*"',
    pa.int64(): INTEGER_PATTERN,
    pa.float64(): rf"{INTEGER_PATTERN}(\.\d{{1,20}})?",
}

# Arrow reads JSON in blocks, and each object must fit within one block.
MAX_JSON_BYTES = 1 << 16


def parse_flat_json(text: Column, schema_ddl: str) -> Column:
    """Parse JSON objects whose field names and order match ``schema_ddl`` exactly.

    Each value must be null or a simple literal of its field's type. Any other input returns null,
    even if it is valid JSON, and should be handled by ``parse_json``.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_schema)
    field_patterns = [
        f'"{re.escape(field.name)}": ?({PATTERNS_BY_TYPE[field.type]}|null)'
        for field in schema
    ]
    object_pattern = r"\A\{" + ", ?".join(field_patterns) + r"\}\z"

    def parse_batch(batch: pa.Array) -> pa.Array:
        is_match = pc.match_substring_regex(batch, object_pattern).fill_null(False)
        if not is_match.true_count:
            return pa.nulls(len(batch), pa.struct(schema))
        matched = batch.filter(is_match)
        matched_list = pa.ListArray.from_arrays([0, len(matched)], matched)
        json_lines = pc.binary_join(matched_list, pa.scalar("\n", batch.type))[0]
        table = arrow_json.read_json(
            pa.BufferReader(json_lines.as_buffer()),
            arrow_json.ReadOptions(use_threads=False),
            arrow_json.ParseOptions(explicit_schema=schema),
        )
        match_mask = is_match.to_numpy(zero_copy_only=False)
        indices = pa.array(match_mask.cumsum() - 1, mask=~match_mask)
        return table.to_struct_array().combine_chunks().take(indices)

    is_readable = is_valid_utf8(text) & (octet_length(text) <= MAX_JSON_BYTES)
    return arrow_udf(parse_batch, spark_schema)(when(is_readable, text))
