"""Per-text counts and ratios used by the quality rules.

Words are delimited by ASCII whitespace (space, and tab through carriage return).
A null text has no words, and all counts and ratios are zero for a text without words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from tillbook.llm.batches import ColumnArrays, make_text_udf
from tillbook.llm.words import (
    RaggedArray,
    hash_words,
    is_letter,
    is_non_whitespace,
    rolling_hashes,
    encode_utf8,
    window_starts,
    find_word_spans,
)

STATISTICS_COLUMN = "statistics"
REPEAT_NGRAM_SIZE = 3

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",  # code points in words
    *CHARACTER_CLASSES,
    "n_lines",  # non-blank lines
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by a trigram that occurs more than once in the text
    "n_top_word",  # occurrences of the most frequent word
    "n_odd_starts",  # words that don't begin with a letter
    "n_odd_ends",  # words that don't end in a letter
)

# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "odd_start_share": ("n_odd_starts", "n_words"),
    "odd_end_share": ("n_odd_ends", "n_words"),
}


def with_statistics(docs_df: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct column with ``COUNT_FIELDS`` computed over the full ``text``."""
    schema = ", ".join(f"{name} long" for name in COUNT_FIELDS)
    return docs_df.withColumn(
        STATISTICS_COLUMN, make_text_udf(count_texts, schema)("text")
    )


def compute_ratios(statistics: pa.StructArray) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``RATIOS``."""
    counts = {name: statistics.field(name).to_numpy() for name in COUNT_FIELDS}
    ratios = [
        counts[numer] / np.maximum(counts[denom], 1) for numer, denom in RATIOS.values()
    ]
    return np.column_stack(ratios)


def count_texts(texts: pa.Array) -> ColumnArrays:
    """Compute the ``COUNT_FIELDS`` for each text."""
    data, offsets = encoded = encode_utf8(texts)
    starts, lengths = find_word_spans(is_non_whitespace(data))
    words = hash_words(encoded, starts, lengths)

    byte_rows = np.split(data, offsets[1:-1])
    byte_counts = np.array([np.bincount(row, minlength=256) for row in byte_rows])
    lines_by_text = [
        [line for line in row.tobytes().split(b"\n") if line.strip()]
        for row in byte_rows
    ]
    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(lengths, words.bounds) - continuation_bytes,
        **{
            name: byte_counts[:, list(chars.encode())].sum(axis=1)
            for name, chars in CHARACTER_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_top_word": _top_word_counts(words),
        "n_odd_starts": row_sums(~is_letter(data[starts]), words.bounds),
        "n_odd_ends": row_sums(~is_letter(data[starts + lengths - 1]), words.bounds),
    }


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    starts, offsets = window_starts(words.bounds, REPEAT_NGRAM_SIZE)
    ngram_hashes = rolling_hashes(words.values, REPEAT_NGRAM_SIZE)[starts]
    ngram_hashes += offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    in_repeated_ngram = np.zeros(len(words.values), bool)
    for i in range(REPEAT_NGRAM_SIZE):
        in_repeated_ngram[repeated_starts + i] = True
    return row_sums(in_repeated_ngram, words.bounds)


def _top_word_counts(words: RaggedArray) -> np.ndarray:
    sorted_hashes = words.values.copy()
    row_indices = offsets_to_row_indices(words.bounds)
    for row_hashes in np.split(sorted_hashes, words.bounds[1:-1]):
        row_hashes.sort()
    run_offsets = find_run_offsets(row_indices, sorted_hashes)
    max_counts = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(max_counts, row_indices[run_offsets[:-1]], np.diff(run_offsets))
    return max_counts
