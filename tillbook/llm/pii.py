"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex rules match the standard formats. A character-level BiLSTM-CRF tagger adds what they miss:
obfuscated addresses, IPv6, national phone formats, and values adjacent to other numbers.

The tagger decodes overlapping windows, whose predictions are then merged per text. Each window
emits only the spans centred in its core region, overlapping spans are merged, values that are
implausible for their PII kind are dropped, and rule-based spans are never modified.

All rows are preserved and no shuffle is needed. Null and empty texts have no spans and pass through
unchanged. Identical texts produce identical spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges
from tillbook.llm.batches import ColumnArrays, make_text_udf, sanitize_text
from tillbook.llm.pii_rules import (
    PII_KINDS,
    PATTERNS,
    Span,
    is_plausible,
    find_rule_spans,
)
from tillbook.llm.pii_surrogates import generate_synthetic_examples
from tillbook.llm.sampling import collect_sample
from tillbook.llm.tagger import Tagger, encode_characters, decode, init_tagger, train

Example = tuple[str, Sequence[Span]]

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"

TRAINING_WINDOW_SIZE = 64
INFERENCE_WINDOW_SIZE = 1024
WINDOW_OVERLAP = 128
WINDOWS_PER_BATCH = 512
CHUNK_BYTES = 1 << 22


def train_tagger(
    examples: Iterable[Example],
    steps: int = 1400,
    features: int = 8,
    hidden: int = 12,
    seed: int = 42,
) -> Tagger:
    """Train a tagger on (text, spans) pairs. With no training text, it predicts no spans."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(len(PII_KINDS), features, hidden, rng)
    windows = [window for example in examples for window in _training_windows(*example)]
    return train(tagger, *np.stack(windows, axis=2), steps, rng) if windows else tagger


def fit_tagger(
    labelled_df: DataFrame, max_texts: int = 20_000, **train_kwargs: int
) -> Tagger:
    """Train on at most ``max_texts`` rows of ``text`` and ``spans`` (kind, start, end)."""
    training_df = labelled_df.filter(isnotnull("spans")).select(
        sanitize_text("text").alias("text"), "spans"
    )
    examples = [
        (
            row["text"],
            [Span(span["kind"], span["start"], span["end"]) for span in row["spans"]],
        )
        for row in collect_sample(training_df, max_texts, "text").to_pylist()
    ]
    return train_tagger(examples, **train_kwargs)


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic data. Training takes a few seconds, once per process."""
    return train_tagger(
        generate_synthetic_examples(12_000, TRAINING_WINDOW_SIZE, seed=42)
    )


def with_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace ``pii``: the spans in ``text``, sorted by start, then ``PII_KINDS`` order."""
    return docs.withColumn("pii", _detect_pii(tagger).spans)


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``."""
    return docs.withColumn("text", coalesce(_detect_pii(tagger).masked, "text"))


def find_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Return the sorted PII spans of each text, combining rule matches and tagger predictions."""
    strings = texts.to_pylist()
    spans_by_row: list[list[Span]] = [[] for _ in strings]
    for kind, pattern in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            spans_by_row[row] += find_rule_spans(strings[row], kind)
    for row, predicted in _predict_spans(strings, tagger).items():
        spans_by_row[row] += list(
            _find_uncovered_spans(
                strings[row], _merge_overlapping_spans(predicted), spans_by_row[row]
            )
        )
    return [
        sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))
        for spans in spans_by_row
    ]


def masked(text: str, spans: Sequence[Span]) -> str:
    """Replace ``spans``, which must be sorted, with placeholders. Overlapping spans share one."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_pii(tagger: Tagger) -> Column:
    schema = f"spans {SPANS_SCHEMA}, masked string"
    return make_text_udf(partial(_find_and_mask, tagger=tagger), schema, CHUNK_BYTES)(
        "text"
    )


def _find_and_mask(texts: pa.Array, tagger: Tagger) -> ColumnArrays:
    """Detect and mask PII. ``masked`` is null for unchanged texts, to avoid sending them back."""
    spans_by_row = find_spans(texts, tagger)
    masked_texts = [
        masked(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, spans_by_row)
    ]
    return {"spans": spans_by_row, "masked": masked_texts}


def _training_windows(text: str, spans: Sequence[Span]) -> Iterator[np.ndarray]:
    """Yield newline-padded windows of (character codes, tags), never splitting inside a span."""
    encoded = np.stack([encode_characters(text), np.zeros(len(text), np.uint8)])
    for span in spans:
        encoded[1, span.start : span.end] = 2 * PII_KINDS.index(span.kind) + 2
        encoded[1, span.start] -= 1
    boundaries = np.flatnonzero(
        np.append((encoded[1] == 0) | (encoded[1] % 2 == 1), True)
    )
    while len(boundaries) > 1:
        end_idx = (
            np.searchsorted(
                boundaries, boundaries[0] + TRAINING_WINDOW_SIZE, side="right"
            )
            - 1
        )
        window = np.repeat(
            np.array([[ord("\n")], [0]], np.uint8), TRAINING_WINDOW_SIZE, axis=1
        )
        window[:, : boundaries[end_idx] - boundaries[0]] = encoded[
            :, boundaries[0] : boundaries[end_idx]
        ]
        yield window
        boundaries = boundaries[max(end_idx, 1) :]


def _predict_spans(texts: list[str], tagger: Tagger) -> dict[int, list[Span]]:
    """Predict spans by text index, keeping those centred in each sliding window's core region."""
    codes = encode_characters("\n".join([*texts, ""]))
    text_sizes = np.array([len(text) + 1 for text in texts])
    window_counts = np.maximum(
        -((WINDOW_OVERLAP - text_sizes) // (INFERENCE_WINDOW_SIZE - WINDOW_OVERLAP)), 1
    )
    rows = np.repeat(np.arange(len(texts)), window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * (
        INFERENCE_WINDOW_SIZE - WINDOW_OVERLAP
    )
    window_starts = lengths_to_offsets(text_sizes)[rows] + offsets
    window_sizes = np.minimum(text_sizes[rows] - offsets, INFERENCE_WINDOW_SIZE)
    core_starts = np.where(offsets > 0, WINDOW_OVERLAP // 2, 0)
    core_ends = np.where(
        offsets + window_sizes < text_sizes[rows],
        INFERENCE_WINDOW_SIZE - WINDOW_OVERLAP // 2,
        INFERENCE_WINDOW_SIZE,
    )

    spans_by_row = defaultdict(list)
    longest_first = np.argsort(-window_sizes, kind="stable")
    for batch in np.array_split(longest_first, -(-len(rows) // WINDOWS_PER_BATCH)):
        positions = window_starts[batch] + np.arange(window_sizes[batch[0]])[:, None]
        tags = decode(tagger, codes.take(positions, mode="clip"), window_sizes[batch])
        for start, column in np.argwhere(tags & 1).tolist():
            window, tag = batch[column], tags[start, column]
            end = (
                start + 1 + int(np.cumprod(tags[start + 1 :, column] == tag + 1).sum())
            )
            if core_starts[window] <= (start + end) // 2 < core_ends[window]:
                offset = int(offsets[window])
                spans_by_row[rows[window]].append(
                    Span(PII_KINDS[tag // 2], offset + start, offset + end)
                )
    return spans_by_row


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the longer span."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, span.end, span.kind)):
        if merged and span.start < merged[-1].end:
            previous = merged.pop()
            kind = max(previous, span, key=lambda s: s.end - s.start).kind
            span = Span(kind, previous.start, max(previous.end, span.end))
        merged.append(span)
    return merged


def _find_uncovered_spans(
    text: str, predicted_spans: list[Span], rule_spans: list[Span]
) -> Iterator[Span]:
    """Subtract rule spans from plausible predictions and yield the parts with letters or digits."""
    uncovered = np.ones(len(text), bool)
    for span in rule_spans:
        uncovered[span.start : span.end] = False
    for kind, start, end, _ in _filter_plausible_spans(text, predicted_spans):
        boundaries = start + np.flatnonzero(
            np.diff(uncovered[start:end], prepend=False, append=False)
        )
        for part_start, part_end in boundaries.reshape(-1, 2).tolist():
            if any(map(str.isalnum, text[part_start:part_end])):
                yield Span(kind, part_start, part_end)


def _filter_plausible_spans(text: str, predicted_spans: list[Span]) -> Iterator[Span]:
    """Yield plausible spans. Others may hold several adjacent values, so check each token."""
    for span in predicted_spans:
        value = text[span.start : span.end]
        if is_plausible(span.kind, value):
            yield span
            continue
        for token in re.finditer(r"\S+", value):
            if is_plausible(span.kind, token[0]):
                yield Span(
                    span.kind, span.start + token.start(), span.start + token.end()
                )
