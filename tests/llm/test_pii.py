"""Tests for the PII tagger and regex rules. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import pii, queries
from tillbook.llm.pii_rules import SKIP_PATTERNS, PATTERNS, find_rule_spans
from tillbook.llm.pii_surrogates import generate_synthetic_examples
from tillbook.llm.tables import load_corpus
from tillbook.llm.tagger import Tagger, decode, loss_and_gradient, init_tagger


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    return pii.default_tagger()


def make_random_tagger(rng: np.random.Generator, kinds: int) -> Tagger:
    return Tagger(
        *[rng.normal(size=param.shape) for param in init_tagger(kinds, 3, 4, rng)]
    )


def values(text: str, tagger: Tagger) -> list[tuple]:
    [spans] = pii.find_spans(pa.array([text]), tagger)
    return [(span.kind, text[span.start : span.end], span.by_rule) for span in spans]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = make_random_tagger(rng, kinds=2)
    codes = rng.integers(97, 101, (6, 2))
    tags = np.array([[0, 1, 2, 2, 3, 4], [3, 0, 0, 1, 1, 0]]).T
    loss, gradient = loss_and_gradient(model, codes, tags)
    for name, param, param_grad in zip(model._fields, model, gradient):
        step = 1e-7 * rng.normal(size=param.shape)
        perturbed_loss, _ = loss_and_gradient(
            model._replace(**{name: param + step}), codes, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (param_grad * step).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("seed", range(4))
def test_decode_returns_most_likely_tags_for_each_sequence_in_batch(seed):
    rng = np.random.default_rng(seed)
    model = make_random_tagger(rng, kinds=1)
    codes = rng.integers(97, 101, (4, 3))
    lengths = np.array([4, 3, 1])
    for column, (length, decoded) in enumerate(
        zip(lengths, decode(model, codes, lengths).T)
    ):

        def path_cost(tags: tuple) -> float:
            loss, _ = loss_and_gradient(
                model, codes[:length, [column]], np.array([tags]).T
            )
            return loss - model.transitions[tags[-1], 0]

        assert tuple(decoded) == min(
            product(range(3), repeat=length), key=path_cost
        ) + (0,) * (4 - length)


@pytest.mark.parametrize("kind", SKIP_PATTERNS)
def test_skip_patterns_do_not_change_matches(kind):
    text = "".join(
        random.Random(2).choices(["1", "1.", ".", "@", "_", "a", " "], k=60_000)
    )
    baseline_matches = [match for match in re.finditer(PATTERNS[kind], text)]
    expected = [
        match.span()
        for match in baseline_matches
        if kind == "email" or "1111" not in match[0]
    ]
    assert expected and [span[1:3] for span in find_rule_spans(text, kind)] == expected


@pytest.mark.parametrize(
    ("kind", "text", "expected"),
    [
        ("ip", "1.2.3.256 1.2.3.4.5 0001.2.3.255", ["1.2.3.4", "0001.2.3.255"]),
        ("ip", "9" * 5000 + ".1.1.1", []),
        ("card", "4111 1111-1111 1111, 4111111111111112", ["4111 1111-1111 1111"]),
        ("card", "1 4111111111111111", []),
        (
            "phone",
            "+1 (202) 555-0100. +1 555 0100, +1234567890123456",
            ["+1 (202) 555-0100"],
        ),
        ("email", "x" * 200_000 + " a@b é.b@c.de.", [".b@c.de"]),
    ],
    ids=["ip", "long ip", "card", "long card", "phone", "email"],
)
def test_invalid_matches_are_dropped_without_retry(kind, text, expected):
    assert [
        text[span.start : span.end] for span in find_rule_spans(text, kind)
    ] == expected


def test_detects_held_out_pii_with_high_precision_and_recall(tagger):
    texts, true_spans = zip(*generate_synthetic_examples(300, 400, seed=7))

    def get_covered_positions(spans_by_text) -> set:
        spans = (
            (row, span)
            for row, text_spans in enumerate(spans_by_text)
            for span in text_spans
        )
        return {
            (row, offset)
            for row, span in spans
            for offset in range(span.start, span.end)
        }

    spans = pii.find_spans(pa.array(texts), tagger)
    expected = get_covered_positions(true_spans)
    detected = get_covered_positions(spans)
    by_rule = get_covered_positions(
        [span for span in text_spans if span.by_rule] for text_spans in spans
    )
    assert len(expected & by_rule) < 0.6 * len(expected)
    assert len(expected & detected) > 0.92 * len(expected) and len(
        expected & detected
    ) > 0.97 * len(detected)


def test_tagger_detects_pii_missed_by_rules(tagger):
    text = "Ask jo [at] example [dot] org or (202) 555-0100, or jo@example.org,"
    text += " by 2011-05-03 at 10:30."
    assert values(text, tagger) == [
        ("email", "jo [at] example [dot] org", False),
        ("phone", "(202) 555-0100", False),
        ("email", "jo@example.org", True),
    ]


def test_consecutive_years_are_not_tagged_as_card_number(tagger):
    assert values("Sales rose in 2001 2002 2003 2004 and fell later.", tagger) == []


def test_span_crossing_window_boundary_is_detected_once(tagger):
    email = "jo [at] example [dot] org"
    filler = generate_text(1, 600)
    starts = range(
        pii.INFERENCE_WINDOW_SIZE - pii.WINDOW_OVERLAP - 40,
        pii.INFERENCE_WINDOW_SIZE + 10,
    )
    texts = [f"{filler[: start - 1]} {email} {filler}" for start in starts]
    spans = pii.find_spans(pa.array(texts), tagger)
    assert spans == [[("email", start, start + len(email), False)] for start in starts]


def test_fit_tagger_learns_from_labelled_spans(spark):
    prefixes = [generate_text(seed, seed % 30) + " " for seed in range(60)]
    examples = [
        (f"{prefix}202/555/0100 ok", [("phone", len(prefix), len(prefix) + 12)])
        for prefix in prefixes
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    labelled = table(spark, schema, [*examples, (None, []), ("unlabelled", None)])
    text = "call 303/555/0199 then"
    assert values(text, pii.fit_tagger(labelled, steps=150)) == [
        ("phone", "303/555/0199", False)
    ]
    assert values(text, pii.fit_tagger(labelled.limit(0))) == []


def test_mask_pii_handles_edge_case_rows(spark, tagger):
    long_text = generate_text(2, 30_000)
    masked_by_text = {
        f"{long_text} 10.0.0.1": f"{long_text} [IP]",
        "10.0.0.1@example.org!": "[EMAIL]!",
    }
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, text) for text in [*masked_by_text, *masked_by_text]],
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", input_rows), "pii spans masked"
    )
    expected = [
        (doc_id, masked_by_text.get(text, text), *rest)
        for doc_id, text, *rest in rows(docs)
    ]
    assert_rows_equal(pii.mask_pii(docs, tagger), expected)
    assert pii.with_pii(docs, tagger).filter("size(pii) = 0").count() == len(
        EDGE_CASE_TEXTS
    )
    assert pii.mask_pii(docs.limit(0), tagger).collect() == []


def test_query_reports_span_offsets_in_code_points(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "\U0001f381 10.0.0.1@example.org"), (2, None)]
    )
    expected = [(1, 1, 1, "email:2:22,ip:2:10"), (2, 0, 0, "")]
    assert_rows_equal(
        queries.personal_data(spark, data_dir),
        [
            (*row, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
            for *row, spans in expected
        ],
    )


def test_finds_no_pii_in_documents_without_digits_or_at_signs(
    spark, medium_dir, tagger
):
    docs = load_corpus(spark, medium_dir, "documents").filter("text not rlike '[0-9@]'")
    assert pii.with_pii(docs, tagger).filter("size(pii) > 0").count() == 0
