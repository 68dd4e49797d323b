"""Tests for SimHash search and benchmark matching against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.decontamination import (
    WINDOWS_PER_BATCH,
    drop_contaminated,
    with_benchmark_matches,
)
from tillbook.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from tillbook.llm.tables import load_corpus

BENCHMARK_ITEMS = [
    generate_text(100 + length, length) for length in (5, 14, 37, 60, 130, 700)
]


def collect_matches(docs, benchmark, **options) -> dict:
    flagged = with_benchmark_matches(docs, benchmark, **options).collect()
    return {row.doc_id: [tuple(match) for match in row.matches] for row in flagged}


@pytest.mark.parametrize("size", [1, 8, 255, 300])
def test_fingerprint_matches_bitwise_majority_vote(size):
    features = np.random.default_rng(size).integers(
        0, 2**64, 2_500, np.uint64
    ) | np.uint64(1)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
    expected = ((2 * votes > size) << np.arange(64, dtype=np.uint64)).sum(axis=1)
    assert (
        window_fingerprints(cumulative_bit_counts(features, size), size) == expected
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((4_000, 64)) < 0.08).view(np.uint64)
    probes = np.concatenate([fingerprints, np.tile(fingerprints, 20) ^ noise])
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


def test_matches_items_regardless_of_position_and_formatting(spark):
    long_prefix_words = WINDOWS_PER_BATCH - 20
    texts = {
        **{
            i: f"{generate_text(1, 40)} {item} {generate_text(2, 9)}"
            for i, item in enumerate(BENCHMARK_ITEMS)
        },
        10: BENCHMARK_ITEMS[2].upper().replace(" ", " -\n "),
        11: f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[1]}",
        12: f"{generate_text(3, long_prefix_words)} {BENCHMARK_ITEMS[2]}",
        13: " ".join(BENCHMARK_ITEMS[3].split()[7:56]),
        14: replace_words(BENCHMARK_ITEMS[3], [30]),
        15: " ".join(BENCHMARK_ITEMS[3].split()[:30]),
        16: " ".join(BENCHMARK_ITEMS[3].split()[30:]),
        17: " ".join(reversed(BENCHMARK_ITEMS[3].split())),
    }
    docs = table(spark, "documents", texts.items())
    benchmark = table(spark, "benchmark", enumerate(BENCHMARK_ITEMS))
    expected = {
        **{i: [(i, 40, 1.0)] for i in range(len(BENCHMARK_ITEMS))},
        10: [(2, 0, 1.0)],
        11: [(1, 0, 1.0), (3, 14, 1.0)],
        12: [(2, long_prefix_words, 1.0)],
        13: [(3, 0, round(45 / 56, 9))],
        14: [(3, 0, round(51 / 56, 9))],
        **dict.fromkeys([15, 16, 17], []),
    }
    assert collect_matches(docs, benchmark) == expected
    assert collect_matches(docs, benchmark, shard_words=300) == expected
    assert "Exchange" not in get_physical_plan(with_benchmark_matches(docs, benchmark))


def test_inserted_word_only_affects_overlapping_shingles(spark):
    words = generate_text(7, 24).split()
    texts = [
        " ".join([generate_text(8, 10), *words[:i], "extra", *words[i:]])
        for i in range(5, 20)
    ]
    benchmark = table(spark, "benchmark", [(1, " ".join(words))])
    matches = collect_matches(table(spark, "documents", enumerate(texts)), benchmark)
    assert matches == dict.fromkeys(range(len(texts)), [(1, 10, 16 / 20)])


def test_downweights_prompt_shared_by_all_items(spark):
    prompt = generate_text(5, 60)
    questions = [generate_text(10 + i, 12) for i in range(40)]
    benchmark = table(
        spark, "benchmark", enumerate(f"{prompt} {question}" for question in questions)
    )
    prompt_suffix = " ".join(prompt.split()[-4:])
    texts = [f"{prompt} {generate_text(6, 12)}", f"{prompt_suffix} {questions[7]}"]
    matches = collect_matches(table(spark, "documents", enumerate(texts)), benchmark)
    assert matches[0] == [] and [match[0] for match in matches[1]] == [7]


def test_handles_edge_case_rows_and_empty_tables(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "kept")]
    records += [
        (None, BENCHMARK_ITEMS[1]),
        (9, BENCHMARK_ITEMS[1]),
        (9, BENCHMARK_ITEMS[1]),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", records), "matches contaminated row"
    )
    edge_case_items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[1]),
    ]
    benchmark = with_conflicting_columns(
        table(spark, "benchmark", edge_case_items), "words item"
    )
    assert collect_matches(docs, benchmark)[9] == [(None, 0, 1.0)]
    assert_rows_equal(drop_contaminated(docs, benchmark), rows(docs)[:-3])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(records)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_finds_all_benchmark_items_in_corpus(spark, medium_dir):
    items = load_corpus(spark, medium_dir, "benchmark").collect()
    docs = load_corpus(spark, medium_dir, "documents").collect()
    expected = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    ]
    flagged = queries.benchmark_contamination(spark, medium_dir).collect()
    actual = [(row.doc_id, match.item_id) for row in flagged for match in row.matches]
    assert (
        len(flagged) == len(docs) and expected and Counter(actual) == Counter(expected)
    )
