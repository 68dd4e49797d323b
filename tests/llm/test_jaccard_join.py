"""Tests for the Chosen Path similarity join and connected components against brute force."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm import chosen_path, jaccard_join, queries
from tillbook.llm.chosen_path import JoinConfig, required_repetitions
from tillbook.llm.components import connected_components
from tillbook.llm.jaccard_join import drop_near_duplicates, find_similarity_clusters
from tillbook.llm.tables import load_corpus
from tillbook.llm.words import shingle_sets
from tillbook.sources.workspace import ScratchDir


def find_connected_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * min(len(shingles[a]), len(shingles[b]))
        >= 4 * max(len(shingles[a]), len(shingles[b]))
        and 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    endpoints = [node for edge in edges for node in edge]
    return [
        (n, min(members), len(members), endpoints.count(n))
        for n, members in find_connected_components(texts, edges).items()
    ]


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(700, 999)], (5, 5)]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(180)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with ScratchDir(session, "test") as scratch:
        actual_df = connected_components(
            table(session, "a long, b long", edges), scratch
        )
        components = find_connected_components(range(1000), edges)
        assert_rows_equal(
            actual_df,
            [
                (node, min(members))
                for node, members in components.items()
                if node != min(members)
            ],
        )


def test_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = dict(
        rows(load_corpus(spark, medium_dir, "documents").select("doc_id", "text"))
    )
    assert_rows_equal(
        queries.near_duplicate_classes(spark, medium_dir), brute_force_clusters(texts)
    )


def test_finds_all_similar_pairs_when_buckets_overflow(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "EXPECTED_DEPTH", 3)
    monkeypatch.setattr(chosen_path, "DEPTHS", (3, 6))
    rng = random.Random(2)
    original = generate_text(1, 150)
    shared_prefix = generate_text(2, 90)
    texts = [
        replace_words(original, rng.sample(range(150), rng.randint(1, 3)), n)
        for n in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(10 + n, rng.randint(3, 90))}"
        for n in range(150)
    ]
    texts += [original] * 100
    docs = table(spark, "documents", enumerate(texts))
    clusters_df = find_similarity_clusters(docs, JoinConfig(bucket_size=16))
    assert_rows_equal(clusters_df, brute_force_clusters(dict(enumerate(texts))))


def test_copies_with_unique_suffixes_are_compared_via_representative(
    spark, monkeypatch
):
    original_tile_links = jaccard_join.tile_links
    edge_counts = []

    def tile_links_spy(*args):
        edges_df = original_tile_links(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(jaccard_join, "tile_links", tile_links_spy)
    # With 100 shared shingles, copies with a 1-word suffix match each other, those with a 14-word
    # suffix match only the shorter copies, and those with a 30-word suffix match nothing.
    shared_prefix = generate_text(4, 104)
    suffix_lengths = [1] * 3_000 + [14] * 20 + [30] * 20
    texts = [
        " ".join([shared_prefix, *[f"n{n}x{k}" for k in range(length)]])
        for n, length in enumerate(suffix_lengths)
    ]
    clusters_df = find_similarity_clusters(table(spark, "documents", enumerate(texts)))
    expected_by_length = {1: (0, 3_020, 3_019), 14: (0, 3_020, 3_000)}
    assert_rows_equal(
        clusters_df,
        [
            (n, *expected_by_length.get(length, (n, 1, 0)))
            for n, length in enumerate(suffix_lengths)
        ],
    )
    assert edge_counts == [2]


def test_matches_pairs_at_threshold_but_not_below(spark):
    # Changing one word gives a Jaccard similarity of 40/50 for 49 words, and 39/49 for 48 words.
    originals = [generate_text(seed, 49 - seed % 2) for seed in range(1_000)]
    texts = [*originals, *[replace_words(text, [20]) for text in originals]]
    clusters_df = find_similarity_clusters(table(spark, "documents", enumerate(texts)))
    matched_ids = [
        doc_id for (doc_id,) in rows(clusters_df.filter("n_links > 0").select("doc_id"))
    ]
    assert all(doc_id % 2 == 0 for doc_id in matched_ids)
    assert len(matched_ids) >= JoinConfig().recall * 1_000


def test_required_repetitions_increase_with_depth_and_recall():
    assert required_repetitions(JoinConfig(), 3) < required_repetitions(
        JoinConfig(), 12
    )
    assert required_repetitions(JoinConfig(), 3) < required_repetitions(
        JoinConfig(recall=0.9999), 3
    )
    assert required_repetitions(JoinConfig(threshold=1), 30) == 1
    with pytest.raises(ValueError):
        required_repetitions(JoinConfig(recall=1), 3)


def test_short_texts_have_one_shingle():
    _, offsets = shingle_sets(
        pa.array([None, "a b", "a b c d e f", "a a a a a a a"]), 5
    )
    assert offsets.tolist() == [0, 1, 2, 4, 5]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 60_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, long_text),
        (6, replace_words(long_text, [-1])),
        (None, long_text),
    ]
    records += [(8, "same"), (8, "same"), (8, "other"), (None, "alone")]
    docs = with_conflicting_columns(
        table(spark, "documents", records), "key row word bits class_id digest"
    )
    expected = [
        (0, 0, 3, 2),
        (1, 0, 3, 2),
        (2, 0, 3, 2),
        (3, 3, 1, 0),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
    ]
    expected += [(7, 6, 3, 2), (6, 6, 3, 2), (None, 6, 3, 2)]
    expected += [(8, 8, 2, 1), (8, 8, 2, 1), (8, 8, 1, 0), (None, None, 1, 0)]
    assert_rows_equal(find_similarity_clusters(docs), expected)
    input_rows = rows(docs)
    assert_rows_equal(
        drop_near_duplicates(docs), [input_rows[i] for i in (0, 3, 4, 5, 7, 9, 11, 12)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_clusters(table(spark, "documents", [])).count() == 0
