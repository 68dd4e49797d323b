"""Test URL rules against reference SQL and boosted trees on held-out data. URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import rows
from tests.llm.corpus import (
    assert_agrees_with_sql,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import queries, queries_sql
from tillbook.llm.boosting import fit_boosted_trees
from tillbook.llm.trees import sum_leaf_values
from tillbook.llm.url_filter import UrlRule, entropy, fit_url_model, classify_urls

EXPECTED_RULE_MATCHES = {
    "https://a.com/x": ("com/", "allow"),
    "https://Blog.EXAMPLE.com/en/x?y#z": ("example.com/en/", "block"),
    "http://m.www.example.com/en/": ("www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("com/", "allow"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://É.net/fr/?to=http://a.com/": ("net/fr/", "block"),
    "://net/es/\nx": ("net/es/", "block"),
    **dict.fromkeys(
        ["http://a.com", "http://a.com?/", "http://a.com:80/"], (None, "allow")
    ),
    **dict.fromkeys(
        ["a.com/", "", None, "http://a.org/" + "x" * 50_000], (None, "allow")
    ),
}


def test_longest_matching_rule_takes_precedence(spark, small_dir, tmp_path):
    edge_case_dir = write_corpus(tmp_path, pages=enumerate(EXPECTED_RULE_MATCHES))
    for data_dir in (small_dir, edge_case_dir):
        verdicts = queries.url_verdicts(spark, data_dir)
        assert_agrees_with_sql(verdicts, data_dir, queries_sql.MATCHING_URL_RULES)
    assert rows(verdicts.orderBy("page_id").select("rule", "verdict")) == list(
        EXPECTED_RULE_MATCHES.values()
    )


def test_boosted_trees_learn_circular_decision_boundary():
    points = np.random.default_rng(1).normal(size=(4_000, 3))
    labels = np.hypot(points[:, 0], points[:, 1]) > 1.2
    trees = fit_boosted_trees(
        points[:3_000], labels[:3_000], count=40, height=3, rate=0.3
    )
    assert (
        (sum_leaf_values(trees, points[3_000:]) > 0) == labels[3_000:]
    ).mean() > 0.96


def test_unseen_hosts_are_classified_by_url_features(spark):
    rng = random.Random(2)

    def make_labelled_url(index: int) -> tuple[str, bool]:
        name = generate_text(index, 1).strip(".,")
        candidates = [
            (f"https://{name}.{rng.choice(['org', 'de'])}/{name}/{index}", False),
            (f"https://www.{name}.org/?page={index}", False),
            (f"https://{rng.getrandbits(60):x}.org/{name}", True),
            (f"https://{name}.org/r?a={index}&b=1&c=2&d=3", True),
            (f"https://{name}.top/{name}/{index}", True),
        ]
        return rng.choice(candidates)

    labelled = [make_labelled_url(index) for index in range(900)]
    train, test = (
        table(spark, "url string, blocked boolean", labelled[offset::2])
        for offset in (0, 1)
    )
    verdicts = classify_urls(test, [], fit_url_model(train)).toPandas()
    assert ((verdicts.verdict == "block") == verdicts.blocked).mean() > 0.98


def test_entropy(spark):
    texts = table(spark, "text string", [("",), ("aaa",), ("ab\U0001f381\U0001f381",)])
    actual = [bits for (bits,) in rows(texts.select(entropy(col("text"))))]
    assert actual == pytest.approx([0, 0, 1.5])


def test_handles_edge_case_rows_rule_ties_and_empty_input(spark):
    pages = table(spark, "pages", [(None, "http://a.bc/d/e")] * 2 + [(1, None)])
    pages = with_conflicting_columns(
        pages, "host path rule verdict suffix share blocked_share features"
    )
    model = fit_url_model(
        table(spark, "url string, blocked boolean", [(None, True), ("x", None)])
    )
    rules = [
        UrlRule("allow", "bc", "/d/"),
        UrlRule("block", "a.bc"),
        UrlRule("allow", "a.bc"),
    ]
    verdicts = (
        classify_urls(pages, rules, model)
        .orderBy("page_id")
        .select("rule", "verdict", "suffix")
    )
    assert rows(verdicts) == [("a.bc/", "block", "mine")] * 2 + [
        (None, "allow", "mine")
    ]
    assert classify_urls(pages.limit(0), rules, model).collect() == []
