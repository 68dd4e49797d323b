"""Tests that mixing rates produce the target token totals for each domain."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.mixing import MixtureConfig, sample_mixture, with_mixing_rates


@pytest.fixture(scope="module")
def labelled(spark):
    return table(
        spark, "text string, domain string", [("x x x y", "a"), ("x y y y", "b")]
    )


def expected_totals(rates_pdf: pd.DataFrame) -> np.ndarray:
    posteriors = pd.DataFrame(map(dict, rates_pdf.posteriors)).sort_index(axis=1)
    return (rates_pdf.rate * rates_pdf.n_tokens).to_numpy() @ posteriors.to_numpy()


def test_corpus_sample_matches_language_weights(spark, medium_dir):
    rates_pdf = queries.mixture_rates(spark, medium_dir).toPandas()
    weights = queries.LANGUAGE_MIXTURE.weights
    predicted_lang = rates_pdf[[f"p_{lang}" for lang in weights]].idxmax(axis=1).str[2:]
    assert (predicted_lang == rates_pdf.lang).mean() > 0.98
    assert ((rates_pdf.copies - rates_pdf.rate).abs() < 1).all()
    for lang, weight in weights.items():
        token_share = (
            rates_pdf.n_tokens * rates_pdf[f"p_{lang}"] / rates_pdf.n_tokens.sum()
        )
        assert token_share @ rates_pdf.rate == pytest.approx(weight, abs=1e-4)
        assert token_share @ rates_pdf.copies == pytest.approx(weight, abs=0.06)


@pytest.mark.parametrize("weight", [0.85, 1.0], ids=["within reach", "out of reach"])
def test_soft_assignments_produce_least_squares_rates(spark, labelled, weight):
    texts = ["x x x", "x x", "x x y", "x y", "y", "x y y", "y y y"]
    mixture = MixtureConfig({"a": weight, "b": 1 - weight}, epochs=2)
    docs = table(spark, "documents", enumerate(texts))
    rates_pdf = (
        with_mixing_rates(docs, labelled, mixture).toPandas().sort_values("doc_id")
    )
    targets = 2 * rates_pdf.n_tokens.sum() * np.array([weight, 1 - weight])
    assert rates_pdf.rate.min() == 0
    if weight == 1:
        # Only the document with the highest posterior for "a" is sampled, at the best-fit rate.
        top_doc_posteriors = np.array(
            [dict(rates_pdf.posteriors.iloc[0])[domain] for domain in "ab"]
        )
        scaled = top_doc_posteriors / expected_totals(rates_pdf.assign(rate=1))
        targets = (
            top_doc_posteriors * (scaled @ targets) / (scaled @ top_doc_posteriors)
        )
    assert expected_totals(rates_pdf) == pytest.approx(targets, abs=0.01)


def test_handles_edge_case_rows(spark, labelled):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x " * 50_000),
        *[(7, " y y " * 5_000)] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", records), "key rate word bucket rows copies"
    )
    edge_case_labels_df = table(
        spark, "text string, domain string", [(None, "a"), ("x", None), ("x", "z")]
    )
    mixture = MixtureConfig({"a": 1, "b": 2, "unlabelled": 1})
    rates_df = with_mixing_rates(docs, labelled.union(edge_case_labels_df), mixture)
    assert not any(
        name in get_physical_plan(rates_df)
        for name in ("Python", "ArrowEval", "Pandas")
    )
    rates_pdf = rates_df.toPandas().sort_values("doc_id")
    assert list(rates_pdf.n_tokens) == [0, 0, 0, 1, 3, 1, 10_000, 10_000, 50_000]
    assert dict(rates_pdf.posteriors.iloc[0]) == {"a": 0.5, "b": 0.5, "unlabelled": 0}
    assert expected_totals(rates_pdf) == pytest.approx(
        [70_005 / 4, 70_005 / 2, 0], abs=1
    )
    assert set(rates_pdf.key) == {"mine"}
    assert sample_mixture(rates_df).count() == rates_pdf.copies.sum()


def test_handles_empty_tables_and_rejects_invalid_weights(spark, labelled):
    docs = table(spark, "documents", [(1, "x")])
    mixture = MixtureConfig({"a": 1})
    assert with_mixing_rates(docs.limit(0), labelled, mixture).count() == 0
    assert (
        with_mixing_rates(docs, labelled.where(lit(False)), mixture).first().rate == 1
    )
    for weights in ({}, {"a": 0}, {"a": 1, "b": -1}):
        with pytest.raises(ValueError):
            with_mixing_rates(docs, labelled, MixtureConfig(weights))
