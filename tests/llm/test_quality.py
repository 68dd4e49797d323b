"""Test quality rule counts against reference SQL and both quality models on held-out data."""

import zlib

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm import queries, queries_sql
from tillbook.llm.isolation import anomaly_scores, fit_isolation_forest
from tillbook.llm.quality_classifier import fit_quality_model, score_quality
from tillbook.llm.quality_rules import (
    UNCALIBRATED_THRESHOLD,
    apply_rules,
    filter_by_quality,
    fit_rules,
)
from tillbook.llm.tables import load_corpus
from tillbook.llm.text_statistics import with_statistics
from tillbook.sources.workspace import materialize


@pytest.fixture(scope="module")
def measured(spark, medium_dir):
    return materialize(
        with_statistics(load_corpus(spark, medium_dir, "documents")), "test"
    )


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return load_corpus(spark, medium_dir, "labels")


def test_rule_counts_match_reference_sql(spark, small_dir, tmp_path):
    half_repeated = " ".join(
        f"w{n}" for n in [*range(13), *range(13), *range(100, 126)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a\n \na\n \na \n<#>\r\n<#>",
        half_repeated,
    ]
    texts += [
        half_repeated[:-5],
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 40_000),
    ]
    for data_dir in (small_dir, write_corpus(tmp_path, documents=enumerate(texts))):
        verdicts = queries.quality_verdicts(spark, data_dir)
        assert_agrees_with_sql(verdicts, data_dir, queries_sql.RULE_COUNTS)
        assert verdicts.where("base_failed and kept").isEmpty()


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(1).normal(size=(200, 3)), [0, 9, 0]])
    scores = anomaly_scores(
        fit_isolation_forest(points, np.ones(3), 100, 128, seed=1), points
    )
    assert scores.argmax() == 200 and np.median(scores) < 0.5 < 0.7 < scores[200]
    for degenerate_points in (points[:0], points[:1], np.zeros((9, 3))):
        forest = fit_isolation_forest(degenerate_points, np.ones(3), 5, 32, seed=1)
        assert anomaly_scores(forest, points) == pytest.approx(0.5)


def test_rules_classify_held_out_documents_regardless_of_partitioning(measured, labels):
    rules = fit_rules(measured, labels.where("doc_id % 2 = 0"))
    verdicts = apply_rules(measured, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate = (
        verdicts.where("not base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate[0] < 0.1 and keep_rate[1] > 0.98

    refitted = fit_rules(measured.repartition(5), labels.where("doc_id % 2 = 0"))
    assert (
        refitted.threshold == rules.threshold
        and (refitted.forest.cuts == rules.forest.cuts).all()
    )
    assert (
        fit_rules(measured, labels.where("quality = 1")).threshold
        == UNCALIBRATED_THRESHOLD
    )


def test_rules_handle_edge_case_rows(spark):
    good_rows = [
        *[(n, generate_text(n, 200)) for n in range(10, 90)],
        *[(None, generate_text(1, 200))] * 2,
    ]
    low_quality_rows = [
        (n, generate_text(n, 200).replace(" ", "### ")) for n in range(90, 95)
    ]
    docs = table(
        spark, "documents", [*good_rows, *low_quality_rows, *enumerate(EDGE_CASE_TEXTS)]
    )
    docs = with_conflicting_columns(docs, "statistics kept quality row")
    quality_labels = table(
        spark, "labels", [(10, 1), (10, 1), (11, None), (None, 0), (90, 0), (999, 0)]
    )
    assert_rows_equal(
        filter_by_quality(docs, quality_labels), rows(docs)[: len(good_rows)]
    )
    assert filter_by_quality(docs.limit(0), quality_labels.limit(0)).count() == 0


def test_classifies_held_out_documents_using_only_positive_labels(
    spark, medium_dir, labels
):
    scored = (
        queries.quality_scores(spark, medium_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    folds = [zlib.crc32(str(doc_id).encode()) % 3 for doc_id in scored.doc_id]
    assert list(scored.held_out) == [fold == 1 for fold in folds]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    positive_rate = scored[scored.held_out].groupby("quality").predicted.mean()
    assert positive_rate[0] < 0.1 and positive_rate[1] > 0.95
    assert scored.class_prior[0] == pytest.approx(scored.quality.mean(), abs=0.08)


def test_classifier_handles_edge_case_rows(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, generate_text(n, 80)) for n in range(10, 40)],
    ]
    input_rows += [(None, generate_text(10, 80)), (10, generate_text(10, 80))]
    docs = with_conflicting_columns(
        table(spark, "documents", input_rows), "score predicted trusted statistics"
    )
    docs_with_stats = with_statistics(docs)
    positive_labels = table(spark, "labels", [(10,), (10,), (None,), (11,)])
    scored = score_quality(
        docs_with_stats, fit_quality_model(docs_with_stats, positive_labels, steps=2)
    ).toPandas()
    assert len(scored) == len(input_rows) and scored.score.between(0, 1).all()
    assert scored.groupby(scored.text.fillna("")).score.nunique().max() == 1

    untrained = fit_quality_model(docs_with_stats.limit(0), positive_labels)
    assert set(score_quality(docs_with_stats, untrained).toPandas().score) == {0.5}
