"""Test that each pipeline stage affects only its target rows. The email address is synthetic."""

from pathlib import Path

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm.tables import load_corpus
from tillbook.sources.workspace import resolve_shared_dir, materialize

LANGUAGES = ["en"] * 7 + ["de", "es", "fr"]


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean_docs = {
        n: (generate_text(n, 300, lang), lang)
        for n, lang in enumerate(LANGUAGES * 12, start=100)
    }
    benchmark_text = generate_text(1, 30)
    dirty_docs = {
        **{n: (text, None) for n, text in enumerate(EDGE_CASE_TEXTS)},
        **{n: (generate_text(n, 300).replace(" ", " | "), "en") for n in range(10, 15)},
        300: clean_docs[100],
        301: (replace_words(clean_docs[101][0], [150]), None),
        302: (f"{generate_text(2, 200)} {benchmark_text} {generate_text(3, 70)}", "en"),
        303: (f"{generate_text(4, 300)} jo@example.org", None),
    }
    doc_rows = [
        (n, *fields)
        for n, fields in [
            *clean_docs.items(),
            *dirty_docs.items(),
            (102, clean_docs[102]),
        ]
    ]
    label_rows = [(10, 0), *[(n, 1) for n in range(100, 160)]]
    data_dir = write_corpus(
        tmp_path, documents=doc_rows, labels=label_rows, benchmark=[(1, benchmark_text)]
    )

    docs = with_conflicting_columns(
        load_corpus(spark, data_dir, "documents"), "kept key row matches rate"
    )
    expected_ids = {
        "quality_rules": [*clean_docs, 102, 300, 301, 302, 303],
        "near_duplicates": [*clean_docs, 302, 303],
        "decontamination": [*clean_docs, 303],
        "personal_data": [*clean_docs, 303],
    }
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes, docs = docs.dtypes, materialize(
            stage(spark, docs, data_dir), name
        )
        assert docs.dtypes == input_dtypes
        assert sorted(doc.doc_id for doc in docs.collect()) == sorted(
            expected_ids[name]
        )
    expected_texts = {
        **{n: text for n, (text, _) in clean_docs.items()},
        303: f"{generate_text(4, 300)} [EMAIL]",
    }
    actual = {
        n: (text, n_chars)
        for n, text, n_chars in rows(docs.select("doc_id", "text", "n_chars"))
    }
    assert actual == {n: (text, len(text)) for n, text in expected_texts.items()}

    sampled = mix_stage(spark, docs, data_dir).toPandas()
    assert 0.3 < (sampled.lang == "en").mean() < 0.5
    assert not sampled.duplicated(["doc_id", "copy_no"]).any()


def test_empty_corpus_returns_no_rows_and_leaves_no_intermediate_output(
    spark, tmp_path
):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
    assert not list(
        Path(resolve_shared_dir(spark).removeprefix("file:")).glob(
            "tillbook/pipeline-*"
        )
    )
