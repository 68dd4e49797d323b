"""Queries that run each corpus operator on a full corpus table with default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillbook.llm.decontamination import with_benchmark_matches
from tillbook.llm.extraction import infer_wrappers, with_main_text
from tillbook.llm.jaccard_join import find_similarity_clusters
from tillbook.llm.language import fit_language_model, identify_languages
from tillbook.llm.mixing import MixtureConfig, with_mixing_rates
from tillbook.llm.pii import default_tagger, with_pii
from tillbook.llm.pii_rules import PII_KINDS
from tillbook.llm.quality_classifier import fit_quality_model, score_quality
from tillbook.llm.quality_rules import apply_rules, fit_rules
from tillbook.llm.tables import load_corpus
from tillbook.llm.text_statistics import STATISTICS_COLUMN, with_statistics
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from tillbook.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_archives, write_archives
from tillbook.sources.workspace import new_dir, materialize

LANGUAGE_MIXTURE = MixtureConfig({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matched items and positions."""
    docs = load_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_matches(
        docs, load_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        "matches",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, using the documents table as labelled training data."""
    model = fit_language_model(load_corpus(spark, data_dir, "documents"))
    return identify_languages(load_corpus(spark, data_dir, "pages"), model)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return find_similarity_clusters(load_corpus(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    docs = with_pii(load_corpus(spark, data_dir, "documents"), default_tagger())
    rule_spans = F.filter("pii", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return docs.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        (size("pii") - size(rule_spans)).cast("long").alias("n_added"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that produce the target language mixture."""
    docs = load_corpus(spark, data_dir, "documents")
    rates_df = with_mixing_rates(
        docs, docs.withColumn("domain", col("lang")), LANGUAGE_MIXTURE
    )
    posteriors = [
        col("posteriors")[name].alias(f"p_{name}") for name in LANGUAGE_MIXTURE.weights
    ]
    return rates_df.select(
        "doc_id", "source", "lang", "n_tokens", *posteriors, "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying counts."""
    stats_df = _load_document_statistics(spark, data_dir)
    classified_df = apply_rules(
        stats_df, fit_rules(stats_df, load_corpus(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    count_cols = [f"{STATISTICS_COLUMN}.{name}" for name in count_cols]
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = load_corpus(spark, data_dir, "pages")
    extracted_df = with_main_text(pages, materialize(infer_wrappers(pages), "wrappers"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked. Training labels come from hostname keywords."""
    pages = load_corpus(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages, URL_RULES, fit_url_model(label_by_host_words(pages))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    archive_dir = out_dir or new_dir(spark, "archives")
    write_archives(load_corpus(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        col("headers")[PAGE_ID.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("headers")[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a third of the labels."""
    stats_df = _load_document_statistics(spark, data_dir)
    trusted_df = load_corpus(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~_is_holdout()
    )
    model = fit_quality_model(stats_df, trusted_df)
    return score_quality(stats_df, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        "predicted",
        lit(model.prior).alias("class_prior"),
    )


def _load_document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load_corpus(spark, data_dir, "documents")
    return materialize(
        with_statistics(docs).select("doc_id", STATISTICS_COLUMN), "statistics"
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
