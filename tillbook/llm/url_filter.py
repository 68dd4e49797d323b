"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees.

The model uses only lexical features (lengths, depth, digits, entropy, query parameters) and the
frequency and block rate of the domain suffix, so it can classify hosts that aren't on any list yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    when,
)

from tillbook.llm.arrays import sigmoid
from tillbook.llm.boosting import fit_boosted_trees
from tillbook.llm.sampling import collect_sample
from tillbook.llm.trees import Trees, sum_leaf_values
from tillbook.llm.urls import extract_host, extract_path, extract_suffix
from tillbook.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, drugs, advertising or fraud.
BLOCKLIST_WORDS = (
    "ads adult bet bets betting casino escort gambling lottery malware phishing pills poker porn "
    "spam tracker viagra warez xxx"
).split()

# Pseudo-count: a suffix needs about this many labelled URLs to outweigh the global block rate.
SUFFIX_SMOOTHING = 20


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Fitted trees, per-suffix statistics, and the fallback block rate for unseen suffixes."""

    trees: Trees
    suffixes: DataFrame
    blocked_share: float


def label_by_host_words(
    urls_df: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: ``blocked`` if a host token is a keyword."""
    is_blocked = arrays_overlap(
        split(extract_host("url"), "[^a-z]+"), lit(list(keywords))
    )
    return urls_df.select("url", is_blocked.alias("blocked"))


def fit_url_model(
    labelled_df: DataFrame,
    max_urls: int = 50_000,
    num_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Fit a model on the ``url`` and ``blocked`` columns, dropping rows where either is null.

    Suffix statistics use all valid rows; the trees are fitted on a sample of at most ``max_urls``.
    Empty input produces a model that blocks nothing.
    """
    valid_df = _with_url_parts(
        labelled_df.select("url", col("blocked").cast("boolean")).dropna()
    )
    count_exprs = count("*").alias("urls"), count_if("blocked").alias("blocked_urls")
    total_count, blocked_count = valid_df.agg(*count_exprs).first()
    global_rate = blocked_count / max(total_count, 1)
    smoothed_rate = (col("blocked_urls") + SUFFIX_SMOOTHING * global_rate) / (
        col("urls") + SUFFIX_SMOOTHING
    )
    suffixes_df = valid_df.groupBy(extract_suffix("host").alias("suffix")).agg(
        *count_exprs
    )
    suffixes_df = suffixes_df.select(
        "suffix",
        (col("urls") / total_count).alias("share"),
        smoothed_rate.alias("blocked_share"),
    )
    suffixes_df = materialize(suffixes_df, "suffixes")

    joined_df, features = _build_lexical_features(valid_df, suffixes_df, global_rate)
    training_df = joined_df.select("url", "blocked", array(*features).alias("features"))
    sample = collect_sample(training_df, max_urls, "url")
    feature_matrix = _to_matrix(sample["features"], len(features))
    labels = sample["blocked"].to_numpy()
    return UrlModel(
        fit_boosted_trees(feature_matrix, labels, num_trees, depth, learning_rate),
        suffixes_df,
        global_rate,
    )


def classify_urls(
    df: DataFrame, rules: Iterable[UrlRule], model: UrlModel
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` columns.

    The longest rule matching ``url`` takes precedence; ties go to the longer host, then the earlier
    rule. If no rule matches, the URL is blocked when its predicted probability exceeds 0.5. No rows
    are dropped. A URL that is null or lacks ``://`` gets an empty host and path, and is classified
    by the model.
    """
    matched_rule = rule_verdict = lit(None).cast("string")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match &= col("path").startswith(rule.path)
        matched_rule = coalesce(matched_rule, when(is_match, rule.host + rule.path))
        rule_verdict = coalesce(rule_verdict, when(is_match, rule.verdict))

    parsed_df = _with_url_parts(df.drop("rule", "block_chance", "verdict"))
    joined_df, features = _build_lexical_features(
        parsed_df, model.suffixes, model.blocked_share
    )
    trees, num_features = model.trees, len(features)

    def predict_block_probability(feature_vectors: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(sum_leaf_values(trees, _to_matrix(feature_vectors, num_features)))
        )

    probability = arrow_udf(predict_block_probability, "double")(array(*features))
    scored_df = joined_df.select(
        "urls.*", matched_rule.alias("rule"), probability.alias("block_chance")
    )
    model_verdict = when(col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce(rule_verdict, model_verdict))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_term)


def _with_url_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({"host": extract_host("url"), "path": extract_path("url")})


def _build_lexical_features(
    df: DataFrame, suffixes_df: DataFrame, default_block_rate: float
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` (aliased ``urls``) left-joined to suffix statistics, and feature columns."""
    join_condition = extract_suffix("host") == col("suffixes.suffix")
    joined_df = df.alias("urls").join(
        suffixes_df.alias("suffixes"), join_condition, "left"
    )
    url = coalesce("url", lit(""))
    host = col("host")

    def digit_ratio(text: Column) -> Column:
        return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))

    features = [
        *[
            metric(text)
            for metric in (length, digit_ratio, entropy)
            for text in (url, host)
        ],
        regexp_count("path", lit("[^/]+")),
        regexp_count(host, lit("[^.]+")),
        regexp_count(host, lit("-")),
        regexp_count(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), lit("[^&]+")),
        regexp_count(url, lit("[%@]")),
        coalesce("suffixes.share", lit(0)),
        coalesce("suffixes.blocked_share", lit(default_block_rate)),
    ]
    return joined_df, [feature.cast("double") for feature in features]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)
