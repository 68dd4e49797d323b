"""Filter out low-quality documents with two fixed rules and an isolation forest on text statistics.

``stats_df`` is the output of ``with_statistics``. Every row is classified, and identical texts get
identical results. Null and empty texts fail the fixed rules. Existing ``base_failed``,
``anomaly_score`` and ``kept`` columns are overwritten; all others pass through.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct

from tillbook.llm.batches import with_struct_fields
from tillbook.llm.isolation import anomaly_scores, fit_isolation_forest
from tillbook.llm.sampling import collect_sample
from tillbook.llm.text_statistics import (
    RATIOS,
    STATISTICS_COLUMN,
    compute_ratios,
    with_statistics,
)
from tillbook.llm.trees import Trees
from tillbook.sources.workspace import ScratchDir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

UNCALIBRATED_THRESHOLD = 0.65
SCORE_STEPS = 1000

# Typical range of each feature. All except word length are fractions.
FEATURE_SCALES = np.array([10.0 if name == "word_length" else 1.0 for name in RATIOS])


class QualityRules(NamedTuple):
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: Trees
    threshold: float


def fit_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    docs_per_tree: int = 32,
    seed: int = 42,
) -> QualityRules:
    """Fit the forest on the corpus and calibrate the threshold on ``labels`` (doc_id, quality).

    The forest is trained on at most ``n_trees * docs_per_tree`` documents. Small trees are
    deliberate: low-quality documents form clusters of similar outliers, which would mask each other
    in larger subsamples.

    The threshold minimises misclassifications on the labelled rows that pass the fixed rules, with
    ties resolved to the median candidate. Null labels are ignored and duplicates count once. Unless
    both classes are present, it falls back to ``UNCALIBRATED_THRESHOLD``.
    """
    features_df = stats_df.select("doc_id", STATISTICS_COLUMN)
    sample = collect_sample(
        features_df, n_trees * docs_per_tree, "doc_id", STATISTICS_COLUMN, lit(seed)
    )
    statistics = sample[STATISTICS_COLUMN].combine_chunks()
    features = compute_ratios(statistics)[~_fails_fixed_rules(statistics)]
    forest = fit_isolation_forest(
        features, FEATURE_SCALES, n_trees, docs_per_tree, seed
    )

    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    scored_df = apply_rules(
        features_df.join(valid_labels, "doc_id"), QualityRules(forest, np.inf)
    ).filter("kept")
    histograms = np.zeros((2, SCORE_STEPS + 1), np.int64)
    score_bin = floor(col("anomaly_score") * SCORE_STEPS)
    for quality, bin_idx, count in (
        scored_df.groupBy("quality", score_bin).count().collect()
    ):
        histograms[int(quality), bin_idx] = count
    return QualityRules(forest, _find_best_threshold(*histograms))


def apply_rules(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the ``base_failed``, ``anomaly_score`` and ``kept`` columns without a shuffle."""
    forest, threshold = rules

    def classify(statistics: pa.Array) -> pa.Array:
        failed = _fails_fixed_rules(statistics)
        scores = anomaly_scores(forest, compute_ratios(statistics))
        keep_mask = ~failed & (scores < threshold)
        field_names = ["base_failed", "kept", "anomaly_score"]
        return pa.StructArray.from_arrays([failed, keep_mask, scores], field_names)

    classify_udf = arrow_udf(
        classify, "base_failed boolean, kept boolean, anomaly_score double"
    )
    return with_struct_fields(stats_df, classify_udf(STATISTICS_COLUMN))


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit quality rules on ``docs`` and return the rows that pass, with their original columns.

    Statistics are computed twice, for fitting and for filtering, which is cheaper than a shuffle.
    """
    with ScratchDir(docs.sparkSession, "quality-rules") as scratch:
        rules = fit_rules(
            scratch.stage(with_statistics(docs).select("doc_id", STATISTICS_COLUMN)),
            labels,
        )
    packed_df = docs.select("text", struct("*").alias("row"))
    return apply_rules(with_statistics(packed_df), rules).filter("kept").select("row.*")


def _fails_fixed_rules(statistics: pa.StructArray) -> np.ndarray:
    n_words, n_repeat_words = (
        statistics.field(name).to_numpy() for name in ("n_words", "n_repeat_words")
    )
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    if not (bad_counts.any() and good_counts.any()):
        return UNCALIBRATED_THRESHOLD
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_STEPS
