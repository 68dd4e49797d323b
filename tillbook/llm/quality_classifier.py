"""Score document quality with positive-unlabelled (PU) learning.

A logistic regression on text statistics minimises the non-negative risk of Kiryo et al. (2017),

    prior * P(positive loss) + max(0, U(negative loss) - prior * P(negative loss))

where P is the mean over trusted (known positive) documents and U the mean over the whole corpus.
The second term estimates the loss on negatives, for which there are no labels. Each training step
is one pass over all rows and collects only sums: losses, gradients, Hessians and a histogram.

Both public functions take the output of ``with_statistics``. Every row gets a score that depends
only on its text; null is treated as empty. Existing ``score`` and ``predicted`` columns are
overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tillbook.llm.arrays import sigmoid
from tillbook.llm.batches import ColumnArrays, map_batches
from tillbook.llm.text_statistics import RATIOS, STATISTICS_COLUMN, compute_ratios
from tillbook.sources.workspace import ScratchDir

N_FEATURES = 2 * len(RATIOS) + 2
SHORT_TEXT_WORDS = 10
HISTOGRAM_BINS = 512
MIN_RIDGE_PENALTY = 1e-5
STEP_SIZES = (0.1, 0.4, 1.0, 2.0)


class QualityModel(NamedTuple):
    """Feature weights and class prior (the estimated fraction of good documents in the corpus)."""

    weights: np.ndarray
    prior: float


class _LossStats(NamedTuple):
    """Means over a set of documents. The loss and its derivatives assume a negative label."""

    count: float
    loss: float
    features: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    histogram: np.ndarray


class _CandidateResult(NamedTuple):
    weights: np.ndarray
    trusted: _LossStats
    corpus: _LossStats


def fit_quality_model(
    stats_df: DataFrame, trusted_df: DataFrame, steps: int = 8, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on the whole corpus, given the ``doc_id`` of a random sample of its good documents.

    The class prior is re-estimated between Newton steps. ``shrinkage`` scales the L2 penalty, which
    is stronger when fewer documents are trusted. Ids in ``trusted_df`` are deduplicated. If none of
    them is in the corpus, the model scores every text 0.5.
    """
    trusted_ids = trusted_df.select("doc_id", lit(True).alias("trusted")).distinct()
    flagged_df = (
        stats_df.select("doc_id", STATISTICS_COLUMN)
        .join(trusted_ids, "doc_id", "left")
        .fillna(False)
    )
    model = QualityModel(np.zeros(N_FEATURES), 0.5)
    with ScratchDir(stats_df.sparkSession, "quality-fit") as scratch:
        training_df = scratch.stage(flagged_df.drop("doc_id"))
        n_trusted = training_df.filter("trusted").count()
        if not n_trusted:
            return model
        ridge = MIN_RIDGE_PENALTY + shrinkage / n_trusted
        [best] = _evaluate_candidates(training_df, [model.weights])
        for step in range(steps):
            prior = _estimate_prior(best) if step else model.prior
            direction = _newton_direction(best, prior, ridge)
            results = _evaluate_candidates(
                training_df,
                [best.weights + step_size * direction for step_size in STEP_SIZES],
            )
            best = min(
                [best, *results], key=lambda result: _compute_risk(result, prior, ridge)
            )
            model = QualityModel(best.weights, prior)
    return model


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability that the text is good) and ``predicted`` (1 if score >= 0.5)."""
    weights = model.weights

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(sigmoid((_build_features(statistics) * weights).sum(axis=1)))

    scored_df = stats_df.withColumn(
        "score", arrow_udf(score, "double")(STATISTICS_COLUMN)
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    """Stack an intercept, a short-text term and the ratios, down-weighted for noisy short texts."""
    n_words = statistics.field("n_words").to_numpy()[:, None]
    reliability = n_words / (n_words + SHORT_TEXT_WORDS)
    log_ratios = np.log1p(compute_ratios(statistics))
    return np.hstack(
        [
            np.ones_like(reliability),
            1 - reliability,
            reliability * log_ratios,
            reliability * np.sqrt(log_ratios),
        ]
    )


def _evaluate_candidates(
    training_df: DataFrame, candidates: list[np.ndarray]
) -> list[_CandidateResult]:
    """Compute loss statistics for several weight vectors in a single pass over the data."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        total = 0
        for batch in batches:
            features = _build_features(batch[STATISTICS_COLUMN])
            groups = features[batch["trusted"].to_numpy(False)], features
            total += np.hstack(
                [
                    _compute_partial_sums(group, weights)
                    for weights in candidates
                    for group in groups
                ]
            )
        yield {
            "slot": np.arange(np.size(total)),
            "value": np.atleast_1d(total).astype(float),
        }

    partial_sums_df = map_batches(
        training_df, aggregate_partition, "slot long, value double"
    )
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("slot")
    )
    sums = totals["value"].to_numpy().reshape(len(candidates), 2, -1)
    return [
        _CandidateResult(weights, *map(_loss_stats_from_sums, group_sums))
        for weights, group_sums in zip(candidates, sums)
    ]


def _compute_partial_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = features @ weights
    probs = sigmoid(logits)
    bins = (sigmoid(logits / 4) * (HISTOGRAM_BINS - 1)).astype(np.int64)
    parts = [
        [len(features), np.logaddexp(0, logits).sum()],
        features.sum(axis=0),
        probs @ features,
        (features.T * (probs * (1 - probs)) @ features).ravel(),
        np.bincount(bins, minlength=HISTOGRAM_BINS),
    ]
    return np.concatenate(parts)


def _loss_stats_from_sums(sums: np.ndarray) -> _LossStats:
    split_indices = np.cumsum([1, N_FEATURES, N_FEATURES, N_FEATURES**2])
    loss, features, gradient, hessian, histogram = np.split(
        sums[1:] / sums[0], split_indices
    )
    hessian = hessian.reshape(N_FEATURES, N_FEATURES)
    return _LossStats(sums[0], loss[0], features, gradient, hessian, histogram)


def _estimate_prior(result: _CandidateResult) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    Above a score threshold that only positives reach, the corpus tail fraction is ``prior`` times
    the trusted tail fraction. The threshold with the lowest upper bound on that ratio is chosen.
    The bound is conservative because the scores were fitted on the same rows.
    """
    trusted_tail, corpus_tail = (
        np.cumsum(stats.histogram[::-1]) for stats in (result.trusted, result.corpus)
    )
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    margin = sum(4 / np.sqrt(stats.count) for stats in (result.trusted, result.corpus))
    best_bin = np.argmin((corpus_tail + margin) / trusted_tail)
    return float(min(corpus_tail[best_bin] / trusted_tail[best_bin], 1))


def _compute_class_losses(
    result: _CandidateResult, prior: float
) -> tuple[float, float]:
    """Return the positive-class loss and an unbiased estimate of the negative-class loss."""
    weights, trusted, corpus = result
    return (
        prior * (trusted.loss - weights @ trusted.features),
        corpus.loss - prior * trusted.loss,
    )


def _compute_risk(result: _CandidateResult, prior: float, ridge: float) -> float:
    positive_loss, negative_loss = _compute_class_losses(result, prior)
    return (
        positive_loss
        + max(negative_loss, 0)
        + ridge / 2 * result.weights @ result.weights
    )


def _newton_direction(
    result: _CandidateResult, prior: float, ridge: float
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation of the risk.

    ``max(0, x)`` is the maximum of ``multiplier * x`` over multipliers in [0, 1], and each
    multiplier gives a convex subproblem. The step comes from the one with the largest minimum.
    """
    weights, trusted, corpus = result
    positive_gradient = prior * (trusted.gradient - trusted.features) + ridge * weights
    positive_hessian = prior * trusted.curvature + ridge * np.eye(N_FEATURES)
    solutions = []
    for multiplier in np.linspace(0, 1, 101):
        gradient = positive_gradient + multiplier * (
            corpus.gradient - prior * trusted.gradient
        )
        hessian = positive_hessian + multiplier * (
            corpus.curvature - prior * trusted.curvature
        )
        step = -np.linalg.solve(hessian, gradient)
        solutions.append(
            (
                multiplier * _compute_class_losses(result, prior)[1]
                + gradient @ step / 2,
                step,
            )
        )
    return max(solutions, key=lambda solution: solution[0])[1]
