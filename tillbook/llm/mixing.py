"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. If document ``i`` is sampled ``rate[i]`` times on average, domain ``d`` is expected to get

    total[d] = sum of rate[i] * tokens[i] * posterior[i, d]

tokens. Projected gradient descent finds non-negative rates that minimise the squared errors between
these totals and the targets, each normalised by its domain's size. It starts from uniform rates and
adjusts them only as the targets require. Each step is one aggregation with one value per domain.

The implementation uses only the DataFrame API. Text is tokenised on ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tillbook.llm.row_keys import to_keyed_rows, row_key
from tillbook.llm.sampling import downsample_balanced, hash_uniform
from tillbook.sources.workspace import ScratchDir, materialize

# Number of hash buckets for words, which bounds the size of the broadcast table.
WORD_BUCKETS = 1 << 16
SMOOTHING = 0.1
PATIENCE = 10
# The rate expression grows with each step, so it is materialized at this interval.
STEPS_PER_TABLE = 12


class MixtureConfig(NamedTuple):
    """Target domain weights and the token budget, as a multiple of the corpus size (``epochs``).

    Fitting stops when every total is within ``tolerance`` of its target, as a fraction of the
    budget, or when it stops improving.
    """

    weights: Mapping[str, float]
    epochs: float = 1.0
    tolerance: float = 1e-5
    max_steps: int = 200


def with_mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    mixture: MixtureConfig,
    training_docs: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` (the stochastically rounded rate).

    ``labelled`` has ``text`` and ``domain`` columns. The classifier is fitted on a balanced sample
    of about ``training_docs`` rows, excluding domains that are null or missing from the weights. A
    domain without labelled words is assigned no documents, so its target stays unmet; other
    infeasible targets get the closest fit.

    All rows are preserved. A text that is null or has no words gets the prior as its posterior.
    Rows with the same id and text are all counted and get identical results. The new columns
    overwrite existing columns of the same name.
    """
    if min(mixture.weights.values(), default=0) < 0 or not any(
        mixture.weights.values()
    ):
        raise ValueError("the weights must not be negative, nor all zero")
    domains = list(mixture.weights)
    with ScratchDir(docs.sparkSession, "mixing") as scratch:
        log_likelihoods, priors = _fit_classifier(
            labelled, domains, training_docs, scratch
        )
        scored_docs = scratch.stage(
            _compute_domain_posteriors(docs, log_likelihoods, priors)
        )
        rates = _fit_rates(scored_docs, mixture, scratch).select(
            "key",
            "n_tokens",
            map_from_arrays(lit(domains), "posterior").alias("posteriors"),
            "rate",
            floor(col("rate") + hash_uniform("key", lit(seed))).alias("copies"),
        )
        rates = materialize(rates, "rates")
    new_cols = rates.columns[1:]
    return (
        to_keyed_rows(docs.drop(*new_cols))
        .join(rates, "key")
        .select("row.*", *new_cols)
    )


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 1 in ``copy_no``."""
    sampled = docs.filter(col("copies") > 0)
    return sampled.withColumn("copy_no", explode(sequence(lit(1), "copies")))


def _split_words() -> Column:
    """Split ``text`` into words. Empty text and leading or trailing whitespace give empty words."""
    return split(coalesce("text", lit("")), r"\s+")


def _word_bucket() -> Column:
    return when(col("word") != "", F.hash("word").bitwiseAND(WORD_BUCKETS - 1))


def _fit_classifier(
    labelled: DataFrame, domains: Sequence[str], training_docs: int, scratch: ScratchDir
) -> tuple[DataFrame, list[float]]:
    """Fit naive Bayes, returning per-domain word bucket log-likelihoods and unnormalised priors."""
    valid_docs = labelled.filter(col("domain").isin(domains))
    doc_counts = dict(valid_docs.groupBy("domain").count().collect())
    sample = downsample_balanced(
        valid_docs, training_docs, "domain", doc_counts, "text"
    )
    words = sample.select("domain", explode(_split_words()).alias("word")).filter(
        "word != ''"
    )
    count_exprs = [
        count_if(words.domain == name).alias(f"in_{i}")
        for i, name in enumerate(domains)
    ]
    counts = scratch.stage(
        words.groupBy(_word_bucket().alias("bucket")).agg(*count_exprs)
    )
    domain_cols = counts.columns[1:]
    totals = [total or 0 for total in counts.agg(*map(F.sum, domain_cols)).first()]
    log_likelihoods = {
        name: log((col(name) + SMOOTHING) / (total + SMOOTHING * WORD_BUCKETS))
        for name, total in zip(domain_cols, totals)
    }
    # Estimate each domain's word count before downsampling.
    docs_per_domain = training_docs / max(len(doc_counts), 1)
    priors = [
        total * max(doc_counts.get(name, 0) / docs_per_domain, 1)
        for name, total in zip(domains, totals)
    ]
    return counts.withColumns(log_likelihoods), priors


def _compute_domain_posteriors(
    docs: DataFrame, log_likelihoods: DataFrame, priors: Sequence[float]
) -> DataFrame:
    """Return the row count (``rows``), per-row ``n_tokens`` and ``posterior`` for each ``key``.

    Words are aggregated map-side, so only one narrow row per document is shuffled.
    """
    domain_cols = log_likelihoods.columns[1:]
    words = docs.select(row_key(), "text").select("key.*", "text")
    words = words.select(
        "doc_id", "text_hash", posexplode(_split_words()).alias("place", "word")
    )
    words = words.withColumn("bucket", _word_bucket()).join(
        broadcast(log_likelihoods), "bucket", "left"
    )
    doc_totals = words.groupBy("doc_id", "text_hash").agg(
        count_if(col("place") == 0).alias("rows"),
        count("bucket").alias("words"),
        *[coalesce(F.sum(name), lit(0.0)).alias(name) for name in domain_cols],
    )
    # Words are far from independent, so damp the evidence by the square root of the word count.
    damping = sqrt(col("rows").cast("double") * greatest("words", "rows"))
    logits = [
        col(name) / damping + math.log(prior) if prior else lit(None).cast("double")
        for name, prior in zip(domain_cols, priors)
    ]
    odds = transform(
        "logits", lambda x: coalesce(exp(x - array_max("logits")), lit(0.0))
    )
    total = greatest(aggregate("odds", lit(0.0), lambda acc, x: acc + x), lit(1.0))
    scored_docs = doc_totals.withColumn("logits", array(*logits)).withColumn(
        "odds", odds
    )
    return scored_docs.select(
        struct("doc_id", "text_hash").alias("key"),
        "rows",
        expr("words div `rows`").alias("n_tokens"),
        transform("odds", lambda x: x / total).alias("posterior"),
    )


def _fit_rates(
    scored_docs: DataFrame, mixture: MixtureConfig, scratch: ScratchDir
) -> DataFrame:
    """Add a sampling ``rate`` to ``scored_docs``, fitted by projected gradient descent.

    Gradients are normalised per token, so a step size of 1 is safe. Larger steps follow the
    Barzilai-Borwein rule and backtrack unless they improve on one of the last ``PATIENCE`` losses.
    """
    domain_probs = [col("posterior")[i] for i in range(len(mixture.weights))]

    def compute_totals(df: DataFrame, rate: Column) -> list[float]:
        expected_tokens = df.select(
            "posterior", (rate * col("rows") * col("n_tokens")).alias("drawn")
        )
        totals = expected_tokens.agg(
            *[F.sum(col("drawn") * prob) for prob in domain_probs]
        ).first()
        return [total or 0.0 for total in totals]

    def weighted_dot(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(a * b * scale for a, b, scale in zip(left, right, scales))

    domain_sizes = compute_totals(scored_docs, lit(1.0))
    scales = [1 / size if size >= 1 else 0.0 for size in domain_sizes]
    budget = mixture.epochs * sum(domain_sizes)
    weights = mixture.weights.values()
    targets = [budget * weight / sum(weights) for weight in weights]

    rate, step_size = lit(float(mixture.epochs)), 1.0
    errors = [
        mixture.epochs * size - target for size, target in zip(domain_sizes, targets)
    ]
    history = [(weighted_dot(errors, errors), scored_docs, rate)]
    for _ in range(mixture.max_steps):
        if all(
            abs(error) <= mixture.tolerance * budget
            for error, scale in zip(errors, scales)
            if scale
        ):
            break
        gradient = sum(
            prob * (error * scale)
            for prob, error, scale in zip(domain_probs, errors, scales)
        )
        new_rate = greatest(rate - step_size * gradient, lit(0.0))
        new_errors = [
            total - target
            for total, target in zip(compute_totals(scored_docs, new_rate), targets)
        ]
        if step_size > 1 and weighted_dot(new_errors, new_errors) >= max(
            loss for loss, *_ in history[-PATIENCE:]
        ):
            step_size = max(step_size / 4, 1.0)
            continue
        delta = [old - new for old, new in zip(errors, new_errors)]
        if weighted_dot(delta, delta) <= (mixture.tolerance / 100) ** 2 * budget:
            break
        step_size = max(
            step_size * weighted_dot(delta, errors) / weighted_dot(delta, delta), 1.0
        )
        rate, errors = new_rate, new_errors
        if len(history) % STEPS_PER_TABLE == 0:
            scored_docs, rate = scratch.stage(
                scored_docs.withColumn("rate", rate)
            ), col("rate")
        history.append((weighted_dot(errors, errors), scored_docs, rate))
    _, scored_docs, rate = min(history, key=lambda entry: entry[0])
    return scored_docs.withColumn("rate", rate)
