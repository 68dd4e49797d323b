"""Language identification for web pages, combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host, suffix)

- The text likelihood is a naive Bayes model of byte trigrams, fitted on labelled texts.
- The reliability of the language declared in the markup is estimated from the crawl itself.
- The domain suffix gives an initial prior, based on the languages of other sites with that suffix
  and, for a country-code TLD, the country's language.
- That prior is refined by the site's other hosts, and then by the host's other pages.

Each level is smoothed towards its parent and excludes the pages of the level below (leave-one-out),
so no page is evidence for itself. All counts are grouped sums of the pages' text posteriors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillbook.llm.arrays import row_sums
from tillbook.llm.batches import (
    ColumnArrays,
    map_batches,
    make_text_udf,
    chunk_texts,
    sanitize_text,
)
from tillbook.llm.markup import (
    TOKEN_PATTERN,
    parse_attributes,
    parse_page,
    iter_text_blocks,
)
from tillbook.llm.sampling import downsample_balanced
from tillbook.llm.urls import extract_host, extract_registered_domain, extract_suffix
from tillbook.llm.words import RaggedArray, is_letter, encode_lower_utf8
from tillbook.sources.workspace import ScratchDir, materialize

UNDETERMINED = "und"
TRIGRAM_HASH_BITS = 16
TRIGRAM_SMOOTHING = 0.1

# Pseudocount, in pages, given to the parent level's prior and to the assumed rates below.
PRIOR_PSEUDOCOUNT = 5.0
DECLARED_LANG_ACCURACY = 0.9
COUNTRY_TLD_SHARE = 0.7

# Country-code TLDs with a single dominant language.
COUNTRY_TLDS = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


class LanguageModel(NamedTuple):
    """Alphabetically sorted language codes and per-language log-likelihoods of hashed trigrams."""

    languages: list[str]
    likelihoods: np.ndarray


def fit_language_model(
    labelled: DataFrame, training_docs: int = 20_000
) -> LanguageModel:
    """Fit a trigram model on about ``training_docs`` rows of ``text`` and ``lang`` (e.g. ``en-GB``).

    The sample is balanced across languages. Rows without a language code are ignored. If there is
    no training text, the model's only language is ``und``.
    """
    valid_docs = labelled.select(
        _parse_language_code("lang").alias("lang"), "text"
    ).dropna(subset="lang")
    doc_counts = dict(valid_docs.groupBy("lang").count().collect())
    sample = downsample_balanced(valid_docs, training_docs, "lang", doc_counts, "text")
    texts = sample.withColumn("text", sanitize_text("text"))
    partial_counts = map_batches(
        texts, _count_trigrams, "lang string, gram int, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.full((len(languages), 1 << TRIGRAM_HASH_BITS), TRIGRAM_SMOOTHING)
    lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[lang_indices, totals["gram"].to_numpy()] += totals["n"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    # Ignore unseen trigrams, which would otherwise favour the language with the least text.
    log_likelihoods[:, counts.max(axis=0) < 1] = 0
    return LanguageModel(languages, log_likelihoods.astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the predicted ``lang`` and its ``confidence`` for each page (page_id, url, html).

    ``text_lang``, ``declared_lang`` and ``prior_lang`` give the prediction from each signal alone.
    A page that is null or has no letters gets a null ``text_lang`` and is classified by the other
    signals. URLs that are null or have no host are grouped as one host. Duplicate rows are all
    counted, ties are broken alphabetically by language code, and other columns are ignored.
    """
    languages = model.languages
    signals_udf = make_text_udf(
        partial(_extract_language_signals, model=model),
        "votes array<double>, declared string",
    )
    signals = pages.select("page_id", "url", signals_udf("html").alias("read")).select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        _parse_language_code("read.declared").alias("declared"),
        "read.votes",
    )
    with ScratchDir(pages.sparkSession, "languages") as scratch:
        signals = scratch.stage(signals)
        vote_sums = array(
            *[F.sum(col("votes")[i]) for i in range(len(languages))]
        ).alias("votes")
        hosts = signals.groupBy("host").agg(vote_sums)
        parent_keys = {
            "site": extract_registered_domain("host"),
            "suffix": extract_suffix("host"),
        }
        hosts = scratch.stage(hosts.withColumns(parent_keys))
        global_votes = [votes or 0.0 for votes in hosts.agg(vote_sums).first().votes]
        level_votes = {
            name: scratch.stage(
                hosts.groupBy(name).agg(vote_sums.alias(f"{name}_votes"))
            )
            for name in parent_keys
        }
        priors = (
            hosts.join(level_votes["site"], "site")
            .join(level_votes["suffix"], "suffix")
            .select(
                "host",
                col("votes").alias("host_votes"),
                _site_prior(languages, global_votes).alias("above"),
            )
        )
        # Safe to broadcast: codes have two or three letters, so there are fewer than 20,000.
        declarations = broadcast(
            signals.groupBy("declared").agg(vote_sums.alias("declared_votes"))
        )
        joined = signals.join(scratch.stage(priors), "host").join(
            declarations, "declared", "left"
        )
        return materialize(
            _combine_evidence(joined, languages, global_votes), "languages"
        )


def _site_prior(languages: Sequence[str], global_votes: Sequence[float]) -> Column:
    """Return a host's language prior from its suffix and site, before observing its own pages."""
    tld = substring_index("suffix", ".", -1)
    tld_odds = COUNTRY_TLD_SHARE / (1 - COUNTRY_TLD_SHARE)
    base_weights = [
        tld.isin(*COUNTRY_TLDS.get(language, ())).cast("double") * tld_odds
        + (votes + 1) / (sum(global_votes) + len(languages))
        for language, votes in zip(languages, global_votes)
    ]
    suffix_prior = _leave_one_out_posterior(
        _normalise_weights(array(*base_weights)), "suffix_votes", "site_votes"
    )
    return _leave_one_out_posterior(suffix_prior, "site_votes", "votes")


def _combine_evidence(
    signals: DataFrame, languages: Sequence[str], global_votes: Sequence[float]
) -> DataFrame:
    has_text = array_max("votes") > 0
    scores = []
    for i, language in enumerate(languages):
        page_vote = col("votes")[i]
        mismatch_prob = (1 - DECLARED_LANG_ACCURACY) / len(languages)
        declared_prior = when(
            col("declared") == language, DECLARED_LANG_ACCURACY
        ).otherwise(mismatch_prob)
        smoothed_votes = (
            col("declared_votes")[i] - page_vote + PRIOR_PSEUDOCOUNT * declared_prior
        )
        declared_likelihood = coalesce(
            smoothed_votes / (global_votes[i] - page_vote + PRIOR_PSEUDOCOUNT), lit(1.0)
        )
        scores.append(
            when(has_text, page_vote).otherwise(1.0)
            * declared_likelihood
            * col("prior")[i]
        )

    def argmax_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col))
        return element_at(lit(list(languages)), position.cast("int"))

    with_prior = signals.withColumn(
        "prior", _leave_one_out_posterior(col("above"), "host_votes", "votes")
    )
    return with_prior.withColumn(
        "posterior", _normalise_weights(array(*scores))
    ).select(
        "page_id",
        "url",
        argmax_language("posterior").alias("lang"),
        F.round(array_max("posterior"), 6).alias("confidence"),
        when(has_text, argmax_language("votes")).alias("text_lang"),
        col("declared").alias("declared_lang"),
        argmax_language("prior").alias("prior_lang"),
    )


def _leave_one_out_posterior(prior: Column, group_col: str, member_col: str) -> Column:
    """Return the Dirichlet posterior mean given a group's votes, excluding the current member's."""
    other_votes = zip_with(
        group_col, member_col, lambda total, member: greatest(total - member, lit(0.0))
    )
    return _normalise_weights(
        zip_with(
            other_votes, prior, lambda count, prob: count + PRIOR_PSEUDOCOUNT * prob
        )
    )


def _normalise_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _parse_language_code(tag_col: str) -> Column:
    code = regexp_extract(lower(tag_col), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return nullif(code, lit(""))


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Hash the byte trigram centred on each letter, treating non-letters as spaces."""
    data, offsets = encode_lower_utf8(texts)
    letter_mask = is_letter(data)
    padded = np.pad(data * letter_mask, 1).astype(np.uint32)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    )
    positions = np.flatnonzero(letter_mask)
    hashes = (trigrams[positions] >> (32 - TRIGRAM_HASH_BITS)).astype(np.int64)
    return RaggedArray(hashes, np.searchsorted(positions, offsets))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = 0
            for chunk in chunk_texts(texts):
                counts += np.bincount(
                    _hash_trigrams(texts[chunk]).values,
                    minlength=1 << TRIGRAM_HASH_BITS,
                )
            trigrams = np.flatnonzero(counts)
            yield {
                "lang": pa.repeat(language, len(trigrams)),
                "gram": trigrams,
                "n": counts[trigrams],
            }


def _extract_language_signals(sources: pa.Array, model: LanguageModel) -> ColumnArrays:
    """Return each page's text-only posterior (zeros if it has no letters) and declared language."""
    pages = sources.to_pylist()
    texts = pa.array(
        [" ".join(iter_text_blocks(parse_page(page))) for page in pages], pa.string()
    )
    trigrams, offsets = _hash_trigrams(texts)
    scores = np.column_stack(
        [
            row_sums(log_probs[trigrams], offsets, float)
            for log_probs in model.likelihoods
        ]
    )
    # Temper the scores: each letter appears in three trigrams, and long texts are repetitive.
    counts = np.diff(offsets)[:, None]
    odds = np.exp(
        (scores - scores.max(axis=1, keepdims=True)) / (3 * np.sqrt(1 + counts / 100))
    )
    votes = odds / odds.sum(axis=1, keepdims=True) * (counts > 0)
    return {
        "votes": votes.tolist(),
        "declared": [_get_declared_language(page) for page in pages],
    }


def _get_declared_language(page: str) -> str | None:
    """Return the language declared on ``<html>``, ``<body>`` or a meta tag before the body."""
    for token in TOKEN_PATTERN.finditer(page):
        tag = (token[3] or "").lower()
        attributes = (
            parse_attributes(token[4]) if tag in ("html", "meta", "body") else {}
        )
        if attributes.get("http-equiv", "").lower() == "content-language":
            return attributes.get("content")
        language = tag != "meta" and (
            attributes.get("lang") or attributes.get("xml:lang")
        )
        if language or tag == "body":
            return language
    return None
