"""Detect benchmark items in documents so that a model isn't evaluated on its training data.

Texts are tokenized into lowercase alphanumeric words. Sliding windows, sized according to the item
lengths, cover every word position of every document. When a window's SimHash is within ``radius``
of an item window's, the document is aligned with the full item and scored exactly. Similarity is
the weighted fraction of the item's shingles contained in the aligned span, padded to allow for
insertions. A shingle shared by ``n`` items, such as part of a common prompt, has weight ``1 / n``.

A contiguous verbatim quotation that meets the threshold is always detected. An edited one is
detected if at least one of its windows stays within the radius.

The corpus is never shuffled: the benchmark is shipped to the tasks in size-bounded shards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import chunk_by_size, offsets_to_row_indices, find_run_offsets
from tillbook.llm.batches import ColumnArrays, make_text_udf, with_struct_fields
from tillbook.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from tillbook.llm.words import (
    RaggedArray,
    from_list_array,
    hash_normalized_words,
    rolling_hashes,
    shingles,
    to_list_array,
)
from tillbook.sources.workspace import ScratchDir, materialize

MATCHES_SCHEMA = "array<struct<item_id: long, first_word: long, similarity: double>>"

# Ratio between consecutive window sizes, so the number of sizes is logarithmic in the length of
# the longest item.
WINDOW_SIZE_RATIO = 1.2

# Longer windows use bigram features, because frequent words would dominate a unigram SimHash.
MAX_UNIGRAM_WORDS = 64

# Insertions, such as multiple-choice labels, make a quotation longer than its item. The scored span
# is padded at both ends by this fraction of the item's length.
MARGIN = 0.125

WINDOWS_PER_BATCH = 1 << 17
CANDIDATES_PER_BATCH = 1 << 16
ITEM_BUCKETS = 1 << 14


class MatchConfig(NamedTuple):
    """Words per shingle, minimum match similarity and Hamming radius for candidate search."""

    width: int = 5
    threshold: float = 0.8
    radius: int = 7


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchConfig = MatchConfig(),
    shard_words: int = 500_000,
) -> DataFrame:
    """Add ``matches`` (the best match per item found in ``text``) and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each process holds about
    ``shard_words`` benchmark words at a time, and each extra shard costs a pass over the documents.

    All rows are preserved. Null texts, empty texts and items shorter than a shingle never match. A
    match's position is the index of its first matching word. Ties go to the earliest position, and
    duplicate items count once. Existing columns with either output name are overwritten.
    """
    flagged = docs.withColumn("matches", array().cast(MATCHES_SCHEMA))
    with ScratchDir(docs.sparkSession, "matching") as scratch:
        staged = None
        for shard_idx, shard in enumerate(
            _shard_benchmark(benchmark, rule, shard_words)
        ):
            if shard_idx:
                flagged = staged = scratch.stage(flagged, instead_of=staged)
            shard_matches = make_text_udf(
                _ShardMatcher(shard, rule), f"matches {MATCHES_SCHEMA}"
            )("text").matches
            flagged = flagged.withColumn(
                "matches", sort_array(concat("matches", shard_matches))
            )
        if staged is not None:
            flagged = materialize(flagged, "matched")
    return flagged.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input columns."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        with_benchmark_matches(packed, benchmark, rule)
        .filter("not contaminated")
        .select("row.*")
    )


def _shard_benchmark(
    benchmark: DataFrame, rule: MatchConfig, shard_words: int
) -> Iterator[pa.Table]:
    """Yield shards with each item's words and the item count per distinct shingle, in hash order."""

    def tokenize(texts: pa.Array) -> ColumnArrays:
        words = hash_normalized_words(texts)
        return {
            "words": to_list_array(words),
            "shingles": to_list_array(shingles(words, rule.width)),
        }

    tokenized = make_text_udf(tokenize, "words array<long>, shingles array<long>")(
        "text"
    )
    items = with_struct_fields(
        benchmark.select("item_id", "text").distinct(), tokenized
    ).drop("text")
    with ScratchDir(benchmark.sparkSession, "benchmark") as scratch:
        items = scratch.stage(items.withColumn("item", monotonically_increasing_id()))
        item_shingles = items.select(
            "item", explode(array_distinct("shingles")).alias("shingle")
        )
        sorted_shingles = sort_array(collect_list(struct("shingle", "count")))
        shingle_counts = item_shingles.join(
            scratch.stage(item_shingles.groupBy("shingle").count()), "shingle"
        )
        frequencies = shingle_counts.groupBy("item").agg(
            sorted_shingles["count"].alias("sharing")
        )

        bucket = pmod(xxhash64("item"), lit(ITEM_BUCKETS))
        bucket_sizes = sorted(
            items.groupBy(bucket).agg(F.sum(F.size("words"))).collect()
        )
        bucket_ids, word_counts = np.array(bucket_sizes, np.int64).reshape(-1, 2).T
        for chunk in chunk_by_size(word_counts, shard_words):
            shard_items = items.filter(
                bucket.between(*bucket_ids[chunk][[0, -1]].tolist())
            )
            yield shard_items.join(frequencies, "item").select(
                "item_id", "words", "sharing"
            ).toArrow()


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


class _WindowIndex(NamedTuple):
    """Hamming index over item windows of one size, with each window's source item and offset."""

    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class _ShardMatcher:
    """Matches texts against one shard. The index is larger, so it is built lazily in the task."""

    def __init__(self, shard: pa.Table, rule: MatchConfig):
        self.shard, self.rule = shard, rule
        self.items: list[_BenchmarkItem] = []
        self.windows: dict[int, dict[int, _WindowIndex]] = {}

    def __call__(self, texts: pa.Array) -> ColumnArrays:
        if not self.items:
            self.items = list(_iter_shard_items(self.shard, self.rule))
            self.windows = _index_windows(self.items, self.rule)
        words = hash_normalized_words(texts)
        hashes = rolling_hashes(words.values, self.rule.width).view(np.int64)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for item_idx, rows, starts in _batch_candidates_by_item(
            self._candidates(words)
        ):
            item = self.items[item_idx]
            text_starts = words.bounds[rows]
            text_ends = words.bounds[rows + 1]
            scores, match_starts = _score_candidates(
                item, hashes, starts, text_starts, text_ends, self.rule.width
            )
            for hit in np.flatnonzero(scores >= self.rule.threshold):
                best, sort_key = best_matches[rows[hit]], (
                    -scores[hit],
                    match_starts[hit] - text_starts[hit],
                )
                best[item.item_id] = min(sort_key, best.get(item.item_id, sort_key))
        matches = [
            [
                (item_id, int(pos), -float(neg_score))
                for item_id, (neg_score, pos) in best.items()
            ]
            for best in best_matches
        ]
        return {"matches": matches}

    def _candidates(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield arrays with one column per candidate: item index, text index and aligned start."""
        word_to_row = offsets_to_row_indices(words.bounds)
        for ngram_size, windows_by_size in self.windows.items():
            features = rolling_hashes(words.values, ngram_size)
            max_size = max(windows_by_size)
            for base in range(0, len(features), WINDOWS_PER_BATCH):
                bit_counts = cumulative_bit_counts(
                    features[base : base + WINDOWS_PER_BATCH + max_size], max_size
                )
                for size, windows in windows_by_size.items():
                    fingerprints = window_fingerprints(
                        bit_counts, size - ngram_size + 1
                    )[:WINDOWS_PER_BATCH]
                    for positions, window_ids in windows.index.search(fingerprints):
                        rows = word_to_row[base + positions]
                        starts = base + positions - windows.offsets[window_ids]
                        in_bounds = base + positions + size <= words.bounds[rows + 1]
                        yield np.stack([windows.items[window_ids], rows, starts])[
                            :, in_bounds
                        ]


def _batch_candidates_by_item(
    batches: Iterator[np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Deduplicate candidates and yield them in small single-item batches."""
    for candidates in batches:
        while (
            candidates.shape[1] < CANDIDATES_PER_BATCH
            and (next_batch := next(batches, None)) is not None
        ):
            candidates = np.hstack([candidates, next_batch])
        candidates = candidates[:, np.lexsort(candidates[::-1])]
        item_indices, rows, starts = candidates[:, find_run_offsets(*candidates)[:-1]]
        offsets = find_run_offsets(item_indices, np.arange(len(item_indices)) // 256)
        for low, high in zip(offsets, offsets[1:]):
            yield item_indices[low], rows[low:high], starts[low:high]


def _iter_shard_items(shard: pa.Table, rule: MatchConfig) -> Iterator[_BenchmarkItem]:
    words, frequencies = (
        np.split(values, offsets[1:-1])
        for values, offsets in (
            from_list_array(shard["words"]),
            from_list_array(shard["sharing"]),
        )
    )
    for item_id, item_words, counts in zip(
        shard["item_id"].to_pylist(), words, frequencies
    ):
        hashes = np.unique(rolling_hashes(item_words, rule.width).view(np.int64))
        weights = 1 / counts
        yield _BenchmarkItem(item_id, item_words, hashes, weights / weights.sum())


def _index_windows(
    items: list[_BenchmarkItem], rule: MatchConfig
) -> dict[int, dict[int, _WindowIndex]]:
    """Build indexes over the items' windows, keyed by n-gram size and then by window size."""
    grouped = defaultdict(list)
    for item_idx, item in enumerate(items):
        for size in {
            _window_size(len(item.words)),
            _window_size(_min_match_length(item, rule)),
        }:
            ngram_size = 1 if size <= MAX_UNIGRAM_WORDS else 2
            bit_counts = cumulative_bit_counts(
                rolling_hashes(item.words, ngram_size), size
            )
            simhashes = window_fingerprints(bit_counts, size - ngram_size + 1)
            grouped[ngram_size, size].append(
                (
                    simhashes,
                    np.full(len(simhashes), item_idx),
                    np.arange(len(simhashes)),
                )
            )
    windows = defaultdict(dict)
    for (ngram_size, size), entries in grouped.items():
        fingerprints, item_indices, offsets = map(np.concatenate, zip(*entries))
        windows[ngram_size][size] = _WindowIndex(
            HammingIndex(fingerprints, rule.radius), item_indices, offsets
        )
    return windows


def _window_size(num_words: int) -> int:
    """Return the largest window size that does not exceed ``num_words``."""
    size = 1
    while (next_size := max(size + 1, int(size * WINDOW_SIZE_RATIO))) <= num_words:
        size = next_size
    return size


def _min_match_length(item: _BenchmarkItem, rule: MatchConfig) -> int:
    """Return a lower bound on the number of words a quotation needs to meet the threshold."""
    hashes = rolling_hashes(item.words, rule.width).view(np.int64)
    cum_weights = np.cumsum(
        np.append(0, item.weights[np.searchsorted(item.shingles, hashes)])
    )
    ends = np.searchsorted(cum_weights, cum_weights + rule.threshold - 1e-9)
    return (
        int((ends - np.arange(len(cum_weights)))[ends < len(cum_weights)].min())
        + rule.width
        - 1
    )


def _score_candidates(
    item: _BenchmarkItem,
    hashes: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similarity to ``item`` and the first match position for each span in ``starts``.

    Spans are clipped to ``[text_starts, text_ends)`` so that they never cross into another text.
    """
    margin = math.ceil(MARGIN * len(item.words))
    positions = starts[:, None] + np.arange(
        -margin, len(item.words) - width + 1 + margin
    )
    span_hashes = hashes.take(positions, mode="clip")
    shingle_indices = np.minimum(
        np.searchsorted(item.shingles, span_hashes), len(item.shingles) - 1
    )
    is_match = item.shingles[shingle_indices] == span_hashes
    is_match &= (positions >= text_starts[:, None]) & (
        positions + width <= text_ends[:, None]
    )
    is_present = np.zeros((len(starts), len(item.shingles)), bool)
    is_present[np.nonzero(is_match)[0], shingle_indices[is_match]] = True
    return np.round(is_present @ item.weights, 9), starts - margin + is_match.argmax(
        axis=1
    )
