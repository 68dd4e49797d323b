"""Sliding-window SimHash fingerprints and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, chunk_by_size, concat_ranges

NUM_BLOCKS = 4
BLOCK_VALUES = 1 << 16
PAIR_BATCH_SIZE = 1 << 18
CACHE_CHUNK_ROWS = 1 << 11


def cumulative_bit_counts(features: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return prefix sums over the 64-bit ``features`` for each bit position.

    The counters are just wide enough for ``max_window_size`` features and are packed into machine
    words for summing. Overflow carries into adjacent counters, but cancels out when two rows are
    subtracted.
    """
    counter_dtype = np.min_scalar_type(max_window_size)
    bits = (
        np.unpackbits(features.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    prefix_sums = np.zeros((len(features) + 1, 64), counter_dtype)
    np.cumsum(bits.view(np.uint64), axis=0, out=prefix_sums[1:].view(np.uint64))
    return prefix_sums


def window_fingerprints(prefix_sums: np.ndarray, window_size: int) -> np.ndarray:
    """Return the SimHash (per-bit majority vote) of every ``window_size`` consecutive features."""
    end_sums = prefix_sums.view(np.uint64)[window_size:]
    start_sums = prefix_sums.view(np.uint64)[:-window_size]
    fingerprints = np.empty(len(end_sums), np.uint64)
    for offset in range(0, len(end_sums), CACHE_CHUNK_ROWS):
        chunk = slice(offset, offset + CACHE_CHUNK_ROWS)
        counts = (end_sums[chunk] - start_sums[chunk]).view(prefix_sums.dtype)
        fingerprints[chunk] = np.packbits(counts > window_size // 2).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block.
    Each is indexed under all block values within that distance, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // NUM_BLOCKS
        )
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) indices within the radius. Pairs may repeat."""
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self.tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.int64)
            starts = offsets.take(keys).astype(np.int64)
            counts = offsets[1:].take(keys) - starts
            for chunk in chunk_by_size(counts, PAIR_BATCH_SIZE):
                query_idx = np.repeat(hits[chunk], counts[chunk])
                candidate_idx = postings.take(
                    concat_ranges(starts[chunk], counts[chunk])
                )
                distances = np.bitwise_count(
                    queries.take(query_idx) ^ self.fingerprints.take(candidate_idx)
                )
                matches = np.flatnonzero(distances <= self.radius)
                if len(matches):
                    yield query_idx[matches], candidate_idx[matches]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
