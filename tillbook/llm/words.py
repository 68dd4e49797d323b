"""Vectorized tokenization and shingling into 64-bit hashes, avoiding per-word Python objects."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text, stored as flat ``values`` and offsets (``bounds``)."""

    values: np.ndarray
    bounds: np.ndarray


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Encode each text as newline-terminated UTF-8 bytes, treating nulls as empty strings."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    terminated = pc.binary_join_element_wise(texts, "", "\n")
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
    )


def encode_lower_utf8(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and encode them with ``encode_utf8``."""
    return encode_utf8(pc.utf8_lower(texts))


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (data != 32) & (data - np.uint8(9) > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or part of a non-ASCII character."""
    return ((data | np.uint8(32)) - np.uint8(97) < 26) | (data > 127)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in letters and digits, excluding whitespace and punctuation."""
    mask = is_letter(data) | (data - np.uint8(48) < 10)
    lead_indices = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE2) < 2))
    prefixes = data[lead_indices].astype(np.int64) << 8 | data[lead_indices + 1]
    # Exclude Latin-1 symbols (U+0080-00BF), general (U+2000-207F) and CJK (U+3000-303F) punctuation.
    widths = np.where(
        prefixes < 0xC300, 2, 3 * np.isin(prefixes, (0xE280, 0xE281, 0xE380))
    )
    mask[concat_ranges(lead_indices, widths)] = False
    return mask


def find_word_spans(word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of True values in ``word_mask``."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def hash_words(
    encoded: RaggedArray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Hash each word in 8-byte chunks."""
    padded = np.concatenate([encoded.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(encoded.values), "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
    chunks = (
        uint64_view[starts[word_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    chunks = mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_words] += np.add.reduceat(chunks, lengths_to_offsets(extra_chunks)[:-1])
    return RaggedArray(
        hashes + lengths.view(np.uint64), np.searchsorted(starts, encoded.bounds)
    )


def hash_whitespace_tokens(encoded: RaggedArray) -> RaggedArray:
    """Hash each whitespace-delimited token."""
    return hash_words(encoded, *find_word_spans(is_non_whitespace(encoded.values)))


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and hash each alphanumeric token."""
    encoded = encode_lower_utf8(texts)
    return hash_words(encoded, *find_word_spans(is_alphanumeric(encoded.values)))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive words, including those that span texts."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for i in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[i : i + num_windows]
    return mix64(combined)


def window_starts(offsets: np.ndarray, width: int) -> RaggedArray:
    """Return the start indices of all ``width``-word windows within each text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return RaggedArray(concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts))


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's ``width``-word shingle hashes, preserving order and duplicates."""
    starts = window_starts(words.bounds, width)
    return RaggedArray(
        rolling_hashes(words.values, width)[starts.values], starts.bounds
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    words, offsets = hash_whitespace_tokens(encode_lower_utf8(texts))
    pad_lengths = np.maximum(width - np.diff(offsets), 0)
    padded = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    hashes, offsets = shingles(
        RaggedArray(padded, offsets + lengths_to_offsets(pad_lengths)), width
    )
    for row_hashes in np.split(hashes, offsets[1:-1]):
        row_hashes.sort()
    run_offsets = find_run_offsets(offsets_to_row_indices(offsets), hashes)
    return RaggedArray(hashes[run_offsets[:-1]], np.searchsorted(run_offsets, offsets))


def to_list_array(hashes: RaggedArray) -> pa.ListArray:
    """Convert rows of hashes to an Arrow list array matching Spark's ``array<bigint>``."""
    return pa.ListArray.from_arrays(
        hashes.bounds.astype(np.int32), hashes.values.view(np.int64)
    )


def from_list_array(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow list array to rows of hashes; the inverse of ``to_list_array``."""
    values = pc.list_flatten(column).to_numpy().view(np.uint64)
    return RaggedArray(
        values, lengths_to_offsets(pc.list_value_length(column).to_numpy())
    )
