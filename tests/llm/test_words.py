"""Test word hashing against a pure-Python tokenizer, and the batching helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.arrays import chunk_by_size
from tillbook.llm.batches import rebatch_by_group
from tillbook.llm.words import (
    hash_normalized_words,
    hash_whitespace_tokens,
    to_list_array,
    encode_utf8,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "abcdefgh", "é", "\U0001f381", "\0", " ", "\n", "\x0b", "\xa0"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = to_list_array(
        hash_whitespace_tokens(encode_utf8(pa.array(texts, pa.string())))
    ).to_pylist()
    words = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = set(zip(sum(hashes, []), sum(words, [])))
    assert len(pairs) == len(set(sum(hashes, []))) == len(set(sum(words, [])))


def test_normalized_word_hashes_ignore_case_and_punctuation():
    texts = ["é one two 3", "¿É?  “One”—TWO,\n3。"]
    first, second = to_list_array(hash_normalized_words(pa.array(texts))).to_pylist()
    assert first == second and len(first) == 4


def test_chunks_cover_every_row_once():
    sizes = np.array([0, 3, 50, 0, 2, 2, 9, 0])
    chunks = list(chunk_by_size(sizes, 5))
    assert [row for chunk in chunks for row in range(8)[chunk]] == list(range(8))
    assert all(sizes[chunk].sum() - sizes[chunk].max() < 5 for chunk in chunks)
    assert list(chunk_by_size(sizes[:0], 5)) == []


def test_groups_are_not_split_between_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4])]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert actual == [[1, 1, 1], [2, 2, 3], [4]]
