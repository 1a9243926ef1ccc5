"""Test word and shingle hashing against a pure-Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm.arrays import split_by_weight, hash_words, hash_shingles
from tests.llm.corpora import lowered_words

FRAGMENTS = st.sampled_from(["a", "A", "é", "É", "\0", " ", "\n", "\xa0", "b" * 15])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=30).map("".join))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes = hash_shingles(hash_words(pa.array(["skipped", *texts])[1:]), width)
    expected_shingles = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(lowered_words, texts)
    ]
    assert hashes.lengths.tolist() == list(map(len, expected_shingles))
    assert hashes.as_sets().lengths.tolist() == [
        len(set(row)) for row in expected_shingles
    ]
    all_shingles = [shingle for row in expected_shingles for shingle in row]
    assert (
        len(set(all_shingles))
        == len(set(hashes.values))
        == len(set(zip(all_shingles, hashes.values)))
    )


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
@settings(deadline=None, database=None)
def test_split_by_weight_covers_each_row_once_and_respects_limit(weights, limit):
    ranges = list(split_by_weight(np.array(weights, np.int64), limit))
    assert [row for start, end in ranges for row in range(start, end)] == list(
        range(len(weights))
    )
    assert all(sum(weights[start : end - 1]) <= limit for start, end in ranges)
