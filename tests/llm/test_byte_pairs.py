"""Test that the BPE tree encoder matches tiktoken and round-trips losslessly."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs
from cohortwatch.llm.byte_pairs import (
    TreeEncoder,
    decode_ids,
    encode_texts,
    parse_ranks,
)
from cohortwatch.llm.splitting import SPLIT_PATTERN
from cohortwatch.llm.vocabularies import resolve_tokenizer_path
from cohortwatch.runtime import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" " * 15,
    *["'s", "'ll", "the", "é", "à", "語", "42", "--", "😀"] * 2,
]


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    ranks = parse_ranks(Path(resolve_tokenizer_path(jobs.BYTE_RANKS)).read_bytes())
    return TreeEncoder(ranks), make_tiktoken_encoder(ranks)


def test_shared_documents_match_tiktoken_and_round_trip(spark, encoders):
    def build_expected_row(row):
        ids = encoders[1](row["text"])
        hashes = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        return [row["doc_id"], len(ids), *hashes]

    actual = records(jobs.byte_pair_round_trip(spark, get_data_dir("sf0.01")))
    assert [list(row.values()) for row in actual] == sorted(
        map(build_expected_row, read_shared_rows("documents"))
    )


def test_edge_case_long_and_duplicate_rows_round_trip(spark, encoders):
    long_word = "".join(random.Random(1).choices("etaoinsh", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        long_word,
        " " + "-" * 5001,
        "<|endoftext|>",
        "twice",
        "twice",
        "no id",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    encoded_df = encode_texts(docs, resolve_tokenizer_path(jobs.BYTE_RANKS))
    assert [row["ids"] for row in records(encoded_df)] == [
        encoders[1](text or "") for text in texts
    ]
    decoded_rows = records(
        decode_ids(encoded_df, resolve_tokenizer_path(jobs.BYTE_RANKS))
    )
    assert [row["decoded"].decode() for row in decoded_rows] == [
        text or "" for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(encoders):
    # A contraction stays intact after a letter or digit; after anything else its apostrophe is split off.
    code_points = [*range(0xD800), *range(0xE000, 0x34000), 0xE0001, 0x10FFFF]
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[start::50])
        for start in range(50)
    ]
    assert encoders[0].encode(pa.array(texts)).to_pylist() == list(
        map(encoders[1], texts)
    )


def test_empty_input_returns_empty_output(spark):
    encoded_df = encode_texts(
        documents(spark, []), resolve_tokenizer_path(jobs.BYTE_RANKS), decode=True
    )
    assert encoded_df.columns == ["doc_id", "ids", "decoded"] and not records(
        encoded_df
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, encoders):
    ids_df = literal_table(
        spark,
        [(0, None), (1, [-1, *encoders[1]("hi"), None, 10**6])],
        "doc_id long, ids array<int>",
    )
    decoded_rows = records(decode_ids(ids_df, resolve_tokenizer_path(jobs.BYTE_RANKS)))
    assert [row["decoded"].decode() for row in decoded_rows] == ["", "�hi��"]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_whitespace_and_token_boundaries_match_tiktoken(encoders, texts):
    assert encoders[0].encode(pa.array(texts)).to_pylist() == list(
        map(encoders[1], texts)
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=150), min_size=1, max_size=5),
)
@settings(deadline=None, database=None, max_examples=200)
def test_matches_tiktoken_when_boundary_merges_affect_distant_tokens(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    texts = [*texts, *tokens, "b" + "ab" * 70, "b" + "a" * 140]
    assert TreeEncoder(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")
