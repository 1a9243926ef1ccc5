"""Test Viterbi token counts against the SentencePiece and Hugging Face unigram encoders."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from cohortwatch.llm import jobs
from cohortwatch.llm.token_counts import LONG_WORD_CHARS, PieceCounter, count_tokens
from cohortwatch.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    pieces = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    tokenizer = Tokenizer(
        models.Unigram(pieces, processor.unk_id(), byte_fallback=True)
    )
    return lambda text: len(tokenizer.encode(processor.normalize(text or "")).ids)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialised unigram model without byte-fallback pieces."""

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(piece, score, 1) for piece, score in scores.items()
    )


def test_counts_match_reference_tokenizer_on_shared_documents(spark, library_count):
    results = records(jobs.token_counts(spark, get_data_dir("sf0.001")))
    expected = {
        row["doc_id"]: library_count(row["text"])
        for row in read_shared_rows("documents", "sf0.001")
    }
    assert {row["doc_id"]: row["n_tokens"] for row in results} == expected


def test_handles_edge_case_long_and_duplicate_rows(spark, library_count):
    texts = [*EDGE_CASE_TEXTS, prose(1, 40_000), "twice", "twice", "no id"]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    results = records(
        count_tokens(docs, Path(resolve_tokenizer_path(jobs.PIECE_MODEL)).as_uri())
    )
    assert [row["n_tokens"] for row in results] == list(map(library_count, texts))


def test_handles_long_texts_without_spaces(library_count):
    unspaced_text = "".join(prose(2, 20_000).split())
    texts = pa.array([unspaced_text, "語𠀋😀é" * 5000, f"short {'-' * 3000} words"])
    model = Path(resolve_tokenizer_path(jobs.PIECE_MODEL)).read_bytes()
    counts, scores = PieceCounter(model).count(texts)
    assert counts.tolist() == list(map(library_count, texts.to_pylist()))
    assert scores[1:].tolist() == pytest.approx(
        PieceCounter(model, long_word=10**6).count(texts[1:])[1].tolist()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_has_no_tokens(spark, texts):
    results = records(
        count_tokens(documents(spark, texts), resolve_tokenizer_path(jobs.PIECE_MODEL))
    )
    assert [(row["n_tokens"], row["score"]) for row in results] == [(0, 0.0)] * len(
        texts
    )


def test_tie_break_prefers_longest_final_piece_even_with_more_tokens():
    model = make_unigram_model(
        {"▁": -1, "a": -1, "b": -9, "c": -1, "bc": -2, "▁ab": -3}
    )
    assert SentencePieceProcessor(model_proto=model).encode("abc", out_type=str) == [
        "▁",
        "a",
        "bc",
    ]
    assert [metric[0] for metric in PieceCounter(model).count(pa.array(["abc"]))] == [
        3,
        -4.0,
    ]


@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=15,
    ),
    st.lists(st.text("ab é", max_size=25), min_size=1, max_size=6),
)
@settings(deadline=None, database=None, max_examples=200)
def test_counts_match_sentencepiece_with_ties_unknown_characters_and_cross_word_pieces(
    scores, texts
):
    model = make_unigram_model(scores)
    expected = list(
        map(len, SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1))
    )
    for long_word_chars in (0, 3, LONG_WORD_CHARS):
        assert (
            PieceCounter(model, long_word_chars).count(pa.array(texts))[0].tolist()
            == expected
        )
