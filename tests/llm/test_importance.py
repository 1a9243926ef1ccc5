"""Test importance resampling and radix sort against pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cohortwatch.llm.importance import Resampling, rank_by_importance, resample
from cohortwatch.llm.jobs import importance_sample
from cohortwatch.llm.radix_sort import RadixSortConfig, add_radix_ranks
from cohortwatch.runtime import literal_table
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import rows, get_data_dir


def brute_force(docs: list[tuple], targets: list, percent: int) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            " ".join(words[start : start + n])
            for n in (1, 2, 3)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % 10000 for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    totals = corpus_counts.total() + 10000, target_counts.total() + 10000
    ratios = {
        bucket: (target_counts[bucket] + 1) * totals[0] / ((n + 1) * totals[1])
        for bucket, n in corpus_counts.items()
    }
    scored = []
    for doc_id, text in docs:
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(hash_ngrams(text)), weight, score, None])
    eligible = [
        row for row, (_, text) in zip(scored, docs) if len(tokenize(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sorted(
        map(tuple, scored), key=lambda row: [(value is None, value) for value in row]
    )


def test_job_matches_brute_force(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_shared_rows("documents")]
    targets = [row["text"] for row in read_shared_rows("benchmark")]
    assert rows(importance_sample(spark, get_data_dir("sf0.01"))) == brute_force(
        docs, targets, 5
    )


def test_edge_case_rows_match_brute_force(spark, as_if_huge):
    long_words = " ".join("É" * (size % 2) + "w" * size for size in range(40, 56))
    texts = [
        *EDGE_CASE_TEXTS,
        long_words,
        prose(0, 60_000),
        *(prose(seed, 15 + seed) for seed in range(12)),
        *[prose(1, 30)] * 4,
    ]
    ids = [*range(len(texts) - 4), 70, 70, None, -3]
    targets = [prose(5, 20), None, long_words]
    docs = with_conflicting_columns(documents(spark, texts, ids)).repartition(3)
    target_docs = documents(spark, targets)
    ranked = rank_by_importance(
        docs.selectExpr("*", "1 AS rank"), target_docs, Resampling(share=1.0)
    )
    assert rows(ranked) == brute_force(list(zip(ids, texts)), targets, 100)


def test_window_size_does_not_affect_weights(spark):
    rng = random.Random(2)
    texts = [
        " " * 50,
        "x" * 50,
        *("".join(rng.choices("aB7é😀  ,\n", k=size)) for size in range(0, 400, 7)),
    ]
    ranked = rank_by_importance(
        documents(spark, texts),
        documents(spark, texts[-3:]),
        Resampling(share=1.0, window=9),
    )
    assert rows(ranked) == brute_force(list(enumerate(texts)), texts[-3:], 100)


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    recipes = [
        f"stir {n} eggs into the flour and bake the dough until it is golden " * 3
        for n in range(5)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*(prose(seed, 40) for seed in range(45)), *recipes])
    )
    sampled = resample(docs, documents(spark, recipes * 50), Resampling(share=0.1))
    assert sampled.columns == docs.columns and [row[0] for row in rows(sampled)] == [
        45,
        46,
        47,
        48,
        49,
    ]


def test_empty_inputs(spark):
    empty_df = documents(spark, [])
    texts = [prose(seed, 30) for seed in range(20)]
    assert rows(rank_by_importance(empty_df, empty_df)) == []
    assert rows(rank_by_importance(documents(spark, texts), empty_df)) == brute_force(
        list(enumerate(texts)), [], 5
    )


def test_radix_ranks_match_stable_sort(spark, as_if_huge):
    rng = random.Random(3)
    edge_values = [None, -(2**63), 2**63 - 1, -1, 0, 0, 0, 2**32, rng.getrandbits(62)]
    data = [
        (i, rng.choice([7, 7, -300, None, rng.randrange(900)]), rng.choice(edge_values))
        for i in range(600)
    ]
    unsorted = literal_table(spark, data, "position long, digit int, block long")
    ranked = add_radix_ranks(
        unsorted,
        ["~digit", "block"],
        "row",
        RadixSortConfig(digit_bits=16, block_rows=16),
    )
    expected = sorted(
        data,
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or 0),
    )
    assert rows(ranked) == sorted(
        (*row, rank) for rank, row in enumerate(expected, start=1)
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        Resampling(share=5)
    with pytest.raises(ValueError):
        RadixSortConfig(digit_bits=40)
