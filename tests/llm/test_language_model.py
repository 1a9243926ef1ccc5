"""Test the n-gram automaton's scores against the smoothing formula applied to raw counts."""

import math
from collections import Counter

import pytest

from cohortwatch.llm import jobs, jobs_sql, language_model
from cohortwatch.llm.language_model import score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lowered_words,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_data_dir


def brute_force(texts, train_texts, order, strength):
    """Return the log10 probability of each text, using a space as both the start and end token."""

    def extract_ngrams(text):
        tokens = (" ", *lowered_words(text), " ")
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    suffixes = [
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    ]
    counts = Counter(suffixes)
    context_counts = Counter(ngram[:-1] for ngram in suffixes)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (context_counts[()] + vocab_size + 1)
        prior_weight = strength * math.sqrt(context_counts[ngram[:-1]]) or 1
        return (counts[ngram] + prior_weight * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior_weight
        )

    return [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_edge_case_long_and_duplicate_rows_across_blocks(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    similar_texts = [
        replace_random_words(prose(seed % 5, 150), seed, 20) for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *similar_texts,
        prose(7, 20_000),
        "twice over",
        "twice over",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 100, 100, None]
    scored = records(
        score_texts(
            with_conflicting_columns(documents(spark, texts, ids)),
            "doc_id % 3 > 0",
            order,
            strength=2,
        )
    )

    train_texts = [text for text, doc_id in zip(texts, ids) if doc_id and doc_id % 3]
    vocab = {word for text in train_texts for word in lowered_words(text)}
    assert [row["held_out"] for row in scored] == [
        not (doc_id and doc_id % 3) for doc_id in ids
    ]
    assert [row["n_known"] for row in scored] == [
        1 + sum(map(vocab.__contains__, lowered_words(t))) for t in texts
    ]
    assert [row["base_score"] for row in scored] == pytest.approx(
        brute_force(texts, train_texts, 1, 2), rel=1e-10
    )
    assert [row["score"] for row in scored] == pytest.approx(
        brute_force(texts, train_texts, order, 2), rel=1e-10
    )


def test_relays_limit_messages_per_node_without_changing_scores(spark, monkeypatch):
    for name, value in {
        "BLOCK_BYTES": 1000,
        "NGRAMS_PER_SHARD": 100,
        "FAN_OUT": 4,
        "GROUPS_PER_TASK": 20,
    }.items():
        monkeypatch.setattr(language_model, name, value)
    messages = []
    original_answered = language_model._answered

    def spy_answered(requests, route, level):
        replies, distinct = original_answered(requests, route, level)
        messages.append(replies.select("sender", "node").collect())
        return replies, distinct

    monkeypatch.setattr(language_model, "_answered", spy_answered)
    texts = [
        None,
        *(replace_random_words(prose(seed % 5, 100), seed, 20) for seed in range(60)),
    ]
    scored = records(score_texts(documents(spark, texts), order=2, strength=2))
    assert [row["score"] for row in scored] == pytest.approx(
        brute_force(texts, texts, 2, 2), rel=1e-10
    )
    assert len(messages) == 2 * 3
    for senders, nodes in (zip(*level_messages) for level_messages in messages):
        assert (
            max(Counter(senders).values()) <= 4 and max(Counter(nodes).values()) <= 12
        )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored = jobs.language_model_scores(spark, get_data_dir("sf0.01"))
    assert_matches_sql(
        scored.drop("score", "perplexity"),
        jobs_sql.UNIGRAM_SCORES,
        get_data_dir("sf0.01"),
    )
    beats_baseline = [
        row["score"] > row["base_score"] for row in records(scored) if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline) > 100


@pytest.mark.parametrize("texts", [[], ["never seen", None]])
def test_empty_training_set(spark, texts):
    scored = records(score_texts(documents(spark, texts), "false", order=2))
    assert [(row["train_tokens"], row["n_known"], row["score"]) for row in scored] == [
        (0, 0, 0.0)
    ] * len(texts)
