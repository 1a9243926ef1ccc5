"""Test the secret scanner and its conditional random field (CRF). All passwords, keys and tokens here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm.chains import TokenSequence
from cohortwatch.llm.jobs import read_table, secret_spans
from cohortwatch.llm.secret_examples import generate_synthetic_examples
from cohortwatch.llm.secret_scan import (
    SecretTagger,
    TrainingConfig,
    find_secrets,
    redact_secrets,
    train_tagger,
)
from cohortwatch.llm.secret_tokens import (
    WEIGHT_ROWS,
    decode_windowed_spans,
    tokenize,
    tokenize_in_windows,
)
from cohortwatch.runtime import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import rows, get_data_dir

EXAMPLE_SCHEMA = "text string, path string, spans array<struct<start int, end int>>"
# Small weights produce many tied path scores.
RANDOM_WEIGHTS = np.random.default_rng(0).integers(-2, 3, (WEIGHT_ROWS, 3), np.int32)


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_spans(text: str | None) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assign_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    return sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )


def tagged(row: dict) -> set[tuple]:
    return {
        (span["start"], span["end"])
        for span in row["spans"]
        if span.get("kind", "tagged") == "tagged"
    }


@pytest.fixture(scope="module")
def tagger(spark) -> SecretTagger:
    return train_tagger(
        generate_synthetic_examples(read_table(spark, get_data_dir("sf0.01")))
    )


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_loss_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    length = 2 + seed % 7
    sequence = TokenSequence(
        rng.integers(3, 9, (2, length)), np.unique([0, seed % length, length - 1])
    )
    weights = rng.integers(-2, 3, (9, 3))

    def score_path(tags: tuple) -> int:
        return sum(
            weights[sequence.features[:, i], tag].sum() for i, tag in enumerate(tags)
        ) + sum(weights[transition] for transition in pairwise(tags))

    paths = [
        tags
        for tags in product(range(3), repeat=length)
        if not any(tags[i] for i in sequence.boundaries)
    ]
    assert tuple(sequence.viterbi(weights)) == min(
        paths, key=lambda tags: (-score_path(tags), tags[::-1])
    )

    tags = np.array(paths[-1])
    delta = rng.normal(size=weights.shape) * 1e-6
    loss, gradient = sequence.loss(weights.astype(float), tags)
    assert loss == pytest.approx(
        np.logaddexp.reduce([float(score_path(path)) for path in paths])
        - score_path(paths[-1])
    )
    assert sequence.loss(weights + delta, tags)[0] - loss == pytest.approx(
        (gradient * delta).sum(), abs=1e-10
    )


@settings(max_examples=300, deadline=None)
@given(st.text('aZ7é😀  \n\0-_!="(', min_size=40, max_size=300), st.integers(1, 40))
def test_windowing_preserves_features_and_spans(text, window_size):
    all_tokens = tokenize(pa.array([text]), np.array([5]))
    windows = list(tokenize_in_windows(text, 5, window_size))
    assert np.array_equal(
        np.hstack([tokens.chain.features for tokens in windows]),
        all_tokens.chain.features,
    )
    assert np.array_equal(
        decode_windowed_spans(windows, RANDOM_WEIGHTS),
        all_tokens.spans_of(all_tokens.chain.viterbi(RANDOM_WEIGHTS))[1:],
    )


def test_peak_tagging_memory_is_a_small_multiple_of_text_size():
    text = "an ordinary sentence, repeated throughout " * 50_000
    zero_weights = np.zeros_like(RANDOM_WEIGHTS)
    tracemalloc.start()
    decode_windowed_spans(tokenize_in_windows(text, 0, 1 << 14), zero_weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * len(text)


def test_job_preserves_rule_based_spans_and_does_not_tag_clean_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in read_shared_rows("documents")}
    results = records(secret_spans(spark, get_data_dir("sf0.01")))
    assert [row["doc_id"] for row in results] == sorted(texts)
    for row in results:
        spans = reference_secret_spans(texts[row["doc_id"]])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("tagged")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (row["n_tagged"] > 0) == bool(
            re.search("(?i)[0-9a-f]{40}", texts[row["doc_id"]])
        )


def test_exact_match_precision_and_recall_on_held_out_spans(spark, tagger):
    held_out_docs = documents(spark, [prose(seed, 80) for seed in range(200)])
    examples = (
        generate_synthetic_examples(held_out_docs, 600, seed=9).toArrow().to_pylist()
    )
    file_rows = [
        (doc_id, row["text"], row["path"]) for doc_id, row in enumerate(examples)
    ]
    files_df = literal_table(spark, file_rows, "doc_id long, text string, file string")
    results = records(find_secrets(files_df, tagger, "file"))
    true_positives = sum(
        len(tagged(actual) & tagged(expected))
        for actual, expected in zip(results, examples)
    )
    assert true_positives > 0.9 * sum(len(tagged(row)) for row in examples) > 300
    assert true_positives > 0.9 * sum(len(tagged(row)) for row in results)


def test_tagger_detects_secrets_missed_by_rules(spark, tagger):
    secrets = {
        "curl -H 'Authorization: Bearer {}' localhost": random_string(1, 30),
        "the admin passphrase is {} for now": random_string(2, 14),
        "SMTP_PWD={}\nSMTP_PORT=25": random_string(3, 18),
        "pushed with {} yesterday": "ghp_" + random_string(4, 36),
        "signing_key: {}": random_string(5, 32, "0123456789ABCDEF"),
        "mysql://root:{}@db:3306/shop": random_string(6, 16),
    }
    clean_texts = [
        f"commit {random_string(7, 40, '0123456789ABCDEF')}",
        "the password is required",
        "key = ${API_KEY}",
    ]
    clean_texts.append(prose(1, 500))
    texts = [
        template.format(secret) for template, secret in secrets.items()
    ] + clean_texts
    results = records(find_secrets(documents(spark, texts), tagger))
    detected = [
        [text[span["start"] : span["end"]] for span in row["spans"]]
        for text, row in zip(texts, results)
    ]
    assert detected == [[secret] for secret in secrets.values()] + [[]] * len(
        clean_texts
    )


def test_detects_secrets_after_camel_case_names_and_ignores_clean_code(spark, tagger):
    templates = [
        'mailPassword := "{}"',
        "const options = {{ refreshToken: `{}`, retries: 3 }};",
        'pool.setPassword("{}");',
        '"Server=db;Database=shop;Pwd={};"',
        "- name: CACHE_PASSWORD\n  value: {}\n- name: PORT",
    ]
    secrets = [
        (template, random_string(seed, 12 + seed))
        for template in templates
        for seed in range(20)
    ]
    clean_snippets = [
        "Usage notes\n========================\n\nSee below.",
        "flags &= Py_ALLOW_PARTIAL_INPUT | 0x0000FF00",
        "return ConnectionPoolManager._drain_idle_workers",
        'stamp = "%04d-%02d-%02d" % parts',
        "accessToken = requestContext.currentSession",
    ]
    texts = [template.format(secret) for template, secret in secrets] + clean_snippets
    results = records(find_secrets(documents(spark, texts), tagger))
    detected = [
        [text[start:end] for start, end in tagged(row)]
        for text, row in zip(texts, results)
    ]
    assert sum(
        spans == [secret] for spans, (_, secret) in zip(detected, secrets)
    ) > 0.9 * len(secrets)
    assert detected[len(secrets) :] == [[]] * len(clean_snippets)


def test_edge_case_spans_are_independent_of_partitioning(spark, tagger):
    key = random_string(8, 40, "0123456789abcdef")
    edge_cases = [
        f"😀é PassWord' : '{'x' * 12} toKen={'y' * 11} toKen={'z' * 12}",
        f"AKIA{'Q' * 13} xAKIA{'7' * 14}f",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        "secret =",
        key,
        f'{prose(2, 80_000)} é token = "{key}"',
        f"token=token={key}",
        key,
    ]
    ids = [*range(len(texts) - 2), 90, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    results = records(find_secrets(docs.coalesce(1), tagger))
    assert results == records(find_secrets(docs.repartition(len(texts)), tagger))
    for text, row in zip(texts, results, strict=True):
        assert [
            tuple(span.values()) for span in row["spans"] if span["kind"] != "tagged"
        ] == reference_secret_spans(text)
    assert tagged(results[-3]) == {(len(texts[-3]) - 41, len(texts[-3]) - 1)}


def test_redaction_preserves_other_rows_and_columns(spark, tagger):
    docs = with_conflicting_columns(
        documents(
            spark,
            [f"ñ key: {random_string(9, 24)}\nnext", None, "plain", "plain"],
            [1, 2, 3, 3],
        )
    )
    redacted = redact_secrets(docs, tagger)
    assert redacted.columns == docs.columns and rows(redacted)[1:] == rows(docs)[1:]
    assert rows(redacted.select("text", "n_chars").where("n_chars > 5")) == [
        ("ñ key: <SECRET>\nnext", 20)
    ]


def test_tagger_learns_new_contexts_and_file_types_from_custom_labels(spark, tmp_path):
    def make_example(seed: int) -> tuple:
        is_vault_file = seed % 2 == 0
        spans = [{"start": 6, "end": 15}] if is_vault_file else None
        return (
            f"clave {1000 + seed}-{random_string(seed, 4, string.digits)} fin",
            "a.vault" if is_vault_file else "a.md",
            spans,
        )

    custom_tagger = train_tagger(
        literal_table(spark, map(make_example, range(200)), EXAMPLE_SCHEMA),
        TrainingConfig(shard_bytes=1500),
    )
    custom_tagger.save(spark, str(tmp_path / "tagger"))
    docs = documents(spark, [make_example(999)[0]] * 2, sources=["x/b.VAULT", "b.md"])
    results = records(
        find_secrets(docs, SecretTagger.load(spark, str(tmp_path / "tagger")), "source")
    )
    assert list(map(tagged, results)) == [{(6, 15)}, set()]


def test_handles_empty_training_data_and_empty_input(spark):
    untrained_tagger = train_tagger(generate_synthetic_examples(documents(spark, [])))
    assert rows(find_secrets(documents(spark, []), untrained_tagger)) == []
    assert rows(
        find_secrets(
            documents(spark, [f"key: {random_string(1, 30)}"]), untrained_tagger
        )
    ) == [(0, [])]
