"""Test PII seed detection against Python regular expressions, and pattern bootstrapping on injected contexts.

All addresses, numbers, cards and keys in this file are synthetic.
"""

import random
import re
from hashlib import sha256

from cohortwatch.llm import jobs
from cohortwatch.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def seeds(text):
    matches = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def spans(row, learned):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["learned"] == learned
    ]


def test_job_matches_regex_reference(spark):
    texts = {row["doc_id"]: row["text"] for row in read_shared_rows("documents")}
    actual = records(jobs.personal_data_spans(spark, get_data_dir("sf0.01")))
    assert len(actual) == len(texts)
    for row in actual:
        expected = seeds(texts[row["doc_id"]])
        serialized = [":".join(map(str, span)) for span in expected]
        assert row["base_sha256"] == sha256(",".join(serialized).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in expected) for kind in RULES
        ]
        assert [
            span for span in row["spans"].split(",") if span in serialized
        ] == serialized
        keys = re.finditer('(?i)(?<=token = ")[0-9a-f]{40}', texts[row["doc_id"]])
        assert all(
            f"key:{key.start()}:{key.end()}" in row["spans"].split(",") for key in keys
        )
        assert (
            re.search("(?i)[0-9a-f]{16}", texts[row["doc_id"]])
            or expected
            or not row["spans"]
        )


def test_detects_seeds_in_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    parts = [
        *"@..-_+ ()\n😀é",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "256",
        "0007",
        "1.2.3.4",
        "+1 555 010",
        "0199",
        CARD_NUMBER,
    ]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=25)) for _ in range(400))]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
        "é 10.0.0.1 x@y.zz " * 3000,
        CARD_NUMBER,
        CARD_NUMBER,
        "1.1.1.1",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 3), 999, 999, None])
    )
    assert [spans(row, False) for row in records(find_personal_data(docs))] == list(
        map(seeds, texts)
    )


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(
    spark, as_if_huge
):
    texts = [
        "fax: 555-0177 today",
        *(f"hotline 555-01{n:02} or by fax: 555-01{n:02} again" for n in range(30)),
    ]
    texts += [
        f"{prose(n, 4)} hotline +1 202 555 0{n:03} {prose(-n, 4)}" for n in range(120)
    ]
    # "see" precedes identifiers of mixed kinds, so it is not a reliable pattern for any of them.
    clean_texts = [
        "see 2024-02-05 and order 555-0999",
        "version 1.2.3.400 costs 1,299.00",
        "hotline closed",
    ]
    texts += [
        *(f"see user{n}@example.com see 10.0.0.{n} see AB-{n:05}" for n in range(20)),
        *clean_texts,
    ]
    docs = documents(spark, texts)

    actual = records(find_personal_data(docs))
    assert spans(actual[0], True) == [("phone", 5, 13)]
    assert spans(actual[1], True) == [("phone", 8, 16), ("phone", 28, 36)]
    assert not any(spans(row, True) for row in actual[31:]) and not any(
        row["spans"] for row in actual[-3:]
    )
    after_one_pass = records(find_personal_data(docs, BootstrapConfig(passes=1)))
    assert [spans(row, True) for row in after_one_pass[:2]] == [[], [("phone", 8, 16)]]


def test_discovers_unseen_keys_from_examples(spark):
    keys = [sha256(bytes([n])).hexdigest()[:40] for n in range(20)]
    texts = [
        *(
            f'{prose(n, 4)} token = "{key}" {prose(-n, 4)}'
            for n, key in enumerate(keys)
        ),
        "order 5550199 is late",
    ]
    config = BootstrapConfig(passes=1, examples={"key": keys[:15], "unused": []})
    redacted = records(redact_personal_data(documents(spark, texts), config))
    assert [row["text"] for row in redacted] == [
        re.sub("[0-9a-f]{40}", "<KEY>", text) for text in texts
    ]


def test_redacts_short_alphabetic_and_multiword_identifiers(spark):
    passwords = [f"horse{letter}" for letter in "abcdefghi"]
    cases = {
        "call 550177 or call back": "call <PHONE> or call back",
        "ref AB1234, not AB12345": "ref <CUSTOMER>, not AB12345",
        f"said {passwords[0]}. open sesame! {passwords[0]}s": f"said <PASSWORD>. <PASSWORD> {passwords[0]}s",
        f"{'pass' * 20}word staple": f"{'pass' * 20}word <PASSWORD>",
        f"by{'pass' * 20}word staple": f"by{'pass' * 20}word staple",
    }
    train_texts = [
        *(f"call +1 202 555 01{n:02}" for n in range(9)),
        *(f"{'pass' * 20}word {word}" for word in passwords),
    ]
    config = BootstrapConfig(
        examples={"customer": ["AB1234"], "password": [*passwords, "open sesame!"]}
    )
    redacted = records(
        redact_personal_data(documents(spark, [*cases, *train_texts]), config)
    )
    assert [row["text"] for row in redacted[: len(cases)]] == list(cases.values())


def test_bootstrap_matches_python_reference(spark):
    rng = random.Random(2)
    config = BootstrapConfig(passes=3, confidence=0.3, doubt=1.0)
    seed_kinds = {f"u{n}@example.com": "email" for n in range(12)} | {
        f"10.0.0.{n}": "ip" for n in range(12)
    }
    values = [*seed_kinds, *map(str, range(70))]
    mentions = {
        (rng.choice("abcdefghi") + rng.choice("jklmnopq"), rng.choice(values))
        for _ in range(170)
    }
    mentions = sorted(mentions | {("tie", value) for value in values[10:14]})

    scores, accepted, pattern_counts = (
        {value: (1, kind) for value, kind in seed_kinds.items()},
        {},
        [None],
    )
    while (
        len(pattern_counts) <= config.passes
        and pattern_counts[-2:] != pattern_counts[-1:] * 2
    ):
        for context in {context for context, _ in mentions}:
            votes = [
                scores.get(value, (0, None))
                for word, value in mentions
                if word == context
            ]
            best = max(
                (
                    sum(score for score, label in votes if label == kind)
                    / (len(votes) + 1),
                    kind,
                )
                for kind in RULES
            )
            accepted |= {context: best} if best[0] >= config.confidence else {}
        for value in set(values) - seed_kinds.keys():
            scores[value] = max(
                (accepted[word] for word in accepted if (word, value) in mentions),
                default=(0, None),
            )
        pattern_counts.append(len(accepted))

    actual = records(
        find_personal_data(
            documents(spark, [" ".join(mention) for mention in mentions]), config
        )
    )
    expected = [
        [accepted[word][1]] if word in accepted and value not in seed_kinds else []
        for word, value in mentions
    ]
    assert [[kind for kind, _, _ in spans(row, True)] for row in actual] == expected
    assert pattern_counts[1] < pattern_counts[2] and accepted["tie"][1] == "ip"


def test_redaction_replaces_spans_and_leaves_other_rows_unchanged(spark):
    texts = [
        f"😀 ana@example.com, {CARD_NUMBER}\nat 10.0.0.1",
        "1.2.3.4@example.com 😀",
        "é 10.0.0.1" * 600,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        "😀 <EMAIL>, <CARD>\nat <IP>",
        "<EMAIL> 😀",
        "é <IP>" * 600,
        *EDGE_CASE_TEXTS,
    ]
    texts.append("+1 202 555 0100 4111111111111111")
    expected.append("<PHONE> <CARD>")
    redacted = redact_personal_data(with_conflicting_columns(documents(spark, texts)))
    assert records(redacted) == records(
        with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input(spark):
    assert not records(find_personal_data(documents(spark, [])))
