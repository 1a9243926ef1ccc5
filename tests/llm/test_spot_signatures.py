"""Test spot signatures and the pruned similarity search against an all-pairs Python reference."""

import random

import pytest
import regex

from cohortwatch.llm import linking
from cohortwatch.llm.spot_signatures import (
    SpotSigs,
    compare_texts,
    fingerprints,
    group_similar_documents,
)
from cohortwatch.runtime import literal_table
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    replace_random_words,
    prose,
    records,
    with_conflicting_columns,
)

DEFAULT_STRETCH = SpotSigs().stretch
WORD_PATTERN = r"(?V1)[\p{Han}\p{Hiragana}]|[[0-9a-z\x80-\U0010ffff]--[\p{Han}\p{Hiragana}\p{P}\p{Z}]]+"


def signatures(text, spots=SpotSigs()):
    words = regex.findall(WORD_PATTERN, (text or "").translate(ASCII_LOWERCASE_TABLE))
    anchors = set(spots.anchors)
    results, content_words, segments = [], [], [[]]
    for word in reversed(words):
        if word not in anchors:
            content_words = [word, *content_words][: spots.chain * spots.distance]
        elif chain := content_words[spots.distance - 1 :: spots.distance]:
            results.append((word, *chain))
            segments.append([])
            continue
        segments[-1].append(word)
    for segment in filter(None, segments):
        if len(segment) >= spots.stretch or len(segment) == len(words):
            segment.reverse()
            results += [
                " ".join(segment[i : i + spots.chain])
                for i in range(max(len(segment) - spots.chain + 1, 1))
            ]
    return set(results)


def listing(n_words):
    """Return a synthetic newline-separated list with no anchor words."""
    return "\n".join(f"item{i}" for i in range(n_words))


def test_fingerprint_ignores_navigation_menus_and_punctuation(spark):
    article = "The quick brown fox jumped at a lazy old dog today"
    texts = [
        article,
        f"Home | News | Sport\n{article.upper()}!!\nLogin Help",
        article.replace("fox", "cat"),
        None,
        "...",
    ]
    results = records(
        fingerprints(
            with_conflicting_columns(documents(spark, texts, [0, 0, 1, 2, None]))
        )
    )
    hashes = [row["fingerprint"] for row in results]
    assert hashes[0] == hashes[1] != hashes[2] != hashes[3] == hashes[4]
    assert [len(row["signatures"]) for row in results] == [3, 3, 3, 0, 0]


def test_similar_lists_match_across_five_percent_anchor_density(spark):
    # Synthetic texts with 5 anchors in 120 words and 7 anchors in 128 words.
    sparse, dense = (
        listing(100) + "".join(f" the red{n} old{n} fox{n}" for n in range(count))
        for count in (5, 7)
    )
    pairs_df = literal_table(spark, [(0, sparse, dense)], "n long, x string, y string")
    assert compare_texts(pairs_df, ["x", "y"], ["n"]).first()["likeness"] == [
        1,
        (98 + 5) / (98 + 7),
    ]
    assert [
        row["class_id"]
        for row in records(group_similar_documents(documents(spark, [sparse, dense])))
    ] == [0, 0]


def test_passage_signatures_are_preserved_in_mixed_prose_and_lists(spark):
    article = "The quick brown fox jumped at a lazy old dog today"
    short_list = listing(8)
    long_list = listing(20)
    pairs = [
        (article, f"{listing(500)} {article}"),
        (long_list, f"{prose(1, 300)} {long_list} {prose(2, 300)}"),
        (short_list, f"{short_list} is all that we have in stock"),
        (short_list, f"This is the stock: {short_list}"),
    ]
    results = records(
        fingerprints(documents(spark, [text for pair in pairs for text in pair]))
    )
    sig_sets = [set(row["signatures"]) for row in results]
    assert [
        set() < subset < superset
        for subset, superset in zip(sig_sets[::2], sig_sets[1::2])
    ] == [True] * len(pairs)


def test_small_edits_keep_high_similarity_across_lengths_and_in_scripts_without_spaces(
    spark,
):
    texts = [f"{listing(19)} of {prose(size, size)}" for size in range(10, 30)]
    chinese = "，".join(
        "".join(chr(0x4E00 + 7 * (10 * line + i)) for i in range(10))
        for line in range(100)
    )
    pairs = [
        *((text, f"{text} more") for text in texts),
        (chinese, chinese.replace(chinese[500], "好")),
    ]
    similarity_df = compare_texts(
        literal_table(spark, pairs, "x string, y string"), ["x", "y"], ["x"]
    )
    assert min(row["likeness"][1] for row in similarity_df.collect()) > 0.7


@pytest.mark.parametrize(
    "spots",
    [SpotSigs(), SpotSigs(chain=2, distance=2, stretch=3), SpotSigs(anchors=())],
)
def test_compare_texts_returns_jaccard_similarity_of_signatures(spark, spots):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        ("the of", "the of a"),
    ]
    pairs += [
        (prose(size, size), replace_random_words(prose(size, size), 1, size // 10))
        for size in (5, 10, 40, 300, 30_000)
    ]
    lists = [listing(size) for size in (2, DEFAULT_STRETCH - 1, DEFAULT_STRETCH)]
    pairs += [
        (items, f"{prose(1, size)} of {items} to {prose(2, size)}")
        for items in lists
        for size in (0, 8, 9, 50)
    ]
    pairs_df = literal_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n long, x string, y string",
    )
    results = records(
        compare_texts(pairs_df, ["x", "y"], ["n"], spots).select(
            "carried.n", "likeness"
        ),
        "n",
    )
    sig_sets = [
        (signatures(left, spots), signatures(right, spots)) for left, right in pairs
    ]
    assert [row["likeness"] for row in results] == [
        [1, len(x & y) / len(x | y) if x | y else 1] for x, y in sig_sets
    ]


def test_pruned_search_matches_brute_force_across_length_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE", 8)
    rng, header = random.Random(1), prose(0, 30)
    originals = [
        f"{header} {prose(size, size)}"
        for size in (20, 70, 75, 170, 180, 380, 390, 1600)
    ]
    truncated = [
        text[: int(len(text) * rng.uniform(0.55, 1))]
        for text in originals
        for _ in range(16)
    ]
    variants = [
        replace_random_words(text, seed, 3) for seed, text in enumerate(truncated)
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *originals, *variants]
    results = records(
        group_similar_documents(with_conflicting_columns(documents(spark, texts)))
    )
    sig_sets = list(map(signatures, texts))
    assert [row["n_signatures"] for row in results] == list(map(len, sig_sets))
    assert [row["class_id"] for row in results] == brute_force_clusters(sig_sets, 80)
    assert len(originals) < len({row["class_id"] for row in results}) < len(variants)


def test_empty_input_returns_no_rows(spark):
    assert not records(fingerprints(documents(spark, []))) and not records(
        group_similar_documents(documents(spark, []))
    )
