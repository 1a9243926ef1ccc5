"""Test quality rule statistics against a Python reference and cutoffs against the exact binomial CDF."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from cohortwatch.llm import jobs, jobs_sql
from cohortwatch.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    binomial_cdf_expr,
    get_certified_cutoffs,
)
from cohortwatch.runtime import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_label_table,
    prose,
    records,
    read_shared_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, get_data_dir


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def exact_binomial_tail(k, n):
    return float(
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    )


def test_handles_edge_case_long_and_duplicate_rows_without_labels(spark):
    rng, ngram = random.Random(1), "a b c d e f g h "
    boundary_text = f"{ngram}i j {ngram}i " + " ".join(map(str, range(41)))
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:-3],
        "a " * 8,
        "a " * 9,
        "x\n\n \nx\nx\r\nX\n \n<#|>",
    ]
    texts += ["".join(rng.choices(["a ", "b\n"], k=60)) for _ in range(20)]
    texts += [prose(1, 20_000) * 2, prose(2, 20), prose(2, 20), prose(3, 19)]
    docs = with_conflicting_columns(
        documents(
            spark,
            texts,
            [*range(len(texts) - 3), 99, 99, None],
            langs=[None] * len(texts),
        )
    )
    results = records(
        apply_quality_rules(docs, make_label_table(spark, [(None, 1), (1, None)]))
    )
    expected = list(map(statistics, texts))
    assert [[row[name] for name in COUNT_COLUMNS] for row in results] == expected
    expected_kept = [
        n >= 20 and 100 * repeated <= 30 * n for n, *_, repeated in expected
    ]
    assert (
        [row["kept"] for row in results]
        == [not row["base_failed"] for row in results]
        == expected_kept
    )
    assert expected_kept[len(EDGE_CASE_TEXTS) :][:2] == [True, False]


def test_matches_reference_sql_and_bounds_error_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    results = jobs.quality_rule_verdicts(spark, data_dir)
    assert_matches_sql(
        results.drop("kept", "broken_rules", "cutoffs"),
        jobs_sql.RULE_STATISTICS,
        data_dir,
    )

    docs, labels = (
        jobs.read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    results = {
        row["doc_id"]: row
        for row in records(apply_quality_rules(docs, labels.where("doc_id % 2 = 0")))
    }
    held_out = [
        results[row["doc_id"]] | row
        for row in read_shared_rows("labels", "sf0.1")
        if row["doc_id"] % 2
    ]
    for quality in (0, 1):
        correct = [
            row["kept"] == quality
            for row in held_out
            if row["quality"] == quality and not row["base_failed"]
        ]
        assert sum(correct) >= 0.95 * len(correct) > 50


def test_selects_best_certified_cutoff_per_stratum(spark, as_if_huge):
    # Each group is (stratum, document count, symbols per 100 words, label). In `code`, the lowest-error cutoff
    # would reject 4% of good documents, and 200 samples are too few to certify that this rate is below 5%.
    groups = [
        ("prose", 200, 0, 1),
        ("prose", 50, 30, 0),
        ("code", 192, 0, 1),
        ("code", 8, 40, 1),
    ]
    groups += [
        ("code", 50, 30, 0),
        ("code", 9, 90, 0),
        ("rare", 50, 0, 1),
        (None, 50, 0, 1),
        (None, 5, 15, 0),
    ]
    rows = [
        (stratum, n_symbols, quality)
        for stratum, n, n_symbols, quality in groups
        for _ in range(n)
    ]
    texts = [
        " ".join(f"{i}{'#' * (i < row[1])}" for i in range(99)) + f" n{n}"
        for n, row in enumerate(rows)
    ]
    docs = documents(spark, texts, langs=[row[0] for row in rows])
    labels = make_label_table(
        spark, [(doc_id, row[2]) for doc_id, row in enumerate(rows)] * 2
    )

    cutoffs = records(get_certified_cutoffs(docs, labels), "stratum")
    assert [list(row.values())[:5] for row in cutoffs] == [
        ["code", False, 200, 0, 50],
        ["prose", False, 200, 0, 0],
        [None, True, 100, 0, 0],
    ]
    assert [row["max_symbols"] for row in cutoffs] == pytest.approx(
        [0.8, 0.2 * 2**0.5, 0.1 * 2**0.5]
    )
    assert [row["p_value"] for row in cutoffs] == pytest.approx(
        [exact_binomial_tail(0, n) for n in (200, 200, 100)]
    )
    kept_flags = [row["kept"] for row in records(apply_quality_rules(docs, labels))]
    assert kept_flags == [
        bool(quality) or (stratum, n_symbols) == ("code", 30)
        for stratum, n_symbols, quality in rows
    ]


def test_cutoffs_match_exhaustive_grid_search(spark):
    rng = random.Random(6)
    strata = rng.choices(["en", "de", "es", "fr"], [10, 5, 1, 1], k=1400)
    is_good = [rng.random() < 0.8 for _ in strata]
    n_symbols = [
        1 + 2 * int(rng.expovariate(1 / (3 if label else 15))) for label in is_good
    ]
    texts = [
        f"n{doc_id}{'#' * count} " + " ".join(map(str, range(96)))
        for doc_id, count in enumerate(n_symbols)
    ]
    docs = documents(spark, texts, langs=strata)
    labels = make_label_table(spark, enumerate(map(int, is_good)))

    pools = [stratum if stratum in ("en", "de") else "small" for stratum in strata]
    cutoffs = {}
    for pool in set(pools):
        holdout = [
            (count / 97, label)
            for count, label, doc_pool in zip(n_symbols, is_good, pools)
            if doc_pool == pool
        ]
        certified = []
        for cutoff in (0.1 * 2 ** (step / 4) for step in range(-8, 25)):
            rejected = [ratio > cutoff for ratio, label in holdout if label]
            if exact_binomial_tail(sum(rejected), len(rejected)) <= 0.05 / 3:
                certified.append(
                    (
                        sum((ratio <= cutoff) != label for ratio, label in holdout),
                        -cutoff,
                    )
                )
        cutoffs[pool] = -min(certified)[1]
    results = records(apply_quality_rules(docs, labels))
    assert [row["kept"] for row in results] == [
        count / 97 <= cutoffs[pool] for count, pool in zip(n_symbols, pools)
    ]
    assert [row["cutoffs"] for row in results] == [
        "pooled" if pool == "small" else "own" for pool in pools
    ]
    assert {
        row["cutoffs"] for row in records(apply_quality_rules(docs, labels.limit(20)))
    } == {"uncertified"}


def test_binomial_cdf_is_accurate_when_individual_terms_underflow(spark):
    cases = [(0, 1), (0, 59), (3, 200), (700, 16_000)]
    cdf_df = literal_table(spark, cases, "k long, n long").selectExpr(
        "n", f"{binomial_cdf_expr('k', 'n', 0.05)} AS tail"
    )
    assert [row["tail"] for row in records(cdf_df, "n")] == pytest.approx(
        [exact_binomial_tail(*case) for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert not records(
        apply_quality_rules(documents(spark, []), make_label_table(spark, []))
    )
