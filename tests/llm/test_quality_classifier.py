"""Test the quality classifier's held-out accuracy and the effect of site priors on ambiguous texts."""

import random

import pytest

from cohortwatch.llm.jobs import read_table
from cohortwatch.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    filter_by_quality,
)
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
from tests.support import get_data_dir

CLASS_VOCABULARIES = [
    "cheap pills bonus prize offer click",
    "river stone light field music bread",
]


def make_corrupted_text(seed):
    """Generate deliberately corrupted prose by appending symbols to every word."""
    return " ".join(f"{word}$$$" for word in split_words(prose(seed, 60)))


def test_accuracy_on_held_out_labels(spark):
    docs, labels = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions = records(
        classify_quality(
            docs, labels.where("doc_id % 2 = 0"), QualityModel(sample_rows=600)
        )
    )
    kept_by_id = {row["doc_id"]: row["kept"] for row in predictions}
    held_out = [row for row in read_shared_rows("labels", "sf0.1") if row["doc_id"] % 2]
    for quality, min_recall in ((1, 0.995), (0, 0.97)):
        is_correct = [
            kept_by_id[row["doc_id"]] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_site_priors_shift_posteriors_and_sparse_sites_shrink_toward_parents(spark):
    sections = [
        "good.example/news",
        "both.example/news",
        "both.example/new",
        "both.example/ads",
        "bad.example/ads",
    ]
    urls = [*sections, "unseen.example/x"]
    texts = ["A doubtful text."] * len(urls)
    for section in (*sections[:2], *sections[3:]):
        urls += [section] * 40
        texts += [
            prose(seed, 60) if "news" in section else make_corrupted_text(seed)
            for seed in range(len(texts), len(urls))
        ]
    docs = documents(spark, texts, sources=urls).selectExpr(
        "doc_id", "text", "'https://' || source || '/1' AS url"
    )
    labels = make_label_table(
        spark,
        [(doc_id, int("news" in urls[doc_id])) for doc_id in range(6, len(urls), 3)],
    )
    predictions = records(classify_quality(docs, labels, QualityModel.for_urls()))[:6]

    assert len({row["text_probability"] for row in predictions}) == 1
    posteriors = [row["posterior"] for row in predictions[:5]]
    assert posteriors == sorted(set(posteriors), reverse=True)
    assert [row["path_rate"] for row in predictions] == pytest.approx(
        [1, 1, 0.5, 0, 0, 0.5], abs=0.06
    )
    assert predictions[2]["path_rate"] == pytest.approx(predictions[2]["host_rate"])


def make_class_text(seed, label):
    """Generate prose mixed with words from the label's vocabulary. Both vocabularies have similar text statistics."""
    words = split_words(prose(seed, 50)) + random.Random(seed).choices(
        CLASS_VOCABULARIES[label].split(), k=8
    )
    return " ".join(random.Random(-seed).sample(words, len(words)))


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    docs = documents(spark, [make_class_text(seed, seed % 2) for seed in range(400)])
    predictions = records(
        classify_quality(
            docs, make_label_table(spark, [(seed, seed % 2) for seed in range(200)])
        )
    )
    assert sum(row["kept"] == row["doc_id"] % 2 for row in predictions[200:]) >= 195


def test_rates_and_posteriors_match_python_reference(spark):
    rng = random.Random(4)
    sites = [(rng.choice("abcdef"), rng.choice("xyz")) for _ in range(400)]
    labels = [
        rng.random() < 0.1 + 0.1 * "abcdef".index(host) + 0.3 * (path == "x")
        for host, path in sites
    ]
    docs = documents(
        spark,
        [make_class_text(*args) for args in enumerate(labels)],
        None,
        *zip(*sites),
    )
    predictions = records(
        classify_quality(
            docs, make_label_table(spark, enumerate(map(int, labels[:60])))
        )
    )
    probs = [row["text_probability"] for row in predictions]

    def aggregate_by_site(depth):
        probs_by_site = {}
        for site, prob in zip(sites, probs):
            probs_by_site.setdefault(site[:depth], []).append(prob)
        return {
            site: (sum(site_probs), len(site_probs))
            for site, site_probs in probs_by_site.items()
        }

    def estimate_prior_weight(totals, parent_rate):
        variances = {
            site: parent_rate(site) * (1 - parent_rate(site)) for site in totals
        }
        excess = sum(
            (total - n * parent_rate(site)) ** 2 / n - variances[site]
            for site, (total, n) in totals.items()
        )
        return (
            sum((n - 1) * variances[site] for site, (_, n) in totals.items()) / excess
            - 1
        )

    def shrink_rate(site_totals, prior, weight, excluded=None):
        return (site_totals[0] - (excluded or 0) + weight * prior) / (
            site_totals[1] - (excluded is not None) + weight
        )

    hosts = aggregate_by_site(1)
    paths = aggregate_by_site(2)
    global_rate = (sum(probs) + 1) / (len(probs) + 2)
    host_weight = estimate_prior_weight(hosts, lambda site: global_rate)
    path_weight = estimate_prior_weight(
        paths, lambda site: shrink_rate(hosts[site[:1]], global_rate, host_weight)
    )
    assert min(host_weight, path_weight) > 2
    for row, site, prob in zip(predictions, sites, probs):
        rate = shrink_rate(
            paths[site],
            shrink_rate(hosts[site[:1]], global_rate, host_weight, prob),
            path_weight,
            prob,
        )
        odds = (
            prob
            / (1 - prob)
            * rate
            / (1 - rate)
            * labels[:60].count(False)
            / labels[:60].count(True)
        )
        assert (row["path_rate"], row["posterior"]) == pytest.approx(
            (rate, odds / (1 + odds))
        )


def test_filter_handles_edge_case_long_and_duplicate_rows(spark, as_if_huge):
    texts = [
        *(
            make_corrupted_text(seed) if seed % 2 else prose(seed, 60)
            for seed in range(60)
        ),
        None,
        " ",
        prose(1, 5000),
    ]
    texts += [
        prose(2, 50),
        prose(2, 50),
        make_corrupted_text(3),
        prose(4, 50),
        make_corrupted_text(5),
    ]
    ids = [*range(63), 99, 99, 99, None, None]
    docs = with_conflicting_columns(
        documents(
            spark, texts, ids, sources=[None, None, "a", "a"] * 17, langs=[None] * 68
        )
    )
    labels = make_label_table(
        spark,
        [
            *((n, 1 - n % 2) for n in range(40)),
            (0, 1),
            (0, 0),
            (41, None),
            (None, 1),
            (777, 0),
        ],
    )
    expected = [
        row
        for row in records(docs)
        if split_words(row["text"]) and "$" not in row["text"]
    ]
    assert records(filter_by_quality(docs, labels)) == expected


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_texts_with_words_when_labels_are_empty(spark, texts):
    predictions = records(
        classify_quality(documents(spark, texts), make_label_table(spark, []))
    )
    assert [row["kept"] for row in predictions] == [
        bool(split_words(text)) for text in texts
    ]
