"""Test MinHash clusters against an all-pairs comparison, and the search stages in isolation."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cohortwatch.llm import graphs, jobs, jobs_sql, linking
from cohortwatch.llm.arrays import compute_overlap_sizes
from cohortwatch.llm.bitmaps import compute_overlap_bounds, build_parity_bitmaps
from cohortwatch.llm.minhash import (
    HASH_BATCH_SIZE,
    BayesianMinHash,
    drop_near_duplicates,
    near_duplicates,
)
from cohortwatch.runtime import literal_table, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    replace_random_words,
    lowered_words,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_data_dir


def shingle_set(text):
    words = lowered_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_near_duplicate_chains(n):
    """Generate texts by mutating earlier ones, so that similarities fall on both sides of any threshold."""
    rng, texts = random.Random(3), [prose(1, 140)]
    for seed in range(n):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randint(0, 3)))
    return texts


def test_job_matches_sql_reference(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, data_dir),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )


def test_multi_tile_cluster_with_edge_case_rows_matches_brute_force(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(linking, "TILE", 6)
    words = [f"w{i}" for i in range(104)]
    at_threshold = " ".join(words[:89])
    below_threshold = " ".join(words[16:])
    long_text = prose(2, 30_000)
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        *EDGE_CASE_TEXTS * 2,
        *make_near_duplicate_chains(200),
    ]
    texts += [long_text, replace_random_words(long_text, 1, 50)]
    actual = records(
        near_duplicates(
            with_conflicting_columns(documents(spark, texts)), BayesianMinHash(0.85)
        )
    )

    shingle_sets = list(map(shingle_set, texts))
    expected = brute_force_clusters(shingle_sets, 85)
    assert expected[:3] == [0, 0, 2]
    assert [list(row.values()) for row in actual] == [
        [doc_id, len(shingle_sets[doc_id]), label, doc_id == label]
        for doc_id, label in enumerate(expected)
    ]


def make_templated_pages(n, unique_word_count):
    """Generate pages with a shared 200-word template followed by words unique to each page."""
    return [
        f"{prose(4, 200)} {' '.join(f'p{page}w{i}' for i in range(unique_word_count(page)))}"
        for page in range(n)
    ]


def test_tile_rows_per_templated_page_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE", 16)
    rows_per_pass = []
    original_candidates = linking._candidates

    def spy_candidates(tiles, n_rows, method, forest):
        rows_per_pass.append(n_rows)
        return original_candidates(tiles, n_rows, method, forest)

    monkeypatch.setattr(linking, "_candidates", spy_candidates)
    # One page contains only the template. It matches the pages that add at most 34 words, which match no other page.
    texts = make_templated_pages(500, lambda page: page and 25 + page % 20)
    minhash = BayesianMinHash(0.85)
    actual = records(near_duplicates(documents(spark, texts), minhash))
    assert [row["component_id"] for row in actual] == brute_force_clusters(
        list(map(shingle_set, texts)), 85
    )
    assert sum(row["kept"] for row in actual) == 251
    assert rows_per_pass[0] < len(texts) * minhash.bands and sum(
        rows_per_pass[1:]
    ) < len(texts)


def test_fully_screened_buckets_are_not_refetched(spark, monkeypatch):
    rows_per_pass = []
    original_candidates = linking._candidates

    def spy_candidates(tiles, n_rows, method, forest):
        rows_per_pass.append(n_rows)
        return original_candidates(tiles, n_rows, method, forest)

    monkeypatch.setattr(linking, "_candidates", spy_candidates)
    # Near-duplicates of the template share buckets with pages that have no matches.
    texts = make_templated_pages(120, lambda page: 1 if page < 60 else 70)
    actual = records(near_duplicates(documents(spark, texts), BayesianMinHash(0.85)))
    assert [row["component_id"] for row in actual] == [0] * 60 + [*range(60, 120)]
    assert len(rows_per_pass) == 1


def test_finds_edge_masked_by_false_positive_candidate(spark, monkeypatch):
    original_forest = graphs.spanning_forest
    monkeypatch.setattr(
        linking,
        "spanning_forest",
        lambda n, left, right, scores: original_forest(n, left, right, -scores),
    )
    # Minimum-width bitmaps admit false positives, and the negated scores select the lowest-scoring candidates first.
    texts = make_near_duplicate_chains(150)
    minhash = BayesianMinHash(0.85)
    minhash.bitmap_bits = 1
    actual = records(near_duplicates(documents(spark, texts), minhash))
    assert [row["component_id"] for row in actual] == brute_force_clusters(
        list(map(shingle_set, texts)), 85
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    first = prose(1, 200)
    second = prose(2, 200)
    third = prose(3, 200)
    texts = [
        first,
        first,
        replace_random_words(first, 1, 1),
        first,
        second,
        third,
        third,
        None,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 5, 7, None, 7, None, None, 8, 8])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(5, first), (7, second), (8, None), (8, None), (None, third)]
    assert [(row["doc_id"], row["text"]) for row in records(deduplicated)] == expected


def test_empty_input(spark):
    assert not records(near_duplicates(documents(spark, [])))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_false_negative_rate_at_threshold_is_within_configured_limit(threshold):
    minhash = BayesianMinHash(threshold, miss=1e-4)
    banding_miss_rate = (1 - threshold**minhash.rows) ** minhash.bands
    pruning_miss_rate = sum(
        math.comb(batch * HASH_BATCH_SIZE, matches)
        * threshold**matches
        * (1 - threshold) ** (batch * HASH_BATCH_SIZE - matches)
        for batch, min_matches in enumerate(minhash.fewest_matches, 1)
        for matches in range(min_matches)
    )
    assert banding_miss_rate + pruning_miss_rate <= 1e-4


def test_screening_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    minhash = BayesianMinHash(0.85)
    original = prose(1, 400)
    shingle_sets = minhash.sets(
        pa.array(
            [
                original,
                *(
                    replace_random_words(original, seed, 6 if seed < 50 else 35)
                    for seed in range(100)
                ),
            ]
        )
    )
    is_candidate = minhash.screen(
        minhash.index(shingle_sets)[1].to_binary(),
        np.zeros(100, int),
        np.arange(1, 101),
    )
    assert is_candidate.tolist() == [True] * 50 + [False] * 50


def test_mixed_width_bitmaps_never_underestimate_overlap():
    texts = [
        replace_random_words(prose(1, size), seed, seed)
        for size in (10, 128, 140, 900)
        for seed in range(8)
    ]
    shingle_sets, (left, right) = BayesianMinHash().sets(
        pa.array(texts)
    ), np.triu_indices(len(texts))
    upper_bound, _ = compute_overlap_bounds(
        build_parity_bitmaps(shingle_sets, 8), shingle_sets.lengths, left, right
    )
    overlap, union = compute_overlap_sizes(shingle_sets, left, right)
    assert (upper_bound >= overlap).all() and (upper_bound <= 1.02 * overlap)[
        overlap > 0.8 * union
    ].all()


def test_connected_components_across_partitions(spark):
    edges = literal_table(
        spark, [(node, node + 3) for node in range(90)], "a long, b long"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = graphs.label_connected_components(edges, 90)
    actual = records(labels.rows, "node")
    assert [row["node"] for row in actual] == list(range(93))
    assert len({row["label"] for row in actual}) == 3 and all(
        row["label"] % 3 == row["node"] % 3 for row in actual
    )
