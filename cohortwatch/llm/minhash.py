"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Two texts become a candidate pair when their signatures share a band. The signatures are then compared
batch by batch, and the pair is pruned as soon as its posterior probability of meeting the threshold is
negligible (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
search", 2012). The remaining pairs are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs
from cohortwatch.llm.arrays import (
    RaggedArray,
    as_byte_view,
    combine_hashes,
    hash_words,
    mixed,
    hash_shingles,
)
from cohortwatch.llm.corpus import ROW_KEY, wrap_rows_in_struct, workspace
from cohortwatch.llm.linking import cluster_by_similarity
from cohortwatch.operators.skew import lookup_join

NUM_HASHES = 384
HASH_BATCH_SIZE = 32


class BayesianMinHash:
    """MinHash signatures, LSH bands and pruning bounds for a similarity threshold.

    The false negative rate for a pair at the threshold is at most `miss`, split evenly between banding
    and pruning. It is far lower for more similar pairs, and verification rules out false positives.
    """

    bitmap_bits = 8

    def __init__(
        self, threshold: float = 0.8, shingle_words: int = 5, miss: float = 1e-6
    ):
        if not (0 < threshold < 1 and 0 < miss < 1 and shingle_words >= 1):
            raise ValueError(
                "threshold and miss must lie between 0 and 1, and a shingle needs a word"
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.rows, self.bands = _choose_band_params(threshold, miss / 2)
        miss_per_batch = miss / 2 / (NUM_HASHES // HASH_BATCH_SIZE)
        self.fewest_matches = [
            _min_required_matches(n_hashes, threshold, miss_per_batch)
            for n_hashes in range(HASH_BATCH_SIZE, NUM_HASHES + 1, HASH_BATCH_SIZE)
        ]

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return hash_shingles(hash_words(texts), self.shingle_words).as_sets()

    def index(self, sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each set's band hashes and signature (one byte per hash function)."""
        non_empty = sets.lengths > 0
        elements = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        multipliers = (
            mixed(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )

        bands = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            bands = combine_hashes(
                bands, min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        signatures = mixed(min_hashes.astype(np.uint64)).astype(np.uint8).ravel()
        return RaggedArray.of_lengths(
            bands.ravel(), non_empty * self.bands
        ), RaggedArray.of_lengths(signatures, non_empty * NUM_HASHES)

    def screen(
        self, sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that pass the pruning bound after every signature batch."""
        batches = as_byte_view(sketches).values.reshape(
            len(sketches), -1, HASH_BATCH_SIZE
        )
        active_pairs = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.fewest_matches):
            is_equal = (
                batches[left[active_pairs], batch_index]
                == batches[right[active_pairs], batch_index]
            )
            matches = matches + np.bitwise_count(is_equal.view(np.uint64)).sum(
                axis=1, dtype=np.int64
            )
            active_pairs = active_pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return np.bincount(active_pairs, minlength=len(left)) > 0


def _choose_band_params(threshold: float, miss: float) -> tuple[int, int]:
    """Return `(rows, bands)` for the longest bands with a false negative rate of at most `miss` at the threshold."""
    for rows_per_band in range(16, 0, -1):
        n_bands = math.ceil(math.log(miss) / math.log1p(-(threshold**rows_per_band)))
        if rows_per_band * n_bands <= NUM_HASHES:
            return rows_per_band, n_bands
    raise ValueError(
        f"{NUM_HASHES} hashes cannot find a similarity of {threshold} so surely"
    )


def _min_required_matches(n_hashes: int, threshold: float, miss: float) -> int:
    """Return the minimum number of matches among `n_hashes` hashes that a pair needs to avoid pruning.

    Under a uniform prior, m matches give the posterior Beta(m + 1, n_hashes - m + 1), whose mass above
    the threshold is P(Binomial(n_hashes + 1, threshold) <= m). Pruning when that mass is below
    `miss * (1 - threshold)` drops a pair at the threshold with probability below `miss`.
    """
    trials = n_hashes + 1
    probabilities = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials + 1)
    )
    return next(
        m
        for m, posterior in enumerate(accumulate(probabilities))
        if posterior >= miss * (1 - threshold)
    )


def near_duplicates(
    docs: DataFrame, method: BayesianMinHash | None = None
) -> DataFrame:
    """Cluster documents whose shingle sets are similar, directly or transitively.

    A document's shingles are its distinct word n-grams, with A-Z lowercased; a text shorter than one
    n-gram yields a single shingle. Null texts and texts without words never match.

    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept` (whether the row has
    that id). Each row is clustered by its own text, even if its id is duplicated. `component_id` is null
    only if all ids in the cluster are null. Other columns are ignored, and empty input gives empty output.
    Sketching or verifying a text takes about 20 times its size in memory.
    """
    with workspace(docs.sparkSession) as persist_result:
        clusters = cluster_by_similarity(docs, method or BayesianMinHash()).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "class_id AS component_id",
            "doc_id <=> class_id AS kept",
        )
        return persist_result(clusters, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, method: BayesianMinHash | None = None
) -> DataFrame:
    """Deduplicate each `near_duplicates` cluster to exactly one row with its smallest id.

    Texts without words are always kept. All columns are preserved regardless of name. Empty input gives empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        by_key = (
            cluster_by_similarity(docs, method or BayesianMinHash())
            .where("size > 0")
            .groupBy("key")
        )
        by_key = by_key.agg(*exprs("bool_or(leads) AS leads", "count(*) AS repeats"))
        duplicate_keys = persist_result(
            by_key.where("NOT leads OR repeats > 1").select("key", "leads"),
            "surplus-rows",
        )

    keyed_docs = wrap_rows_in_struct(docs, ROW_KEY)
    duplicate_representatives = duplicate_keys.where("leads").select("key")
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    if not duplicate_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(
                keyed_docs, duplicate_representatives, ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
