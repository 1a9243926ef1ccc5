"""Sample documents that resemble a target corpus, using importance resampling over hashed word n-grams.

The corpus and target are each aggregated into per-bucket counts, which give an array of log-likelihood ratios. A
document's weight is the sum of those ratios over its features. Adding Gumbel noise and taking the top scores
samples without replacement in proportion to the exponentiated weights (Xie et al. 2023). Weights and noise are
fixed-point integers (thousandths), so sums are exact and `radix_sort` can rank them.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs
from cohortwatch.llm.arrays import (
    WORD_CHARS,
    NEXT_WORD_PATTERN,
    WINDOW_BYTES,
    RaggedArray,
    as_byte_view,
    to_numpy_columns,
    mask_long_texts,
    split_batches,
)
from cohortwatch.llm.corpus import (
    ROW_KEY,
    TEXT_EXPR,
    wrap_rows_in_struct,
    texts,
    workspace,
)
from cohortwatch.llm.radix_sort import RadixSortConfig, add_radix_ranks
from cohortwatch.operators.skew import lookup_join
from cohortwatch.runtime import run_in_parallel, materialize_with_metrics

FIXED_POINT_SCALE = 1000
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
SHIFT_TABLE_BYTES = 48


@dataclass(frozen=True)
class Resampling:
    """Feature extraction and sampling configuration for importance resampling.

    Attributes:
        share: Fraction of eligible documents to sample. The sample size is rounded down.
        min_words: Minimum word count for eligibility. Shorter documents still count toward corpus statistics.
        longest_run: Maximum n-gram order. Features are all word n-grams up to this order, including duplicates.
        buckets: Number of hash buckets. A feature's bucket is the CRC-32 of its space-joined words modulo this.
        seed: Random seed. A document's noise depends only on the seed and its id.
        window: Approximate number of characters of a long text to process at once. Does not affect results.
    """

    share: float = 0.05
    min_words: int = 20
    longest_run: int = 3
    buckets: int = 10_000
    seed: int = 42
    sort: RadixSortConfig = RadixSortConfig()
    window: int = WINDOW_BYTES

    def __post_init__(self) -> None:
        if (
            not 0 <= self.share <= 1
            or min(self.longest_run, self.buckets, self.window) < 1
        ):
            raise ValueError(
                "Resampling needs a share from 0 to 1, and runs, buckets and a window of at least 1"
            )


def rank_by_importance(
    docs: DataFrame, target: DataFrame, config: Resampling = Resampling()
) -> DataFrame:
    """Compute each document's importance weight relative to `target`, and rank the sampled documents.

    Returns `doc_id`, `n_features`, `weight`, `score` and `rank`, which is null for unsampled documents.
    Ties are broken by ascending id. A null id sorts last and its noise depends only on the seed. Duplicate rows
    are counted separately and get consecutive ranks. A null or empty text has no features and weight 0, and an
    empty target is treated as a uniform distribution over buckets. Long texts are scored in full, with only one
    window's features in memory at a time. Other columns are ignored, and empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as materialize_result:
        return materialize_result(
            _score_and_rank(docs, target, config).drop("key"), "importance"
        )


def resample(
    docs: DataFrame, target: DataFrame, config: Resampling = Resampling()
) -> DataFrame:
    """Return the rows sampled by `rank_by_importance`, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    with workspace(docs.sparkSession) as materialize_result:
        sampled_keys = materialize_result(
            _score_and_rank(docs, target, config)
            .where("rank IS NOT NULL")
            .select("key")
            .distinct(),
            "drawn",
        )
    return lookup_join(
        wrap_rows_in_struct(docs, ROW_KEY), sampled_keys, ["key"], "left_semi"
    ).select("row.*")


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, config: Resampling = Resampling()
) -> np.ndarray:
    """Return each bucket's add-one smoothed target-to-corpus log-likelihood ratio, in thousandths rounded down."""
    counts = run_in_parallel(
        docs.sparkSession, lambda df: _count_buckets(df, config) + 1, (docs, target)
    )
    corpus_total, target_total = (float(smoothed.sum()) for smoothed in counts)
    ratios = counts[1] * corpus_total / (counts[0] * target_total)
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _count_buckets(df: DataFrame, config: Resampling) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(config.buckets, np.int64)
        for batch in split_batches(batches):
            for buckets_by_order in _extract_ngram_features(batch["text"], config):
                totals += sum(
                    np.bincount(buckets.values, minlength=config.buckets)
                    for buckets in buckets_by_order
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = df.selectExpr(f"{TEXT_EXPR} AS text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = to_numpy_columns(
        partial_counts.groupBy("bucket").agg(*exprs("sum(n) AS n")).toArrow(),
        "bucket",
        "n",
    )
    counts = np.zeros(config.buckets, np.int64)
    counts[buckets] = totals
    return counts


def _score_and_rank(
    docs: DataFrame, target: DataFrame, config: Resampling
) -> DataFrame:
    log_ratios = compute_bucket_log_ratios(docs, target, config)

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            n_words, n_features, weight = np.zeros((3, len(batch)), np.int64)
            for buckets_by_order in _extract_ngram_features(batch["text"], config):
                n_words += buckets_by_order[0].lengths
                n_features += sum(buckets.lengths for buckets in buckets_by_order)
                weight += sum(
                    buckets.sums(log_ratios[buckets.values])
                    for buckets in buckets_by_order
                )
            stats = {
                "eligible": n_words >= config.min_words,
                "n_features": n_features,
                "weight": weight,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"]} | stats
            )

    digest_expr = (
        f"sha2(concat('{config.seed}:', coalesce(CAST(doc_id AS STRING), '')), 256)"
    )
    uniform_expr = (
        f"(CAST(conv(left({digest_expr}, 8), 16, 10) AS BIGINT) + 0.5D) / {2**32}D"
    )
    schema = "doc_id long, key long, eligible boolean, n_features long, weight long"
    weighted_df = texts(docs, f"{ROW_KEY} AS key").mapInArrow(compute_weights, schema)
    scored_df = weighted_df.selectExpr(
        "*", f"weight + floor(-{FIXED_POINT_SCALE} * ln(-ln({uniform_expr}))) AS score"
    )
    scored_df, metrics = materialize_with_metrics(
        scored_df, "scores", eligible="count_if(eligible)"
    )

    sample_size = math.floor(Fraction(str(config.share)) * metrics["eligible"])
    ranked_df = add_radix_ranks(
        scored_df.where("eligible"), ["~score", "doc_id"], "place", config.sort
    )
    return ranked_df.unionByName(
        scored_df.where("NOT eligible"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "key",
        "n_features",
        "weight",
        "score",
        f"IF(place <= {sample_size}, place, NULL) AS rank",
    )


def _extract_ngram_features(
    column: pa.Array, config: Resampling
) -> Iterator[list[RaggedArray]]:
    """For each window, yield each text's hash buckets for the n-grams ending in it, with one array per order."""
    shift_tables = _build_shift_tables()
    for window, n_overlap_words in _iter_text_windows(column, config):
        vocabulary, words = _words(window)
        byte_lengths = np.fromiter(map(len, vocabulary), np.int64)[words.values] + 1
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.uint32)[words.values]
        suffix_checksums = np.fromiter(
            (zlib.crc32(b" " + word) for word in vocabulary), np.uint32
        )[words.values]
        table_offsets = np.minimum(byte_lengths, SHIFT_TABLE_BYTES) * 256
        positions = words.places()

        buckets_by_order = [
            RaggedArray(checksums % config.buckets, words.offsets).where(
                positions >= n_overlap_words
            )
        ]
        for n_prefix_words in range(1, config.longest_run):
            # CRC-32 is linear: an n-gram's CRC is the prefix CRC, shifted by the suffix length, XOR the suffix CRC.
            prefix_checksums = np.roll(checksums, 1)
            checksums = suffix_checksums.copy()
            for byte_index, shift_table in enumerate(shift_tables):
                checksums ^= shift_table[
                    table_offsets + (prefix_checksums >> 8 * byte_index & 255)
                ]
            for i in np.flatnonzero(byte_lengths > SHIFT_TABLE_BYTES):
                checksums[i] = zlib.crc32(
                    b" " + vocabulary[words.values[i]], prefix_checksums[i]
                )
            is_ngram_end = positions >= max(n_prefix_words, n_overlap_words)
            buckets_by_order.append(
                RaggedArray(checksums % config.buckets, words.offsets).where(
                    is_ngram_end
                )
            )
        yield buckets_by_order


def _iter_text_windows(
    column: pa.Array, config: Resampling
) -> Iterator[tuple[pa.Array, int]]:
    """Yield all short texts together, then each window of each long text with the other rows left empty.

    Each array is paired with the number of words that overlap the previous window.
    """
    short_texts, long_rows = mask_long_texts(column, config.window)
    yield short_texts, 0
    overlap = config.longest_run - 1
    boundary_pattern = re.compile(f"[{WORD_CHARS}]*+({NEXT_WORD_PATTERN * overlap})")
    for row in long_rows:
        text, start, end, n_overlap_words = column[row].as_py(), 0, 0, 0
        while end < len(text):
            boundary = boundary_pattern.match(text, end + config.window)
            next_start, end = boundary.span(1) if boundary else (len(text), len(text))
            yield pa.array(
                [text[start:end] if i == row else "" for i in range(len(column))]
            ), n_overlap_words
            start, n_overlap_words = next_start, overlap


def _words(column: pa.Array) -> tuple[list[bytes], RaggedArray]:
    """Return the vocabulary of normalized words, and each text encoded as vocabulary indices."""
    raw = as_byte_view(column)
    normalized = np.frombuffer(
        np.insert(raw.values, raw.offsets, ord(" "))
        .tobytes()
        .translate(NORMALIZATION_TABLE),
        np.uint8,
    )
    is_word_byte = normalized != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    encoded = (
        RaggedArray.of_lengths(
            normalized[is_word_byte], boundaries[1::2] - boundaries[::2]
        )
        .to_binary()
        .dictionary_encode()
    )
    offsets = np.searchsorted(
        boundaries[::2], raw.offsets + np.arange(len(raw.offsets))
    )
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), RaggedArray(
        encoded.indices.to_numpy(), offsets
    )


@cache
def _build_shift_tables() -> np.ndarray:
    """Build a shift lookup table for each of the four bytes of a CRC-32.

    Entry `256 * n + value` is that byte value's contribution to the checksum after `n` more bytes.
    """
    crc_table = np.array(
        [zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0") for value in range(256)],
        np.uint32,
    )
    shifted = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    for _ in range(SHIFT_TABLE_BYTES):
        shifted.append(crc_table[shifted[-1] & 255] ^ shifted[-1] >> 8)
    return np.hstack(shifted)
