"""Document fingerprinting and near-duplicate detection with spot signatures.

A spot signature is a stop word, the anchor, with a chain of the content words that follow it.
Anchors are frequent in prose and rare in menus and banners, so the signatures capture a page's prose
(Theobald, Siddharth and Paepcke, "SpotSigs", 2008). Tables, lists and unsupported languages have long
segments without an anchor; these contribute word shingles in addition to the spot signatures.

The all-pairs similarity search partitions sets by size and indexes only their rarest signatures
(prefix filtering). A pair is dropped as soon as an upper bound on its Jaccard similarity is below
the threshold. All of this pruning is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from cohortwatch.functions.sql import quoted
from cohortwatch.llm.arrays import (
    RaggedArray,
    combine_hashes,
    factorize_texts,
    hash_words,
    to_numpy_columns,
    compute_overlap_sizes,
    hash_shingles,
    split_batches,
)
from cohortwatch.llm.corpus import texts, workspace
from cohortwatch.llm.linking import cluster_by_similarity
from cohortwatch.runtime import materialize

# Articles, auxiliaries and other stop words in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be been by can do for from had has have in is it of on that the this to was were will with
    als auf das dem den der des die ein eine einen für hat im ist mit nicht sich sind und von war wird zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las los no para por se su una y
    """.split())
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Matches a character from a script written without spaces, or a non-ASCII space or punctuation mark.
UNICODE_SPLIT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[^\x00-\x7F\PP]|[^\x00-\x7F\PZ]"

# Only the most frequent signatures are ranked; the rest are treated as equally rare. This affects only performance.
MAX_RANKED_SIGNATURES = 250_000
COUNTING_BYTES = 32 << 20


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that combines each anchor with the next `chain` content words, at a stride of `distance`.

    Spaces, punctuation and ASCII symbols separate words, and A-Z are lowercased. In scripts without spaces, each
    character is a word. A chain may be truncated at the end of the text, and an anchor with an empty chain is
    treated as a regular word.

    Every spot signature is kept. A segment without an anchor adds its shingles of `chain` words, unless it is next
    to an anchor and has fewer than `stretch` words, like a menu beside prose. This rule does not depend on the rest
    of the text, and every text with at least one word has a signature.
    """

    anchors: Sequence[str] = ANCHORS
    chain: int = 3
    distance: int = 1
    stretch: int = 8

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct signatures as sorted hashes."""
        words = hash_words(
            pc.replace_substring_regex(texts, UNICODE_SPLIT_PATTERN, r" \1 "),
            SEPARATORS,
        )
        spot_signatures, is_spot = self._spots(words)
        shingles = self._runs(words, is_spot)
        signatures = np.insert(
            spot_signatures.values,
            shingles.spread(spot_signatures.offsets[1:]),
            shingles.values,
        )
        return RaggedArray(
            signatures, spot_signatures.offsets + shingles.offsets
        ).as_sets()

    def _spots(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's spot signatures and a mask of the words that start one."""
        anchor_hashes = np.unique(
            hash_words(pa.array(self.anchors, pa.string()), SEPARATORS).values
        )
        is_anchor = _ranks(
            words.values, anchor_hashes, np.ones(len(anchor_hashes), bool)
        )
        anchor_words = words.where(is_anchor)
        content_words = words.where(~is_anchor)
        chain_starts = np.flatnonzero(is_anchor) - np.arange(len(anchor_words.values))
        content_ends = anchor_words.spread(content_words.offsets[1:])
        padded_content = np.append(content_words.values, np.uint64(0))
        hashes = anchor_words.values
        for step in range(1, self.chain + 1):
            positions = chain_starts + step * self.distance - 1
            hashes = combine_hashes(
                hashes,
                padded_content[np.where(positions < content_ends, positions, -1)],
            )
        has_chain = chain_starts + self.distance <= content_ends
        is_spot = is_anchor.copy()
        is_spot[is_anchor] = has_chain
        return RaggedArray(hashes, anchor_words.offsets).where(has_chain), is_spot

    def _runs(self, words: RaggedArray, is_spot: np.ndarray) -> RaggedArray:
        """Return the word shingles of each text's long anchor-free segments."""
        regular_words = words.where(~is_spot)
        spot_positions = np.flatnonzero(is_spot)
        segments = RaggedArray(
            regular_words.values,
            np.union1d(
                regular_words.offsets, spot_positions - np.arange(len(spot_positions))
            ),
        )
        segment_lengths = RaggedArray(
            segments.lengths, np.searchsorted(segments.offsets, regular_words.offsets)
        )
        is_eligible = (segment_lengths.values >= self.stretch) | segment_lengths.spread(
            regular_words.lengths == words.lengths
        )
        shingles = hash_shingles(
            segments.where(segments.spread(is_eligible)), self.chain
        )
        return RaggedArray(shingles.values, shingles.offsets[segment_lengths.offsets])


def _ranks(
    values: np.ndarray, sorted_keys: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Look up each value in `sorted_keys` and return its rank, or zero if it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(values), ranks.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return ranks[indices] * (sorted_keys[indices] == values)


@dataclass(frozen=True)
class _Matcher:
    """Pruned search for signature sets with a Jaccard similarity of at least `threshold`."""

    spots: SpotSigs
    threshold: float
    frequencies: Broadcast
    bitmap_bits: int = 2

    def sets(self, texts: pa.Array) -> RaggedArray:
        return self.spots.sets(texts)

    def index(self, signature_sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return bucket keys that combine size partitions with rare signatures, along with empty sketches.

        Similar sets share one of the rarest `size - threshold * size + 1` signatures of each. Partition bounds are
        powers of two, and a set is also indexed in the lower partitions that could contain a match.
        """
        frequencies = RaggedArray(
            _ranks(signature_sets.values, *self.frequencies.value),
            signature_sets.offsets,
        )
        buckets = []
        for row, size in enumerate(signature_sets.lengths.tolist()):
            min_size = math.ceil(self.threshold * size - 1e-6)
            rarest_signatures = signature_sets[row][
                np.argsort(frequencies[row], kind="stable")[: size - min_size + 1]
            ]
            partitions = np.arange(
                min_size.bit_length(), size.bit_length() + 1, dtype=np.uint64
            )
            buckets.append((partitions[:, None] + rarest_signatures).ravel())
        empty_sketches = RaggedArray(
            np.empty(0, np.uint8), np.zeros_like(signature_sets.offsets)
        )
        return (
            RaggedArray.of_lengths(np.concatenate(buckets), list(map(len, buckets))),
            empty_sketches,
        )

    def screen(
        self, sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Accept all candidate pairs. Pruning uses only exact bounds, so there are no false negatives."""
        return np.ones(len(left), bool)


def fingerprints(docs: DataFrame, extractor: SpotSigs = SpotSigs()) -> DataFrame:
    """Return each document's `signatures` and their digest, `fingerprint`.

    A fingerprint depends only on the text. Texts without words have no signatures and share one fingerprint.
    Computing a text's signatures needs about 20 times its size in memory.
    Null and duplicate ids are preserved, other columns are ignored, and empty input yields empty output.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signature_sets = extractor.sets(batch["text"])
            output_columns = {
                "signatures": signature_sets.to_lists(),
                "fingerprint": _compute_digests(signature_sets),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | output_columns)

    return texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, signatures array<long>, fingerprint string"
    )


def compare_texts(
    df: DataFrame,
    text_columns: Sequence[str],
    passthrough_columns: Sequence[str],
    extractor: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Fingerprint the `text_columns` of each row and compare each with the first.

    Returns a struct `carried` of the `passthrough_columns`, and the arrays `fingerprints` and `likeness`, in the
    order of `text_columns`. `likeness` is the Jaccard similarity of the signatures, or 1 if neither text has any.
    Null texts are treated as empty, other columns are ignored regardless of name, and empty input yields empty output.
    """
    aliases = [f"text_{idx}" for idx in range(len(text_columns))]
    text_exprs = [
        f"coalesce({quoted(column)}, '') AS {alias}"
        for column, alias in zip(text_columns, aliases)
    ]
    selected_df = df.selectExpr(
        f"struct({', '.join(map(quoted, passthrough_columns))}) AS carried", *text_exprs
    )

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            distinct_texts, text_ids = factorize_texts(
                *(batch[alias] for alias in aliases)
            )
            signature_sets = extractor.sets(distinct_texts)
            reference_ids = np.repeat(text_ids[0], len(aliases))
            compared_ids = text_ids.T.ravel()
            similarity = np.ones(len(compared_ids))
            is_different = reference_ids != compared_ids
            intersection_sizes, union_sizes = compute_overlap_sizes(
                signature_sets, reference_ids[is_different], compared_ids[is_different]
            )
            similarity[is_different] = np.divide(
                intersection_sizes,
                union_sizes,
                out=np.ones(len(union_sizes)),
                where=union_sizes > 0,
            )
            offsets = np.arange(0, len(compared_ids) + 1, len(aliases), dtype=np.int32)
            flat_columns = {
                "fingerprints": _compute_digests(signature_sets).take(compared_ids),
                "likeness": similarity,
            }
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in flat_columns.items()
            }
            yield pa.record_batch({"carried": batch["carried"]} | list_columns)

    placeholder_exprs = (
        "CAST(NULL AS ARRAY<STRING>) AS fingerprints",
        "CAST(NULL AS ARRAY<DOUBLE>) AS likeness",
    )
    return selected_df.mapInArrow(
        compare_batches, selected_df.selectExpr("carried", *placeholder_exprs).schema
    )


def _compute_digests(signature_sets: RaggedArray) -> pa.Array:
    return pa.array(
        [
            xxh3_128_hexdigest(signature_sets[row].tobytes())
            for row in range(len(signature_sets))
        ],
        pa.string(),
    )


def group_similar_documents(
    docs: DataFrame, threshold: float = 0.8, extractor: SpotSigs = SpotSigs()
) -> DataFrame:
    """Transitively cluster documents whose signatures have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, the row's `key`, `n_signatures` and `class_id`, the smallest id in the cluster. A
    text without words forms a singleton cluster.
    Null and duplicate ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie between 0 and 1")
    with workspace(docs.sparkSession) as materialize_result:
        clusters_df = cluster_by_similarity(
            docs,
            _Matcher(
                extractor, threshold, _broadcast_signature_counts(docs, extractor)
            ),
        )
        return materialize_result(
            clusters_df.selectExpr("doc_id", "key", "size AS n_signatures", "class_id"),
            "spot-classes",
        )


def _broadcast_signature_counts(docs: DataFrame, extractor: SpotSigs) -> Broadcast:
    """Broadcast the signatures that repeat most within batches of the corpus, sorted by hash, with their counts."""

    def count_repeated_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, COUNTING_BYTES):
            batch_signatures = np.concatenate(
                [
                    extractor.sets(chunk["text"]).values
                    for chunk in split_batches([batch])
                ]
            )
            signatures, counts = np.unique(batch_signatures, return_counts=True)
            yield pa.record_batch(
                {"signature": signatures.view(np.int64), "n": counts}
            ).filter(counts > 1)

    counts_df = (
        texts(docs)
        .mapInArrow(count_repeated_signatures, "signature long, n long")
        .groupBy("signature")
        .agg(F.sum("n").alias("n"))
    )
    counts_df = materialize(counts_df, "signature-counts")
    # Derive the cutoff from the distinct counts, which are few: their sum is at most the corpus's signature count.
    cumulative_df = (
        counts_df.groupBy("n")
        .count()
        .selectExpr("n", "sum(count) OVER (ORDER BY n DESC) AS so_far")
    )
    ((count_cutoff,),) = cumulative_df.selectExpr(
        f"coalesce(max(IF(so_far > {MAX_RANKED_SIGNATURES}, n, 0)), 0)"
    ).collect()
    signatures, frequencies = to_numpy_columns(
        counts_df.where(f"n > {count_cutoff}").toArrow(), "signature", "n"
    )
    order = np.argsort(signatures.view(np.uint64))
    return docs.sparkSession.sparkContext.broadcast(
        (signatures.view(np.uint64)[order], frequencies[order])
    )
