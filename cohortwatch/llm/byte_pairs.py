"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: the encoding of two concatenated strings can be derived from their own encodings. A
string is split recursively into leaves of a few bytes. Adjacent nodes are then joined bottom-up by re-encoding a
window around the split point, doubling the window until the tokens outside it cannot change.

The stopping criterion is exact. Two tokens are stable if re-encoding their bytes gives the same two tokens. A
sequence in which all adjacent pairs are stable is the encoding of its bytes: the first merge across any
boundary would also have happened with those two tokens alone. Both halves and the window already have this
property, so only the two window boundaries need to be checked.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.llm.arrays import (
    RaggedArray,
    as_byte_view,
    split_and_factorize,
    split_by_weight,
    ragged_ranges,
    releasing_memory,
    split_batches,
)
from cohortwatch.llm.corpus import DOC_ID_EXPR, texts
from cohortwatch.llm.splitting import split_words
from cohortwatch.llm.vocabularies import read_vocabulary

# Possible final bytes of a UTF-8 whitespace character.
WHITESPACE_END_BYTES = bytes(
    [*range(0x09, 0x0E), 0x20, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)

BATCH_BYTES = 6 << 20
TOKENS_PER_BATCH = 500_000
LEAF_BYTES = 8
# Windows are bucketed into these widths for vectorised merging. Wider ones are rare and merged individually.
WIDTHS = (8, 16, 64)
FAN_IN = 64
NO_TOKEN, NO_MERGE = -1, 2**31 - 1


def encode_texts(docs: DataFrame, ranks_file: str, decode: bool = False) -> DataFrame:
    """Encode each match of `splitting.SPLIT_PATTERN` using the ranks in a `.tiktoken` file, without special tokens.

    Returns `doc_id` and the array `ids`, which is empty for empty or null text. If `decode` is set, the
    same tasks also return the decoded bytes in `decoded`, as `decode_ids` would. Each text is loaded fully in one task,
    so memory usage is proportional to its length.
    Null and duplicate document IDs are passed through, other columns are ignored, and empty input gives empty output.
    """
    ranks = _broadcast_ranks(docs.sparkSession, ranks_file)

    @releasing_memory
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks.value)
        decoder = TreeDecoder(ranks.value)
        for batch in split_batches(batches, BATCH_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            yield pa.record_batch(
                columns
                | ({"decoded": decoder.decode(columns["ids"])} if decode else {})
            )

    return texts(docs).mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>" + (", decoded binary" if decode else ""),
    )


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode the `ids` arrays to bytes, returning `doc_id` and `decoded`.

    A null array decodes to empty bytes. A null or out-of-vocabulary token ID decodes to U+FFFD.
    Other columns are ignored, and empty input gives empty output.
    """
    ranks = _broadcast_ranks(encoded.sparkSession, ranks_file)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TreeDecoder(ranks.value)
        for batch in batches:
            for start, end in split_by_weight(
                batch["ids"].value_lengths().to_numpy(), TOKENS_PER_BATCH
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "decoded": decoder.decode(chunk["ids"])}
                )

    ids = encoded.selectExpr(
        f"{DOC_ID_EXPR} AS doc_id", "coalesce(CAST(ids AS ARRAY<INT>), array()) AS ids"
    )
    return ids.mapInArrow(decode_partition, "doc_id long, decoded binary")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the token ranks in a `.tiktoken` file, which must include all 256 single-byte tokens."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def _broadcast_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(parse_ranks(read_vocabulary(spark, ranks_file)))


class TreeEncoder:
    """Encodes a batch of texts, processing all nodes at the same tree level together.

    The intermediate encoding is an array aligned with the input bytes, with each token's ID stored at its first byte.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._base = max(ranks.values()) + 2
        self._tokens = pa.array(list(ranks))
        self._token_ids = pa.array(list(ranks.values()))
        self._lengths = np.zeros(self._base, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * self._base + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merges = np.array([*merges.values(), NO_MERGE], np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text.

        No split pattern match contains a space after non-whitespace, so each distinct word is encoded only once.
        """
        text_bytes = as_byte_view(texts)
        spaces = np.flatnonzero(text_bytes.values == ord(" "))
        is_word_start = np.zeros(len(text_bytes.values), bool)
        is_word_start[spaces] = np.array(
            [byte not in WHITESPACE_END_BYTES for byte in range(256)]
        )[text_bytes.values[spaces - 1]]
        words, word_indices = split_and_factorize(text_bytes, is_word_start)

        matches = pa.array(
            split_words(words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        # A match found in the vocabulary is emitted as one token, even if BPE merges would not produce it.
        match_bytes = as_byte_view(matches)
        match_ids = (
            self._token_ids.take(pc.index_in(matches, self._tokens))
            .fill_null(NO_TOKEN)
            .to_numpy()
        )
        ids = np.full(len(match_bytes.values), NO_TOKEN, np.int32)
        low = match_bytes.offsets[:-1]
        high = match_bytes.offsets[1:]
        ids[low] = match_ids
        self._reduce(
            match_bytes.values,
            ids,
            low[match_ids == NO_TOKEN],
            high[match_ids == NO_TOKEN],
        )

        word_tokens = RaggedArray(ids, as_byte_view(words).offsets).where(
            ids != NO_TOKEN
        )
        positions = ragged_ranges(
            word_tokens.offsets[word_indices.values],
            word_tokens.lengths[word_indices.values],
        )
        return RaggedArray(
            word_tokens.values[positions.values],
            positions.offsets[word_indices.offsets],
        ).to_lists()

    def _reduce(
        self, data: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Encode the spans from `low` to `high`. Leaves are encoded directly and longer spans are split recursively."""
        is_leaf = high - low <= LEAF_BYTES
        leaves = ragged_ranges(low[is_leaf], (high - low)[is_leaf])
        ids[leaves.values] = self._merged(
            RaggedArray(data[leaves.values], leaves.offsets)
        )
        if not is_leaf.all():
            low, high = low[~is_leaf], high[~is_leaf]
            # Power-of-two split points align with token boundaries in long runs of a repeated character.
            split = low + 2 ** np.log2(high - low - 1).astype(np.int64)
            self._reduce(data, ids, np.append(low, split), np.append(split, high))
            self._join(data, ids, low, split, high)

    def _join(
        self,
        data: np.ndarray,
        ids: np.ndarray,
        low: np.ndarray,
        split: np.ndarray,
        high: np.ndarray,
    ) -> None:
        """Re-encode a growing window around each split point until both of its boundaries are stable.

        A window boundary is stable if it is also the node's boundary, or if its outermost token is unchanged.
        """
        token_starts = np.flatnonzero(np.append(ids != NO_TOKEN, True))
        low, split, high = (
            np.searchsorted(token_starts, offsets) for offsets in (low, split, high)
        )
        radius = 2
        while len(split):
            start = np.maximum(split - radius, low)
            end = np.minimum(split + radius, high)
            windows = ragged_ranges(
                token_starts[start], token_starts[end] - token_starts[start]
            )
            new_ids = self._merged(RaggedArray(data[windows.values], windows.offsets))
            unchanged = new_ids == ids[windows.values]
            stable = (start == low) | unchanged[windows.offsets[:-1]]
            stable &= (end == high) | unchanged[
                windows.offsets[1:] - token_starts[end] + token_starts[end - 1]
            ]
            update_mask = windows.spread(stable)
            ids[windows.values[update_mask]] = new_ids[update_mask]
            low, split, high, radius = (
                low[~stable],
                split[~stable],
                high[~stable],
                2 * radius,
            )

    def _merged(self, windows: RaggedArray) -> np.ndarray:
        """Encode each window independently by applying BPE merges to its bytes."""
        ids = np.full(len(windows.values), NO_TOKEN, np.int32)
        width_buckets = np.searchsorted(WIDTHS, windows.lengths)
        for bucket, width in enumerate(WIDTHS):
            in_bucket = width_buckets == bucket
            byte_mask = windows.spread(in_bucket)
            ids[byte_mask] = self._merged_together(
                windows.values[byte_mask], windows.lengths[in_bucket], width + 1
            )
        for window in np.flatnonzero(width_buckets == len(WIDTHS)):
            tokens = apply_bpe_merges(windows[window].tobytes(), self._ranks)
            ids[np.cumsum([windows.offsets[window], *map(len, tokens[:-1])])] = [
                self._ranks[token] for token in tokens
            ]
        return ids

    def _merged_together(
        self, data: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Pad windows to fixed-width rows and repeatedly apply each row's lowest-rank merge until none remain."""
        mask = (np.arange(width) < lengths[:, None]).ravel()
        ids = np.full(len(mask), NO_TOKEN, np.int32)
        merge_ranks = np.full(len(mask), NO_MERGE, np.int32)
        ids[mask], previous = self._byte_ids[data], np.arange(
            -1, len(mask) - 1, dtype=np.int32
        )

        def update_merge_ranks(left: np.ndarray, right: np.ndarray) -> None:
            merge_ranks[left] = self._merges[
                self._pairs.get_indexer(
                    ids[left].astype(np.int64) * self._base + ids[right]
                )
            ]

        pair_starts = np.flatnonzero(mask[:-1] & mask[1:])
        update_merge_ranks(pair_starts, pair_starts + 1)
        rows = np.flatnonzero(lengths > 1)
        while len(rows):
            best = rows * width + merge_ranks.reshape(-1, width).take(
                rows, axis=0
            ).argmin(axis=1)
            can_merge = merge_ranks[best] != NO_MERGE
            rows, best = rows[can_merge], best[can_merge]
            right_pos = best + self._lengths[ids[best]]
            next_pos = best + self._lengths[merge_ranks[best]]
            ids[best], ids[right_pos], merge_ranks[right_pos], previous[next_pos] = (
                merge_ranks[best],
                NO_TOKEN,
                NO_MERGE,
                best,
            )
            update_merge_ranks(best, next_pos)
            update_merge_ranks(previous[best], best)
        return ids[mask]


def apply_bpe_merges(symbols: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge adjacent tokens, lowest rank first and leftmost on ties, until no merge applies."""
    size = len(symbols)
    # Tokens are indexed by start offset. `ends` is 0 for a token that has been merged into its left neighbour.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := symbols[i : i + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (pair := symbols[previous[start] : end]) in ranks:
            heappush(heap, (ranks[pair], previous[start], start, end))
        if end < size and (pair := symbols[start : ends[end]]) in ranks:
            heappush(heap, (ranks[pair], start, end, ends[end]))
    return [symbols[start:end] for start, end in enumerate(ends) if end]


class TreeDecoder:
    """Decodes all rows of a batch at once by concatenating token bytes one tree level at a time."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._spellings = pa.array(
            [
                tokens_by_rank.get(rank, replacement)
                for rank in range(max(tokens_by_rank) + 2)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each row of token IDs to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        nodes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        node_counts = ids.value_lengths().to_numpy()
        while node_counts.max(initial=0) > FAN_IN:
            parents = ragged_ranges(
                np.zeros_like(node_counts), -(-node_counts // FAN_IN)
            )
            first_children = (
                parents.spread(np.cumsum(node_counts) - node_counts)
                + FAN_IN * parents.values
            )
            nodes = _concat_children(nodes, np.append(first_children, len(nodes)))
            node_counts = parents.lengths
        return _concat_children(nodes, np.append(0, np.cumsum(node_counts)))


def _concat_children(children: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), children), b""
    )
