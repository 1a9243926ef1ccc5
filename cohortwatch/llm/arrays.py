"""Utilities for representing text batches as NumPy arrays of word hashes inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
BATCH_BYTES = 1 << 20
LONG_WORD_BYTES = 32
# Approximate window size for processing long texts.
WINDOW_BYTES = 1 << 18
# Patterns for finding window boundaries: word characters (ASCII alphanumeric or non-ASCII), and the next word.
WORD_CHARS = r"0-9A-Za-z\x80-\U0010ffff"
NEXT_WORD_PATTERN = f"[^{WORD_CHARS}]*+[{WORD_CHARS}]++"


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, stored as a flat array of values with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths))))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def places(self) -> np.ndarray:
        """Return each value's index within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def sums(self, per_value: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum `per_value` within each row."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for start, end in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:end].sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_lists(self) -> pa.ListArray:
        """Convert each row to an Arrow list. Hashes are reinterpreted as signed to match Spark's integer types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert each row to an Arrow binary value."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )


def as_byte_view(column: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each start and length."""
    ends = np.cumsum(lengths)
    return RaggedArray.of_lengths(
        np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths), lengths
    )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges of similar weight. A range may exceed `limit` only by its last row."""
    total = int(weights.sum())
    thresholds = np.linspace(0, total, total // limit + 1, endpoint=False)
    starts = np.searchsorted(np.cumsum(weights) - weights, thresholds)
    return pairwise(np.unique(np.append(starts, len(weights))).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `limit` bytes of text to bound memory usage."""
    for batch in batches:
        text_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in text_columns
        )
        for start, end in split_by_weight(sizes, limit):
            yield batch.slice(start, end - start)


def releasing_memory(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Decorate a task to release unused memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain one stage's peak memory in all later stages.
    """

    @wraps(task)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def mask_long_texts(texts: pa.Array, max_bytes: int) -> tuple[pa.Array, list[int]]:
    """Replace texts longer than `max_bytes` with empty strings. Return the result and the masked row indices."""
    is_long = pc.greater(pc.binary_length(texts), max_bytes)
    return (
        pc.if_else(is_long, pa.scalar("", texts.type), texts),
        pc.indices_nonzero(is_long).to_pylist(),
    )


def factorize_texts(*columns: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the columns together. Return the distinct texts and each column's indices into them."""
    encoded = pa.concat_arrays(columns).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().reshape(len(columns), -1)


def split_and_factorize(
    texts: RaggedArray, is_part_start: np.ndarray
) -> tuple[pa.Array, RaggedArray]:
    """Split texts before the flagged bytes. Return the distinct parts and each text's indices into them."""
    is_part_start[texts.offsets[:-1][texts.lengths > 0]] = True
    part_offsets = np.flatnonzero(np.append(is_part_start, True))
    parts = (
        RaggedArray(texts.values, part_offsets)
        .to_binary()
        .view(pa.string())
        .dictionary_encode()
    )
    return parts.dictionary, RaggedArray(
        parts.indices.to_numpy(), np.searchsorted(part_offsets, texts.offsets)
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with its last element."""
    return mixed(prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + next_values)


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> RaggedArray:
    """Compute a 64-bit hash for each word of each text, lowercasing A-Z. `separators` must be ASCII."""
    text_bytes = as_byte_view(texts)
    padded = (
        np.insert(text_bytes.values, text_bytes.offsets[:-1], ord(" ")).tobytes()
        + b" " * 8
    )
    data = padded.translate(bytes.maketrans(separators, b" " * len(separators)).lower())
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hashing is vectorised across words, eight bytes at a time; the few long words are hashed individually.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = combine_hashes(
        lengths.astype(np.uint64), uint64_view[starts] & masks[np.minimum(lengths, 8)]
    )
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        chunk = (
            uint64_view[starts[remaining] + offset]
            & masks[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = combine_hashes(hashes[remaining], chunk)
    for word_idx in np.flatnonzero(lengths > LONG_WORD_BYTES):
        hashes[word_idx] = xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return RaggedArray(
        hashes,
        np.searchsorted(
            starts, text_bytes.offsets + np.arange(len(text_bytes.offsets))
        ),
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` words. Shorter rows produce one hash of all their words, and empty rows none."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = ragged_ranges(words.offsets[:-1], counts)
    row_lengths = starts.spread(words.lengths)
    hashes = words.values[starts.values]
    for step in range(1, width):
        hashes = combine_hashes(
            hashes,
            words.values.take(starts.values + step, mode="clip") * (row_lengths > step),
        )
    return RaggedArray(hashes, starts.offsets)


def compute_overlap_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for each pair of rows."""
    overlaps = (
        np.intersect1d(sets[i], sets[j], assume_unique=True).size
        for i, j in zip(left, right)
    )
    intersection_sizes = np.fromiter(overlaps, np.int64, len(left))
    return (
        intersection_sizes,
        sets.lengths[left] + sets.lengths[right] - intersection_sizes,
    )


def to_numpy_columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must be numeric and contain no nulls."""
    return [table[name].to_numpy() for name in names]
