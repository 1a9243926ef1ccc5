"""Parity bitmaps of sets, which give a guaranteed upper bound on Jaccard similarity.

Each element flips one bit, so every bit that differs between two bitmaps implies an element in the sets'
symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Widths are powers of two that grow with
the set size, and a wide bitmap can be XOR-folded into a narrower one.
"""

from __future__ import annotations

import math

import numpy as np

from cohortwatch.llm.arrays import RaggedArray, ragged_ranges

MIN_BITS = 256
CHUNK_BYTES = 8 << 20


def build_parity_bitmaps(sets: RaggedArray, bits_per_element: int) -> RaggedArray:
    """Build a byte-packed parity bitmap for each set, with at least `bits_per_element` bits per element."""
    n_bits = 2 ** np.ceil(
        np.log2(np.maximum(bits_per_element * sets.lengths, MIN_BITS))
    ).astype(np.int64)
    bit_indices = sets.spread(np.cumsum(n_bits) - n_bits) + (
        sets.values.view(np.int64) & sets.spread(n_bits - 1)
    )
    flip_counts = np.zeros(n_bits.sum(), np.uint8)
    np.add.at(flip_counts, bit_indices, np.uint8(1))
    return RaggedArray.of_lengths(np.packbits(flip_counts & 1), n_bits // 8)


def compute_overlap_bounds(
    bitmaps: RaggedArray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an upper bound on intersection size and a lower bound on union size for each pair of sets."""
    words = RaggedArray(bitmaps.values.view(np.uint64), bitmaps.offsets // 8)
    widths = np.minimum(words.lengths[left], words.lengths[right])
    hamming_distances = np.zeros(len(left), np.int64)
    for width in np.unique(widths):
        pairs = np.flatnonzero(widths == width)
        for chunk in np.array_split(
            pairs, min(len(pairs), math.ceil(8 * width * len(pairs) / CHUNK_BYTES))
        ):
            rows, (left_idx, right_idx) = np.unique(
                np.stack((left[chunk], right[chunk])), return_inverse=True
            )
            word_indices = ragged_ranges(words.offsets[rows], words.lengths[rows])
            segments = words.values[word_indices.values].reshape(-1, width)
            folded = np.bitwise_xor.reduceat(
                segments, word_indices.offsets[:-1] // width
            )
            hamming_distances[chunk] = np.bitwise_count(
                folded[left_idx] ^ folded[right_idx]
            ).sum(axis=1)
    max_intersection = (sizes[left] + sizes[right] - hamming_distances) // 2
    return max_intersection, sizes[left] + sizes[right] - max_intersection
