"""Count tokens under a SentencePiece vocabulary without materializing them.

An Aho-Corasick automaton finds the pieces that end at each character. A Viterbi pass over those
matches tracks two values per position: the best segmentation score up to that position, and its
number of pieces. Ties are broken as in unigram tokenizers, in favour of the segmentation whose last
piece starts earliest. Scores accumulate in double precision, as in the `tokenizers` library.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cohortwatch.llm.arrays import (
    RaggedArray,
    as_byte_view,
    split_and_factorize,
    split_by_weight,
    split_batches,
)
from cohortwatch.llm.corpus import texts
from cohortwatch.llm.vocabularies import read_vocabulary

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0
BATCH_BYTES = 16 << 20
CHUNK_CHARS = 100_000
LONG_WORD_CHARS = 1000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Count each text's tokens with the unigram tokenizer defined by a SentencePiece `.model` file.

    The model's pieces, scores and normalization are used regardless of the training algorithm. For a BPE model,
    the counts therefore reflect its best-scoring segmentation rather than its merges.

    An out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte fallback; otherwise
    a run of such characters counts as one token. An empty or null text has no tokens, and no BOS or EOS token is
    added. Returns `doc_id`, `n_tokens` and the segmentation's `score`. Time and memory are linear in the
    text length.
    Null and duplicate ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(docs.sparkSession, model_file)
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_broadcast.value)
        for batch in split_batches(batches, BATCH_BYTES):
            n_tokens, score = counter.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "score": score}
            )

    return texts(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_tokens long, score double"
    )


class PieceCounter:
    """Counts the pieces in a batch of texts, vectorized across the batch's distinct words.

    Words longer than `long_word` characters would gain little from vectorization, so they are streamed instead.
    """

    def __init__(self, model: bytes, long_word: int = LONG_WORD_CHARS):
        self._long_word = long_word
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        special_masks = [
            predicate(ids)
            for predicate in (
                processor.is_control,
                processor.is_unknown,
                processor.is_unused,
                processor.is_byte,
            )
        ]
        normal_ids = np.flatnonzero(~np.any(special_masks, axis=0)).tolist()
        pieces = processor.id_to_piece(normal_ids)
        scores = processor.get_score(normal_ids)

        self._normalize = processor.normalize
        self._has_bytes = any(processor.is_byte(ids))
        self._spans_words = SPACE_MARKER not in pieces or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )

        # Add two synthetic pieces: one for unknown characters, and a padding piece that is never selected.
        self._unknown = len(pieces)
        self._filler = len(pieces) + 1
        self._lengths = np.array([*map(len, pieces), 1, 1])
        self._scores = np.array([*scores, min(scores) - UNKNOWN_PENALTY, -np.inf])
        self._pieces = list(zip(self._lengths.tolist(), self._scores.tolist()))
        self._longest = max(map(len, pieces))

        # The automaton checks a node's edges in insertion order, so add the word separator first.
        self._matcher = ahocorasick.Automaton()
        for piece_id, piece in [(self._filler, " "), *enumerate(pieces)]:
            self._matcher.add_word(piece, piece_id)
        self._matcher.make_automaton()

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's piece count and segmentation score."""
        words, word_ids = self._words(texts)
        lengths = pc.utf8_length(words).to_numpy()
        counts = np.zeros(len(words), np.int64)
        scores = np.zeros(len(words))
        short_ids = np.flatnonzero(lengths <= self._long_word)
        for start, end in split_by_weight(lengths[short_ids], CHUNK_CHARS):
            chunk_ids = short_ids[start:end]
            counts[chunk_ids], scores[chunk_ids] = self._best_paths(
                words.take(chunk_ids), lengths[chunk_ids]
            )
        for long_id in np.flatnonzero(lengths > self._long_word):
            counts[long_id], scores[long_id] = self._streamed_path(
                words[long_id].as_py()
            )
        return word_ids.sums(counts[word_ids.values]), word_ids.sums(
            scores[word_ids.values], np.float64
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Normalize the texts and split before each run of spaces, unless a piece could span such a boundary."""
        text_bytes = as_byte_view(
            pa.array(
                map(self._normalize, texts.cast(pa.large_binary()).to_pylist()),
                pa.binary(),
            )
        )
        is_space = np.zeros(len(text_bytes.values), bool)
        if not self._spans_words:
            first, second, third = SPACE_MARKER.encode()
            is_space[:-2] = (
                (text_bytes.values[:-2] == first)
                & (text_bytes.values[1:-1] == second)
                & (text_bytes.values[2:] == third)
            )
        return split_and_factorize(text_bytes, is_space & ~np.roll(is_space, 3))

    def _best_paths(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the vectorized Viterbi pass. A leading space, which no piece contains, is each word's start state."""
        joined_words = " " + " ".join(words.to_numpy(zero_copy_only=False))
        lattice, n_candidates = self._lattice(joined_words)
        n_bytes = 1 + np.searchsorted(
            UTF8_WIDTH_THRESHOLDS,
            np.frombuffer(joined_words.encode("utf-32-le"), "<u4"),
            side="right",
        )
        scores = np.zeros(len(joined_words))
        counts = np.zeros(len(joined_words), np.int64)
        is_unknown = np.zeros(len(joined_words), bool)

        last_positions = np.cumsum(lengths + 1) - 1
        first_positions = (last_positions - lengths + 1)[
            np.argsort(-lengths, kind="stable")
        ]
        for step, n_words in enumerate(
            len(words) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            positions = first_positions[:n_words] + step
            piece_ids = lattice[positions, : n_candidates[positions].max()]
            path_scores = (
                scores[positions[:, None] - self._lengths[piece_ids]]
                + self._scores[piece_ids]
            )
            # Pieces are ordered longest first, and argmax breaks ties by taking the first.
            best_idx = np.arange(n_words), path_scores.argmax(axis=1)
            prev_positions = positions - self._lengths[piece_ids[best_idx]]
            scores[positions], is_unknown[positions] = (
                path_scores[best_idx],
                piece_ids[best_idx] == self._unknown,
            )
            counts[positions] = counts[prev_positions] + np.where(
                is_unknown[positions],
                n_bytes[positions] if self._has_bytes else ~is_unknown[prev_positions],
                1,
            )
        return counts[last_positions], scores[last_positions]

    def _streamed_path(self, word: str) -> tuple[int, float]:
        """Run the Viterbi pass over one word, keeping state for only as many positions as the longest piece covers."""
        recent_states = deque([(0.0, 0, False)], self._longest)
        matches = self._matcher.iter(word)
        end, piece_id = next(matches, (None, None))
        for position, character in enumerate(word):
            best_state, length = (-math.inf, 0, False), 0
            while end == position:
                length, piece_score = self._pieces[piece_id]
                score, count, _ = recent_states[-length]
                if score + piece_score > best_state[0]:
                    best_state = score + piece_score, count + 1, False
                end, piece_id = next(matches, (None, None))
            if length != 1:
                (score, count, in_unknown_run), (_, piece_score) = (
                    recent_states[-1],
                    self._pieces[self._unknown],
                )
                if score + piece_score > best_state[0]:
                    best_state = (
                        score + piece_score,
                        count
                        + (
                            len(character.encode())
                            if self._has_bytes
                            else not in_unknown_run
                        ),
                        True,
                    )
            recent_states.append(best_state)
        score, count, _ = recent_states[-1]
        return count, score

    def _lattice(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded row of the piece ids ending at each character, and the number of pieces in each row."""
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._matcher.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        matches = RaggedArray.of_lengths(
            piece_ids, n_matches := np.bincount(ends, minlength=len(text))
        )
        lattice = np.full((len(text), n_matches.max() + 1), self._filler, np.int32)
        lattice[ends, matches.places()] = piece_ids
        is_unknown = np.ones(len(text), bool)
        is_unknown[ends[self._lengths[piece_ids] == 1]] = False
        lattice[is_unknown, n_matches[is_unknown]] = self._unknown
        return lattice, n_matches + is_unknown
