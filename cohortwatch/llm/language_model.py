"""Score texts with an n-gram model of the corpus, represented as a weighted backoff automaton.

The model keeps every training n-gram, so it grows with the training data and is never held on a single machine.
Instead, the corpus is split into blocks. Each block sends its distinct n-grams and local counts to
hash-partitioned shards and receives their global counts. From those it builds the part of the
automaton reachable from its texts, and traverses it. N-grams are identified by 64-bit hashes.

Each block sends to at most `FAN_OUT` shards. With more shards, requests pass through levels of relays, each of
which resolves one digit of the shard id and aggregates counts by n-gram. The number of messages per level thus
grows linearly with the corpus, and even the most frequent n-gram costs any node only about `FAN_OUT` entries.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995). With h' for the history h without its
first word, and a(h) = strength * sqrt(c(h)):

    P(w | h) = (c(h w) + a(h) * P(w | h')) / (c(h) + a(h))        P(w) = (c(w) + 1) / (N + V + 1)

Each observed history is a state, each observed n-gram is an arc, and the failure arc from h to h' has weight
a(h) / (c(h) + a(h)). The end token also serves as the history of a text's first word.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from cohortwatch.functions.sql import exprs, literal_list
from cohortwatch.llm.arrays import (
    RaggedArray,
    combine_hashes,
    hash_words,
    split_batches,
)
from cohortwatch.llm.corpus import get_shuffle_partitions, texts, workspace
from cohortwatch.operators.columns import with_exprs
from cohortwatch.runtime import materialize, materialize_with_metrics

BLOCK_BYTES = 4 << 20
NGRAMS_PER_SHARD = 500_000
FAN_OUT = 1024
GROUPS_PER_TASK = 3
LANE_TOKENS = 64

END_HASH = 0x9E3779B97F4A7C15
# In every block, the end token has vocabulary index 0 and the empty history is state 0.
END = ROOT = 0

BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, tokens binary, "
    "n_tokens long, train_tokens long"
)
REQUEST_SCHEMA = "node long, sender long, ngrams array<long>, counts array<{}>"
REPLY_SCHEMA = "node long, sender long, counts array<long>"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame, training: str = "true", order: int = 3, strength: float = 64.0
) -> DataFrame:
    """Train a model on the rows matching the SQL predicate `training`, and score every row with it.

    A text's tokens are its words, with A-Z lowercased, plus one end token. Null and empty texts have only the
    end token. Rows where the predicate is null are held out. Duplicate rows are counted separately.
    With no training rows, every token maps to the single unknown token and all scores are 0.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (N),
    the log10 probabilities `base_score` under the unigram model and `score` under the full model, and
    the full model's `perplexity`. A text that exceeds the block size gets its own block, and needs about 40 times
    its size in memory.
    Null and duplicate ids are passed through, other columns are ignored, and empty input returns an empty result.
    """
    if order < 1 or strength <= 0:
        raise ValueError("order and strength must be positive")
    spark = docs.sparkSession
    with workspace(spark) as materialize_result:
        packed_df = texts(docs, f"coalesce({training}, false) AS training").mapInArrow(
            _pack_blocks, BLOCK_SCHEMA
        )
        blocks, metrics = materialize_with_metrics(
            packed_df.selectExpr("monotonically_increasing_id() AS block", "*"),
            "token-blocks",
            blocks="count(*)",
            tokens="coalesce(sum(n_tokens), 0)",
            training="coalesce(sum(train_tokens), 0)",
        )
        blocks = _assign_block_ids(blocks)
        route = _RoutingTree.to(
            max(
                get_shuffle_partitions(spark),
                math.ceil(metrics["tokens"] / NGRAMS_PER_SHARD),
            )
        )
        # Count one n-gram order at a time, so that only one order's shuffle data is on disk.
        replies_by_order, distinct_counts = zip(
            *(_count_corpus_ngrams(blocks, n, route) for n in range(1, order + 1))
        )
        model = _Model(order, strength, metrics["training"], distinct_counts[0], route)

        replies = reduce(DataFrame.union, replies_by_order)
        cogrouped = _group_round_robin(blocks, "block", metrics["blocks"]).cogroup(
            _group_round_robin(replies, "sender", metrics["blocks"])
        )
        scores = cogrouped.applyInArrow(
            lambda block, replies: _score(block, replies, model), SCORE_SCHEMA
        )
        return materialize_result(
            scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity"),
            "text-scores",
        )


@dataclass(frozen=True)
class _RoutingTree:
    """A multi-level routing topology with `fan ** levels` nodes per level. The last level's nodes are the shards."""

    fan: int
    levels: int

    @classmethod
    def to(cls, n_shards: int) -> _RoutingTree:
        levels = next(
            levels for levels in itertools.count(1) if FAN_OUT**levels >= n_shards
        )
        return cls(
            next(
                fan_out for fan_out in itertools.count(1) if fan_out**levels >= n_shards
            ),
            levels,
        )

    @property
    def nodes(self) -> int:
        return self.fan**self.levels

    def by_digit(self, ngrams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram sort order shared by a level's requests and replies, and the sorted routing digits."""
        digits = (ngrams // self.fan**level % self.fan).astype(
            np.min_scalar_type(self.fan)
        )
        sort_order = np.argsort(digits, kind="stable")
        return sort_order, digits[sort_order]

    def requests(
        self, sender: int, level: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Route a sender's distinct n-grams to the nodes whose ids differ from its own only in this level's digit."""
        sender_node = sender % self.nodes
        sort_order, digits = self.by_digit(ngrams, level)
        digits, sizes = np.unique(digits.astype(np.int64), return_counts=True)
        return pa.table(
            {
                "node": sender_node
                + (digits - sender_node // self.fan**level % self.fan)
                * self.fan**level,
                "sender": np.full(len(digits), sender),
                "ngrams": RaggedArray.of_lengths(ngrams[sort_order], sizes).to_lists(),
                "counts": RaggedArray.of_lengths(counts[sort_order], sizes).to_lists(),
            }
        )

    def answers(self, level: int, ngrams: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the counts from the replies to a sender's `requests`, aligned with `ngrams`."""
        totals = np.empty(len(ngrams), np.int64)
        reply_counts = replies.sort_by("node")["counts"]
        totals[self.by_digit(ngrams, level)[0]] = (
            reply_counts.combine_chunks().flatten().to_numpy()
        )
        return totals


@dataclass(frozen=True)
class _Model:
    order: int
    strength: float
    train_tokens: int
    distinct_tokens: int
    route: _RoutingTree


@dataclass(frozen=True)
class _Block:
    """A batch of texts encoded as indices into a block-local vocabulary of word hashes."""

    vocabulary: np.ndarray
    tokens: RaggedArray
    training: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row: int) -> _Block:
        byte_planes = np.frombuffer(
            zstandard.decompress(batch["tokens"][row].as_py()), np.uint8
        ).reshape(4, -1)
        tokens = RaggedArray.of_lengths(
            byte_planes.T.copy().view(np.int32).ravel(),
            batch["lengths"][row].values.to_numpy(),
        )
        training = batch["training"][row].values.to_numpy(zero_copy_only=False)
        return cls(
            np.frombuffer(batch["vocabulary"][row].as_py(), np.uint64), tokens, training
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes, each occurrence's end position, and its index into those hashes."""
        if n == 1:
            return (
                self.vocabulary,
                np.arange(len(self.tokens.values)),
                self.tokens.values,
            )
        hashes = word_hashes = self.vocabulary[self.tokens.values]
        for _ in range(n - 1):
            hashes = combine_hashes(np.roll(hashes, 1), word_hashes)
        positions = np.flatnonzero(self.tokens.places() >= n - 2)
        ngram_ids, distinct_hashes = pd.factorize(hashes[positions])
        return distinct_hashes, positions, ngram_ids


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCK_BYTES):
        words = hash_words(batch["text"])
        token_ids, vocabulary = pd.factorize(
            np.insert(words.values, words.offsets, END_HASH)
        )
        tokens = token_ids[1:]
        lengths = words.lengths + 1
        training = batch["training"].to_numpy(zero_copy_only=False)
        # Group the token bytes by significance so that the mostly zero high bytes compress well.
        byte_planes = tokens.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "training": [training],
                "lengths": [lengths],
                "vocabulary": [vocabulary.tobytes()],
                "tokens": [zstandard.compress(byte_planes, 1)],
                "n_tokens": [len(tokens)],
                "train_tokens": [lengths[training].sum()],
            }
        )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign consecutive block ids from 0. The upper bits of each original id hold its source partition id."""
    partition_expr = "CAST(shiftright(block, 33) AS INT)"
    block_counts = dict(blocks.groupBy(*exprs(partition_expr)).count().collect())
    offsets = itertools.accumulate(
        (
            block_counts.get(partition_id, 0)
            for partition_id in range(max(block_counts, default=0))
        ),
        initial=0,
    )
    return with_exprs(
        blocks,
        {
            "block": f"array({literal_list(offsets)})[{partition_expr}] + block % {2**33}"
        },
    )


def _group_round_robin(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by a zero-based key, assigning groups to partitions round-robin so each task gets a small, even share."""
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_groups / GROUPS_PER_TASK)
    )
    return (
        df.selectExpr("*", f"CAST({key} AS INT) AS turn")
        .repartitionById(n_partitions, "turn")
        .groupBy("turn")
    )


def _count_corpus_ngrams(
    blocks: DataFrame, n: int, route: _RoutingTree
) -> tuple[DataFrame, int]:
    """Return replies with the training counts of each block's n-grams, and the number of distinct training n-grams."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                block = _Block.read(batch, row)
                ngrams, positions, ngram_ids = block.ngrams(n)
                counts = np.bincount(
                    ngram_ids[block.tokens.spread(block.training)[positions]],
                    minlength=len(ngrams),
                )
                yield from route.requests(
                    block_id, 0, ngrams, counts.astype(np.int32)
                ).to_batches()

    replies, n_distinct = _answered(
        blocks.mapInArrow(build_requests, REQUEST_SCHEMA.format("int")), route, 0
    )
    return replies.selectExpr("sender", f"{n} AS n", "node", "counts"), n_distinct


class _NodeRequests:
    """The requests received by one node, aggregated into distinct `ngrams` and their summed `counts`."""

    def __init__(self, requests: pa.Table):
        self._requests = requests.sort_by("sender")
        requested_ngrams, counts = (
            self._requests[name].combine_chunks() for name in ("ngrams", "counts")
        )
        ngram_ids, self.ngrams = pd.factorize(
            requested_ngrams.flatten().to_numpy().view(np.uint64)
        )
        self._which = RaggedArray.of_lengths(
            ngram_ids, requested_ngrams.value_lengths().to_numpy()
        )
        self.counts = np.bincount(ngram_ids, counts.flatten().to_numpy()).astype(
            np.int64
        )

    def replies(self, totals: np.ndarray) -> pa.Table:
        counts = RaggedArray(totals[self._which.values], self._which.offsets).to_lists()
        return self._requests.select(["node", "sender"]).append_column("counts", counts)


def _answered(
    requests: DataFrame, route: _RoutingTree, level: int
) -> tuple[DataFrame, int]:
    """Return the materialized replies to a level's requests, and the number of n-grams with a nonzero count."""

    def build_shard_replies(received: pa.Table) -> pa.Table:
        node_requests = _NodeRequests(received)
        n_seen = np.count_nonzero(node_requests.counts) * (
            np.arange(len(received)) == 0
        )
        return node_requests.replies(node_requests.counts).append_column(
            "seen", [n_seen]
        )

    def forward_requests(
        node_key: tuple[pa.Scalar, ...], received: pa.Table
    ) -> pa.Table:
        node_requests = _NodeRequests(received)
        return route.requests(
            node_key[0].as_py(), level + 1, node_requests.ngrams, node_requests.counts
        )

    def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        node_requests = _NodeRequests(received)
        return node_requests.replies(
            route.answers(level + 1, node_requests.ngrams, replies)
        )

    if level + 1 == route.levels:
        shard_replies = _group_round_robin(requests, "node", route.nodes).applyInArrow(
            build_shard_replies, f"{REPLY_SCHEMA}, seen long"
        )
        materialized_df, metrics = materialize_with_metrics(
            shard_replies, "ngram-counts", distinct="coalesce(sum(seen), 0)"
        )
        return materialized_df, metrics["distinct"]
    with workspace(requests.sparkSession) as materialize_result:
        relays = _group_round_robin(
            materialize(requests, "ngram-requests"), "node", route.nodes
        )
        downstream_replies, n_distinct = _answered(
            relays.applyInArrow(forward_requests, REQUEST_SCHEMA.format("long")),
            route,
            level + 1,
        )
        relayed_df = relays.cogroup(
            _group_round_robin(downstream_replies, "sender", route.nodes)
        ).applyInArrow(relay_replies, REPLY_SCHEMA)
        return materialize_result(relayed_df, "ngram-counts"), n_distinct


class _Automaton:
    """The states and arcs reachable from a block's texts. An arc's key is `state * n_words + word`.

    The root has an arc for every word. Arcs for out-of-vocabulary words loop back to the root.
    """

    def __init__(self, block: _Block, replies: pa.Table, model: _Model):
        self.order = model.order
        self.n_words = len(block.vocabulary)
        words = block.tokens.values
        self.failure = np.array([ROOT], np.int32)
        state_counts = np.array([model.train_tokens])
        arcs = []
        # For each position: the state of the n-gram ending there, and the probability of its last word.
        state_at = np.full(len(words), ROOT, np.int32)
        prob_at = np.zeros(len(words))

        for n in range(1, model.order + 1):
            ngrams, positions, ngram_ids = block.ngrams(n)
            counts = model.route.answers(
                0, ngrams, replies.filter(replies["n"].to_numpy() == n)
            )
            ngram_ends = np.empty(len(ngrams), np.int64)
            ngram_ends[ngram_ids] = positions
            history = state_at[ngram_ends - 1]
            suffix = state_at[ngram_ends]
            is_seen = counts > 0
            if n == 1:
                probs = (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
            else:
                prior = _compute_prior(state_counts, model)[history]
                probs = (counts + prior * prob_at[ngram_ends]) / (
                    state_counts[history] + prior
                )

            target = suffix.copy()
            if n < model.order:
                # The end of a text transitions to the start state, which is the end token's unigram state.
                is_state = is_seen & ((words[ngram_ends] != END) | (n == 1))
                target[is_state] = len(state_counts) + np.arange(is_state.sum())
                self.failure = np.append(self.failure, suffix[is_state])
                state_counts = np.append(state_counts, counts[is_state])
                state_at[positions], prob_at[positions] = (
                    target[ngram_ids],
                    probs[ngram_ids],
                )
            if n == 1:
                self.start, self.known = target[END], is_seen

            keys = history.astype(np.int64) * self.n_words + words[ngram_ends]
            has_arc = is_seen | (n == 1)
            arcs.append((keys[has_arc], target[has_arc], np.log10(probs[has_arc])))

        keys, self.targets, self.weights = map(np.concatenate, zip(*arcs))
        self.arcs = pd.Index(keys)
        prior = _compute_prior(state_counts, model)
        self.failure_weights = np.log10(prior / (state_counts + prior))

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, scanning left to right.

        The token stream is split into lanes that advance in lockstep. A state depends only on the last `order - 1`
        tokens, so starting each lane that many tokens early puts it in the correct state at its first token.
        """
        scores = np.zeros(len(words))
        lane_starts = np.arange(0, len(words), LANE_TOKENS)
        states = np.full(len(lane_starts), self.start, np.int64)
        for step in range(1 - self.order, min(LANE_TOKENS, len(words))):
            lanes = np.flatnonzero(
                (lane_starts + step >= 0) & (lane_starts + step < len(words))
            )
            while len(lanes):
                positions = lane_starts[lanes] + step
                state = states[lanes]
                arcs = self.arcs.get_indexer(state * self.n_words + words[positions])
                has_arc = arcs >= 0
                if step >= 0:
                    scores[positions] += np.where(
                        has_arc, self.weights[arcs], self.failure_weights[state]
                    )
                states[lanes] = np.where(
                    has_arc, self.targets[arcs], self.failure[state]
                )
                lanes = lanes[~has_arc]
        return scores


def _compute_prior(history_counts: np.ndarray, model: _Model) -> np.ndarray:
    return model.strength * np.sqrt(np.maximum(history_counts, 1))


def _score(block_table: pa.Table, replies: pa.Table, model: _Model) -> pa.Table:
    block = _Block.read(block_table, 0)
    automaton = _Automaton(block, replies, model)
    tokens = block.tokens
    return pa.table(
        {
            "doc_id": block_table["doc_ids"][0].values,
            "held_out": ~block.training,
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(automaton.known[tokens.values]),
            "train_tokens": np.full(len(tokens), model.train_tokens),
            # The root's arcs are stored first, in vocabulary order.
            "base_score": tokens.sums(automaton.weights[tokens.values], np.float64),
            "score": tokens.sums(automaton.traverse(tokens.values), np.float64),
        }
    )
