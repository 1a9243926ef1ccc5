"""Cluster texts by set similarity without enumerating every pair in a large group.

A `SimilarityMethod` converts a text to a set, assigns buckets so that similar sets share at least one,
and may prefilter pairs using compact sketches. Pairs are also checked against two exact similarity
bounds, based on set sizes and parity bitmaps. The algorithm is the same for every method:

1. Deduplicate identical texts into one node, and buckets with identical members into one bucket.
2. Split buckets into tiles. Tiles emit only a spanning forest of their highest-scoring pairs, so a
   group of n near-duplicates needs O(n) verifications and usually becomes one connected component.
   This resolves single-tile buckets, except for components with a rejected candidate edge to another.
3. Split skewed buckets, which still have many members outside their largest component (e.g. templated pages).
   Their members get finer buckets from their full sets (see `prefixes`), and each is compared with one hub.
4. Search the remainder exhaustively: in each bucket, screen the members outside its largest
   component against the members of all other components, again tile by tile.

Every edge is verified on the full sets, and no candidate that could change a cluster is skipped.
Texts and set elements are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs
from cohortwatch.llm.arrays import (
    RaggedArray,
    as_byte_view,
    factorize_texts,
    split_by_weight,
    to_numpy_columns,
    compute_overlap_sizes,
    ragged_ranges,
    releasing_memory,
    split_batches,
)
from cohortwatch.llm.bitmaps import compute_overlap_bounds, build_parity_bitmaps
from cohortwatch.llm.corpus import TEXT_KEY, texts, workspace
from cohortwatch.llm.graphs import label_connected_components, spanning_forest
from cohortwatch.llm.prefixes import prefix_postings
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import materialize, materialize_with_metrics

TILE = 256
# The first pass only samples buckets larger than one tile, using tiles smaller by this factor.
SAMPLING = 4
ROWS_PER_TASK = 2000
VERIFIED_PER_TASK = 1000
PAIRS_AT_ONCE = 200_000
MEMBER = ("node", "size", "sketch", "bitmap")


class SimilarityMethod(Protocol):
    """Strategy for finding sets whose Jaccard similarity is at least `threshold`."""

    threshold: float
    bitmap_bits: int

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Convert each text to a sorted set."""

    def index(self, sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the buckets and sketch for each set."""

    def screen(
        self, sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that may meet the threshold."""


def meets_threshold(
    shared: np.ndarray, total: np.ndarray, threshold: float
) -> np.ndarray:
    """Check `shared / total >= threshold` using exact arithmetic."""
    ratio = _to_fraction(threshold)
    return shared * ratio.denominator >= total * ratio.numerator


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def cluster_by_similarity(docs: DataFrame, method: SimilarityMethod) -> DataFrame:
    """Cluster documents, returning each row's `doc_id`, row `key`, set `size`, `class_id` and `leads` flag.

    `class_id` is the smallest id in the cluster, or null if all its ids are null. `leads` marks the cluster's
    representative; only identical rows can share that role. A row with an empty set forms its own cluster.
    """
    keyed_texts = texts(docs, f"{TEXT_KEY} AS node")
    schema = "doc_id long, node long, size long, buckets array<long>, sketch binary, bitmap binary"
    sketches = materialize(
        keyed_texts.mapInArrow(
            lambda batches: _compute_sketches(batches, method), schema
        ),
        "sketches",
    )
    by_node = sketches.where("size > 0").groupBy("node")
    first_value_exprs = (
        f"first({name}) AS {name}" for name in ("size", "buckets", "sketch", "bitmap")
    )
    nodes = materialize(
        by_node.agg(
            *exprs("min(doc_id) AS doc_id", "count(*) AS copies", *first_value_exprs)
        ),
        "nodes",
    )
    members, n_members = _get_bucket_members(nodes)

    candidates = _candidates(
        _assign_initial_tiles(members), n_members, method, forest=True
    )
    edges = _verify_candidate_pairs(candidates, keyed_texts, method)
    labels = label_connected_components(edges.rows, edges.count)
    members = _find_unresolved_members(members, candidates, labels)
    mixed_buckets, n_rows, n_skewed = _find_mixed_buckets(members, n_members)
    if n_skewed:
        members, labels = _split_skewed_buckets(
            mixed_buckets.onto(members, "bucket", "inner"),
            labels,
            nodes,
            keyed_texts,
            method,
        )
        members = _attach_labels(members, labels)
        mixed_buckets, n_rows, _ = _find_mixed_buckets(members, n_members)
    if n_rows:
        remaining_tiles = _build_remaining_tiles(
            mixed_buckets.onto(members, "bucket", "inner")
        )
        labels = _merge_components(
            labels,
            _verify_candidate_pairs(
                _candidates(remaining_tiles, n_rows, method, forest=False),
                keyed_texts,
                method,
            ),
        )

    duplicate_nodes = labels.onto(
        nodes.select("node", "doc_id", "copies"), "node"
    ).where("label IS NOT NULL OR copies > 1")
    representatives = duplicate_nodes.groupBy(
        *exprs("coalesce(label, node) AS label")
    ).agg(*exprs("min(struct(doc_id IS NULL, doc_id, node)) AS leader"))
    representatives = LookupTable.of(
        representatives.selectExpr(
            "label", "leader.doc_id AS leader_id", "leader.node AS leader"
        ),
        "leaders",
    )
    return representatives.onto(
        _attach_labels(sketches.select("doc_id", "node", "size"), labels), "label"
    ).selectExpr(
        "doc_id",
        "xxhash64(doc_id, node) AS key",
        "size",
        "IF(leader IS NULL, doc_id, leader_id) AS class_id",
        "leader IS NULL OR (node = leader AND doc_id <=> leader_id) AS leads",
    )


@releasing_memory
def _compute_sketches(
    batches: Iterable[pa.RecordBatch], method: SimilarityMethod
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = method.sets(batch["text"])
        buckets, sketches = method.index(sets)
        columns = {
            "size": sets.lengths,
            "buckets": buckets.to_lists(),
            "sketch": sketches.to_binary(),
        }
        columns["bitmap"] = build_parity_bitmaps(sets, method.bitmap_bits).to_binary()
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "node": batch["node"]} | columns
        )


def _get_bucket_members(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of all multi-member buckets, with their sketches, and the total row count."""
    postings = nodes.selectExpr("node", "explode(buckets) AS bucket")
    buckets = (
        postings.groupBy("bucket")
        .agg(*exprs("count(*) AS members", "bit_xor(node) AS membership"))
        .where("members > 1")
        # Don't deduplicate buckets larger than one tile: each is split differently, which connects their tiles.
        .groupBy("members", *exprs(f"IF(members <= {TILE}, membership, bucket)"))
        .agg(*exprs("min(bucket) AS bucket"))
    )
    shared = LookupTable.of(buckets.select("bucket", "members"), "buckets").onto(
        postings, "bucket", "inner"
    )
    members, metrics = materialize_with_metrics(
        shared.join(nodes.select(*MEMBER), "node"), "members", n="count(*)"
    )
    return members, metrics["n"]


def _attach_labels(df: DataFrame, labels: LookupTable) -> DataFrame:
    return labels.onto(df, "node").selectExpr(
        *df.columns, "coalesce(label, node) AS label"
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its bucket."""
    n_tiles_expr = f"IF(members <= {TILE}, 1, ceil({SAMPLING} * members / {TILE}))"
    tile_expr = f"xxhash64(bucket, pmod(xxhash64(node, bucket), {n_tiles_expr}))"
    return members.selectExpr(
        f"{tile_expr} AS tile", "0 AS side", "node AS label", *MEMBER
    )


def _merge_components(labels: LookupTable, edges: LookupTable) -> LookupTable:
    if not edges.count:
        return labels
    return label_connected_components(
        edges.rows.union(labels.rows.select("label", "node")),
        edges.count + labels.count,
    )


def _find_unresolved_members(
    members: DataFrame, candidates: LookupTable, labels: LookupTable
) -> DataFrame:
    """Return the labelled members that may still match another component in their bucket.

    Single-tile buckets were fully screened, so a path of candidate edges connects each plausible pair.
    If such a pair is still in different components, that path has a rejected edge leaving each of them.
    """
    endpoints = _attach_labels(
        candidates.rows.selectExpr("a", "b", "explode(array(a, b)) AS node"), labels
    )
    cross_component_pairs = (
        endpoints.groupBy("a", "b")
        .agg(*exprs("min(label) AS one", "max(label) AS other"))
        .where("one <> other")
    )
    unresolved_labels = cross_component_pairs.selectExpr(
        "explode(array(one, other)) AS label", "true AS doubted"
    ).distinct()
    flagged_members = LookupTable.of(
        unresolved_labels, "doubted", candidates.count
    ).onto(_attach_labels(members, labels), "label")
    return flagged_members.where(f"members > {TILE} OR doubted").drop("doubted")


def _find_mixed_buckets(
    members: DataFrame, n_members: int
) -> tuple[LookupTable, int, int]:
    """Return the multi-component buckets, their total tile row count, and the number that are skewed (`crowded`)."""
    mixed_buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            *exprs(
                "max(struct(count, label)) AS main",
                "sum(count) - max(count) AS outsiders",
            )
        )
        .where("outsiders > 0")
        .selectExpr(
            "bucket",
            "main.label AS main_label",
            f"ceil(outsiders / {TILE}) AS outer_chunks",
            f"ceil(main.count / {TILE}) AS main_chunks",
            "outsiders * (outer_chunks + main_chunks) + main.count * outer_chunks AS tile_rows",
            "outer_chunks > 1 AS crowded",
        )
    )
    mixed_buckets = LookupTable.of(mixed_buckets, "mixed-buckets", n_members)
    return (
        mixed_buckets,
        *mixed_buckets.rows.selectExpr(
            "coalesce(sum(tile_rows), 0)", "count_if(crowded)"
        ).first(),
    )


def _split_skewed_buckets(
    members: DataFrame,
    labels: LookupTable,
    nodes: DataFrame,
    keyed_texts: DataFrame,
    method: SimilarityMethod,
) -> tuple[DataFrame, LookupTable]:
    """Rebucket members of skewed buckets by prefix, compare each with a hub, and return the new members and labels."""

    def compute_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "elements": method.sets(batch["text"]).to_lists(),
                }
            )

    with workspace(members.sparkSession) as persist_result:
        skewed_nodes = LookupTable.of(
            members.where("crowded").select("node").distinct(), "crowd"
        )
        full_sets = materialize(
            _fetch_texts(skewed_nodes, keyed_texts).mapInArrow(
                compute_sets, "node long, elements array<long>"
            ),
            "sets",
        )
        postings = persist_result(
            prefix_postings(full_sets, _to_fraction(method.threshold)),
            "prefix-postings",
        )

    # Try hubs first: a short page can match every other page of its template, even if those match nothing else.
    hub_pairs = postings.groupBy("node").agg(
        *exprs("max(struct(members, hub)).hub AS hub")
    )
    hub_pairs = labels.select("node AS hub", "label AS hub_label").onto(
        _attach_labels(hub_pairs, labels), "hub"
    )
    hub_pairs = LookupTable.of(
        hub_pairs.where("label <> coalesce(hub_label, hub)").selectExpr(
            "node AS a", "hub AS b"
        ),
        "spokes",
    )
    prefix_members = postings.join(nodes, "node").select("bucket", *MEMBER)
    rebucketed_members = materialize(
        members.where("NOT crowded")
        .select(*prefix_members.columns)
        .union(prefix_members),
        "members",
    )
    return rebucketed_members, _merge_components(
        labels, _verify_candidate_pairs(hub_pairs, keyed_texts, method)
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every cross-component pair in each mixed bucket.

    Members outside the largest component fill a bucket's first chunks, and the largest component fills the rest.
    A tile pairs one of those first chunks with itself (side 0) or with a later chunk (sides -1 and 1).
    """
    return members.selectExpr(
        "*",
        "IF(label = main_label, outer_chunks + pmod(node, main_chunks), pmod(node, outer_chunks)) AS chunk",
        "explode(sequence(0, outer_chunks + IF(label = main_label, 0, main_chunks) - 1)) AS other",
    ).selectExpr(
        "xxhash64(bucket, least(chunk, other), greatest(chunk, other)) AS tile",
        "CAST(sign(chunk - other) AS INT) AS side",
        "label",
        *MEMBER,
    )


def _candidates(
    tiles: DataFrame, n_rows: int, method: SimilarityMethod, forest: bool
) -> LookupTable:
    """Return the pairs `a < b` that pass screening in any tile, reduced to a spanning forest per task if `forest`."""
    n_tasks = n_rows // ROWS_PER_TASK + 1
    by_task = tiles.selectExpr("*", f"pmod(tile, {n_tasks}) AS task").groupBy("task")
    pairs = by_task.applyInArrow(
        lambda table: _screen_tiles(table, method, forest), "a long, b long"
    )
    return LookupTable.of(pairs.distinct(), "candidates", n_rows)


def _screen_tiles(table: pa.Table, method: SimilarityMethod, forest: bool) -> pa.Table:
    table = table.sort_by(
        [("tile", "ascending"), ("side", "ascending"), ("node", "ascending")]
    )
    tile, side, label, node, size = to_numpy_columns(
        table, "tile", "side", "label", "node", "size"
    )
    sketches = table["sketch"].combine_chunks()
    bitmaps = as_byte_view(table["bitmap"].combine_chunks())
    nodes, node_indices = np.unique(node, return_inverse=True)

    edges = np.empty((2, 0), np.int64)
    scores = np.empty(0)
    for left, right in _iter_tile_pairs(tile, side):
        smaller = np.minimum(size[left], size[right])
        larger = np.maximum(size[left], size[right])
        is_eligible = (label[left] != label[right]) & meets_threshold(
            smaller, larger, method.threshold
        )
        pairs = np.stack((left, right))[:, is_eligible]
        pairs = pairs[:, method.screen(sketches, *pairs)]
        shared, union = compute_overlap_bounds(bitmaps, size, *pairs)
        passes_bound = meets_threshold(shared, union, method.threshold)
        edges = np.hstack((edges, node_indices[pairs[:, passes_bound]]))
        scores = np.append(scores, (shared / union)[passes_bound])
        if forest:
            selected = spanning_forest(len(nodes), *edges, scores)
            edges = edges[:, selected]
            scores = scores[selected]
    lower, upper = np.divmod(
        np.unique(edges.min(axis=0) * len(nodes) + edges.max(axis=0)), len(nodes)
    )
    return pa.table({"a": nodes[lower], "b": nodes[upper]})


def _iter_tile_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs to compare. Rows must be sorted by tile and side."""
    row_indices = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, side="right")
    upper_side_start = np.searchsorted(2 * tile_end + (side > 0), 2 * tile_end + 1)
    right_start = np.select(
        [side == 0, side < 0], [row_indices + 1, upper_side_start], tile_end
    )
    for start, stop in split_by_weight(tile_end - right_start, PAIRS_AT_ONCE):
        right_indices = ragged_ranges(
            right_start[start:stop], (tile_end - right_start)[start:stop]
        )
        yield right_indices.spread(row_indices[start:stop]), right_indices.values


def _verify_candidate_pairs(
    pairs: LookupTable, keyed_texts: DataFrame, method: SimilarityMethod
) -> LookupTable:
    """Return the pairs whose full sets meet the similarity threshold. Only candidate texts are fetched."""
    if not pairs.count:
        return pairs
    endpoints = pairs.rows.selectExpr("explode(array(a, b)) AS node").distinct()
    candidate_nodes = LookupTable.of(endpoints, "candidate-nodes", 2 * pairs.count)
    candidate_texts = LookupTable.of(
        _fetch_texts(candidate_nodes, keyed_texts), "candidate-texts"
    )
    with_texts = pairs.rows.repartition(pairs.count // VERIFIED_PER_TASK + 1)
    for join_key in "ab":
        side = candidate_texts.rows.toDF(join_key, f"text_{join_key}")
        with_texts = lookup_join(
            with_texts,
            side,
            [join_key],
            "inner",
            small=candidate_texts.small,
            origin=pairs.rows,
        )
    return LookupTable.of(
        with_texts.mapInArrow(
            lambda batches: _verify_batches(batches, method), "a long, b long"
        ),
        "links",
    )


def _fetch_texts(nodes: LookupTable, keyed_texts: DataFrame) -> DataFrame:
    return nodes.onto(
        keyed_texts.select("node", "text"), "node", "left_semi"
    ).dropDuplicates(["node"])


@releasing_memory
def _verify_batches(
    batches: Iterable[pa.RecordBatch], method: SimilarityMethod
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        unique_texts, (left, right) = factorize_texts(batch["text_a"], batch["text_b"])
        is_similar = meets_threshold(
            *compute_overlap_sizes(method.sets(unique_texts), left, right),
            method.threshold,
        )
        yield batch.select(["a", "b"]).filter(is_similar)
