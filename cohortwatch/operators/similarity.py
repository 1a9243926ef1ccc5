"""Exact nearest-neighbour join on edit distance, using gapped positional q-grams to filter candidates.

Each reference text is split into a fixed number of grams of roughly equal length. `d` edits affect at most `d` grams,
so the rest appear unchanged in the misspelt text, shifted by any preceding insertions and deletions. A signature is
the text with `d` grams omitted, and a query probes for it at every possible shift. The signature is the only join
key and covers most of a text's characters. The number of signatures per text is independent of its length.

Texts are deduplicated first, so frequent values do not cause skew. Distances are searched in ascending order, and
a query is excluded from later iterations once it has a match.

Signatures far outnumber texts, so they are neither materialized nor broadcast. Signatures with different gaps never
match, so a large search can process a few gap combinations per pass and release the shuffle data between passes.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame

from cohortwatch.operators.columns import cross_join_constants
from cohortwatch.operators.logs import union_all
from cohortwatch.operators.skew import LookupTable
from cohortwatch.runtime import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    session_settings,
    temporary_steps,
)

INTACT_GRAMS = 5
SIGNATURES_PER_PASS = 10_000_000


def nearest_texts(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int,
    intact_grams: int = INTACT_GRAMS,
) -> DataFrame:
    """Match each distinct `query` to its `nearest` distinct reference texts, including ties, with their `distance`.

    Both inputs must have a single string column. The distance is the Levenshtein distance over code points. Queries
    with no match within `max_distance` are omitted, and null or empty texts never match. Increasing `intact_grams`
    gives more signatures and fewer candidates, which suits texts that differ only in a small part. It does not
    affect the result.
    """
    if max_distance < 0 or intact_grams < 1:
        raise ValueError(
            "The limit cannot be negative, and at least one gram must stay intact"
        )
    with session_settings(
        queries.sparkSession, SHUFFLE_CLEANUP_CONF
    ), temporary_steps() as retain:
        targets = LookupTable.of(
            references.toDF("nearest").where("nearest <> ''").distinct(), "known-texts"
        )
        unmatched = LookupTable.of(
            queries.toDF("query").where("query <> ''").distinct(), "query-texts"
        )
        exact_matches = unmatched.rows.join(
            targets.rows.hint("merge"),
            unmatched.rows["query"] == targets.rows["nearest"],
        )
        match_dfs = [
            retain(
                materialize(
                    exact_matches.selectExpr("*", "0 AS distance"), "nearest-texts"
                )
            )
        ]
        for distance in range(1, max_distance + 1):
            unmatched = LookupTable.of(
                unmatched.rows.join(match_dfs[-1].hint("merge"), "query", "left_anti"),
                "query-texts",
            )
            if not unmatched.count:
                break
            match_dfs.append(
                retain(
                    _find_matches(unmatched, targets, distance + intact_grams, distance)
                )
            )
    return union_all(match_dfs)


def _find_matches(
    queries: LookupTable, references: LookupTable, n_grams: int, distance: int
) -> DataFrame:
    """Find and materialize the matches at `distance`. The queries must have no closer match."""
    query_layouts = _gram_layouts(n_grams, distance, (-1, 0, 1))
    reference_layouts = _gram_layouts(n_grams, distance, (0,))
    n_signatures = queries.count * len(query_layouts) + references.count * len(
        reference_layouts
    )
    n_passes = min(
        math.ceil(n_signatures / SIGNATURES_PER_PASS), len(reference_layouts)
    )

    def run_pass(pass_index: int) -> DataFrame:
        query_signatures, reference_signatures = (
            _with_signatures(
                texts.rows,
                n_grams,
                distance,
                [layout for layout in layouts if layout[0] % n_passes == pass_index],
            )
            for texts, layouts in (
                (queries, query_layouts),
                (references, reference_layouts),
            )
        )
        # Spark underestimates the signatures' size from the source files and would broadcast them without the hint.
        candidates = query_signatures.join(
            reference_signatures.hint("merge"), "signature"
        )
        matches = candidates.where(f"levenshtein(query, nearest, {distance}) >= 0")
        return materialize(
            matches.selectExpr(
                "query", "nearest", f"{distance} AS distance"
            ).distinct(),
            "nearest",
        )

    with temporary_steps() as retain:
        pass_results = [run_pass(pass_index) for pass_index in range(n_passes)]
        return retain(
            pass_results[0]
            if n_passes == 1
            else materialize(union_all(pass_results).distinct(), "nearest")
        )


def _gram_layouts(
    n_grams: int, n_edits: int, length_deltas: tuple[int, ...]
) -> list[tuple[int, ...]]:
    """Enumerate the intact grams' positions after `n_edits` edits, each changing the length by one of `length_deltas`.

    A layout holds the index of its gap combination, the net length change, and the start gram, exclusive end gram
    and shift of each run of intact grams.
    """
    gap_combinations = list(combinations(range(n_grams), n_edits))
    layouts = set()
    for edits in combinations_with_replacement(
        product(range(n_grams), length_deltas), n_edits
    ):
        # Multiple edits in one gram leave unused gaps, so any combination covering the edited grams is sufficient.
        gaps = next(
            gaps for gaps in gap_combinations if all(gram in gaps for gram, _ in edits)
        )
        gap_deltas = [
            sum(delta for gram, delta in edits if gram == gap) for gap in gaps
        ]
        runs = zip(
            (0, *(gap + 1 for gap in gaps)),
            (*gaps, n_grams),
            accumulate(gap_deltas, initial=0),
        )
        run_fields = (
            field
            for start, end, shift in runs
            for field in (start, end, shift * (start < end))
        )
        layouts.add((gap_combinations.index(gaps), sum(gap_deltas), *run_fields))
    return sorted(layouts)


def _with_signatures(
    texts: DataFrame, n_grams: int, n_gaps: int, layouts: list[tuple[int, ...]]
) -> DataFrame:
    """Return one row per text and applicable layout, with the `signature` the text would have had before the edits."""
    (text_column,) = texts.columns

    def run_substring_expr(run: int) -> str:
        start, end = (
            f"CAST({bound}_{run} * size DIV {n_grams} AS INT)"
            for bound in ("first", "past")
        )
        return f"substring({text_column}, {start} + shift_{run} + 1, {end} - {start})"

    runs = range(n_gaps + 1)
    schema = "gaps int, growth int, " + ", ".join(
        f"first_{run} long, past_{run} long, shift_{run} int" for run in runs
    )
    return (
        cross_join_constants(
            texts.selectExpr(text_column, f"length({text_column}) AS own_size"),
            layouts,
            schema,
        )
        .selectExpr("*", "own_size - growth AS size")
        .where("size > 0")
        .selectExpr(
            text_column,
            f"xxhash64(gaps, size, {', '.join(map(run_substring_expr, runs))}) AS signature",
        )
    )
